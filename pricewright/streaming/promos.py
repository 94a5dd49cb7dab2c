"""Streaming maintenance of each promoted SKU's first-row discount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from pricewright.operators.promos import first_promo_discount
from pricewright.streaming.keyed import KeyedDeltaTable

FIRST_DISCOUNT_SCHEMA = StructType([StructField("sku", StringType()),
                                    StructField("first_row_seq", LongType()),
                                    StructField("max_disc_b2b", DoubleType())])


def _earliest(df: DataFrame) -> DataFrame:
    return df.groupBy("sku").agg(F.min("first_row_seq").alias("first_row_seq"),
                                 F.min_by("max_disc_b2b", "first_row_seq").alias("max_disc_b2b"))


def first_discount_table(path: str) -> KeyedDeltaTable:
    """Per SKU the discount of its promotion row with the smallest ``row_seq`` seen so far; a
    row arriving later with a smaller ``row_seq`` replaces it."""
    return KeyedDeltaTable(path, ["sku"], FIRST_DISCOUNT_SCHEMA,
                           reduce_batch=first_promo_discount, reduce_all=_earliest)
