"""Streaming maintenance of the deduplicated and the wide price-book tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pricewright import schemas
from pricewright.config import PRICE_BOOK_COLUMNS
from pricewright.operators.joins import gather_by_key
from pricewright.operators.price_books import dedupe_price_book, widen_price_books
from pricewright.streaming.keyed import KeyedDeltaTable, max_reducer, read_stream

DEDUPED_SCHEMA = StructType([StructField("book", StringType()), StructField("sku", StringType()),
                             StructField("amount", DoubleType())])
WIDE_SCHEMA = StructType([StructField("sku", StringType())]
                         + [StructField(name, DoubleType()) for _, name in PRICE_BOOK_COLUMNS])


def deduped_book_table(path: str) -> KeyedDeltaTable:
    """Highest amount per (book, SKU) of the run's books, kept current from price-book rows."""
    return KeyedDeltaTable(path, ["book", "sku"], DEDUPED_SCHEMA,
                           reduce_batch=dedupe_price_book,
                           reduce_all=max_reducer(["book", "sku"], ["amount"]))


def wide_book_table(path: str) -> KeyedDeltaTable:
    """One row per SKU with each book's highest amount, kept current from price-book rows.

    The rows that batches left of a SKU are brought together before they are folded, so that a task's memory does
    not follow the size of the files it reads.
    """
    fold = max_reducer(["sku"], [name for _, name in PRICE_BOOK_COLUMNS])
    return KeyedDeltaTable(path, ["sku"], WIDE_SCHEMA,
                           reduce_batch=widen_price_books,
                           reduce_all=lambda rows: fold(gather_by_key(rows)))


SOURCE_SCHEMA = schemas.PRICE_BOOKS


def source_rows(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Price-book rows arriving as Parquet files in ``folder``."""
    return read_stream(spark, folder, SOURCE_SCHEMA, file_glob, max_files_per_trigger)
