"""Promotion lookups.

The promotion list is reduced once to one row per SKU (row count, count of rows without a
positive reseller discount, first row's discount). Every use of promotions in the run joins to
that reduction, so a SKU with many promotion rows never multiplies a join; where the run's
result repeats rows per promotion row, the repeat is restored from the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.joins import distinct_keys, join_by_key


def promos_as_used(promos: DataFrame) -> DataFrame:
    """The promotion list as the run reads it: rows with a SKU."""
    return promos.where(F.col("sku").isNotNull())


def promo_summary(promos: DataFrame) -> DataFrame:
    """One row per promoted SKU.

    ``promo_rows``: rows of the SKU. ``unpromoted_rows``: rows whose ``max_disc_b2b`` is not
    positive (NULL included). ``first_row_seq`` / ``first_disc_b2b``: the row with the smallest
    ``row_seq``, whose discount is taken even when NULL or 0.
    """
    disc = F.col("max_disc_b2b")
    return (promos_as_used(promos).groupBy("sku").agg(
        F.count(F.lit(1)).alias("promo_rows"),
        F.count_if(~F.coalesce(disc > 0, F.lit(False))).alias("unpromoted_rows"),
        F.min("row_seq").alias("first_row_seq"),
        F.min_by(disc, F.col("row_seq")).alias("first_disc_b2b"),
    ))


def first_promo_discount(promos: DataFrame) -> DataFrame:
    """``sku, first_row_seq, max_disc_b2b`` of each SKU's first promotion row by load order."""
    return promo_summary(promos).select(
        "sku", "first_row_seq", F.col("first_disc_b2b").alias("max_disc_b2b"))


def promo_flags(catalogue_skus: DataFrame, promos: DataFrame, promo_exclusions: DataFrame) -> DataFrame:
    """Per catalogue SKU: number of promotion rows, ``in_promo`` and ``promo_exc`` as Y/N."""
    counts = promo_summary(promos).select("sku", "promo_rows")
    excluded = distinct_keys(promo_exclusions).withColumn("_excluded", F.lit(True))
    return (catalogue_skus.join(counts, "sku", "left").join(excluded, "sku", "left")
            .select("sku",
                    F.coalesce(F.col("promo_rows"), F.lit(0)).cast("long").alias("promo_rows"),
                    F.when(F.col("promo_rows") > 0, "Y").otherwise("N").alias("in_promo"),
                    F.when(F.col("_excluded"), "Y").otherwise("N").alias("promo_exc")))


def exclude_promoted(df: DataFrame, promos: DataFrame) -> DataFrame:
    """Rows whose SKU has no promotion row (an anti join; NULL SKUs stay)."""
    return join_by_key(df, promo_summary(promos).select("sku"), how="left_anti")


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Repeat each row ``times`` times (0 drops it), restoring a join's multiplicity."""
    return (df.where(F.col(times) > 0)
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(times).cast("int"))))
              .drop("_copy"))
