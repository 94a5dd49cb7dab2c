"""Data-quality checks of the catalogue exports.

Repeats are counted by grouping on every column. Partial aggregation combines copies of a row
inside each task before the shuffle, so a row delivered many times, a hot SKU or the NULL-SKU
group never piles into one task; each distinct row is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions import parse_date_prefix


def distinct_row_counts(df: DataFrame) -> DataFrame:
    """Each distinct row (NULLs equal) with ``_copies``, its number of occurrences."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))


def exact_repeat_rows(df: DataFrame) -> DataFrame:
    """One-row DataFrame: number of rows minus number of distinct rows (NULLs equal)."""
    return distinct_row_counts(df).agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("exact_repeat_rows"))


def duplicate_sku_report(df: DataFrame, table_name: str, key: str = "sku") -> DataFrame:
    """SKUs on more than one row: row count, distinct full rows, and whether the rows disagree."""
    per_key = (distinct_row_counts(df.where(F.col(key).isNotNull())).groupBy(key)
               .agg(F.sum("_copies").cast("long").alias("rows"),
                    F.count(F.lit(1)).cast("long").alias("distinct_rows")))
    return (per_key.where(F.col("rows") > 1)
            .select(F.lit(table_name).alias("table_name"), key, "rows", "distinct_rows",
                    (F.col("distinct_rows") > 1).alias("conflicting")))


def date_checks(df: DataFrame, calc_date: str, min_age_days: int = 14,
                column: str = "publishing_date") -> DataFrame:
    """Add ``_day`` (lenient parse) and ``_date_state``: null, bad, future, too_new or ok."""
    day = parse_date_prefix(column, strict=False)
    age = F.datediff(F.lit(calc_date).cast("date"), F.col("_day"))
    state = (F.when(F.col(column).isNull(), "null")
             .when(F.col("_day").isNull(), "bad")
             .when(age < 0, "future")
             .when(age <= min_age_days, "too_new")
             .otherwise("ok"))
    return df.withColumn("_day", day).withColumn("_date_state", state)


def validation_counts(df: DataFrame, table_name: str, calc_date: str,
                      min_age_days: int = 14) -> DataFrame:
    """One row of data-quality counts for a catalogue export."""
    checked = date_checks(df, calc_date, min_age_days)
    state = F.col("_date_state")
    basic = checked.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sku").isNull()).alias("null_sku"),
        F.count_if(state == "null").alias("null_date"),
        F.count_if(state == "bad").alias("bad_date"),
        F.count_if(state == "future").alias("future_date"),
        F.count_if(state == "too_new").alias("too_new"),
    )
    repeated = (df.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0))))
    exact = exact_repeat_rows(df)
    # The two cross-row counts are one-value scalar subqueries: no join of partial results.
    return basic.select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast("long"), F.col("null_sku").cast("long"),
        repeated.scalar().cast("long").alias("repeated_sku_rows"),
        exact.scalar().cast("long").alias("exact_repeat_rows"),
        *[F.col(c).cast("long") for c in ["null_date", "bad_date", "future_date", "too_new"]])


def quarantine_rows(df: DataFrame, table_name: str, calc_date: str) -> DataFrame:
    """Rows set aside: a NULL SKU or a malformed publishing date, with the reason."""
    checked = date_checks(df, calc_date)
    reason = (F.when(F.col("sku").isNull() & (F.col("_date_state") == "bad"), "null_sku,bad_date")
              .when(F.col("sku").isNull(), "null_sku")
              .when(F.col("_date_state") == "bad", "bad_date"))
    return (checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .drop("_day", "_date_state").withColumn("table_name", F.lit(table_name)))
