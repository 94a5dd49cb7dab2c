"""Price books: deduplication, the wide one-row-per-SKU table, coverage and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.config import PRICE_BOOK_COLUMNS, PRICE_BOOKS
from pricewright.operators.joins import gather_by_key, join_by_key


def books_as_used(price_books: DataFrame, books: tuple[str, ...] = PRICE_BOOKS) -> DataFrame:
    """Rows of the named books (exact names) that carry a SKU."""
    return price_books.where(F.col("book").isin(*books) & F.col("sku").isNotNull())


def dedupe_price_book(price_books: DataFrame, books: tuple[str, ...] = PRICE_BOOKS) -> DataFrame:
    """Highest amount per book and SKU, long form; an all-NULL group keeps a NULL amount."""
    return (books_as_used(price_books, books).groupBy("book", "sku")
            .agg(F.max("amount").alias("amount")))


def widen_price_books(price_books: DataFrame,
                      columns: tuple[tuple[str, str], ...] = PRICE_BOOK_COLUMNS) -> DataFrame:
    """One row per SKU with one column per book, each the book's highest amount for the SKU.

    Written as a single conditional aggregation grouped by SKU instead of joining one table per book.
    The long rows of a SKU are brought together first, so that no task holds more wide rows than it has SKUs.
    """
    books = tuple(book for book, _ in columns)
    used = gather_by_key(books_as_used(price_books, books).select("sku", "book", "amount"))
    aggs = [F.max(F.when(F.col("book") == book, F.col("amount"))).alias(name)
            for book, name in columns]
    return used.groupBy("sku").agg(*aggs)


def attach_price_books(df: DataFrame, wide: DataFrame) -> DataFrame:
    """Left join of the wide price table on SKU (one row per SKU, so rows never multiply)."""
    return join_by_key(df, wide)


def price_book_coverage(catalogue_skus: DataFrame, price_books: DataFrame,
                        books: tuple[str, ...] = PRICE_BOOKS) -> DataFrame:
    """Per book: catalogue SKUs, how many have a non-NULL deduplicated amount, and how many lack one.

    ``catalogue_skus`` holds distinct SKUs. The priced count is a semi join of the deduplicated
    book rows to the catalogue followed by a count per book.
    """
    spark = catalogue_skus.sparkSession
    total = catalogue_skus.agg(F.count(F.lit(1))).scalar()
    priced = (dedupe_price_book(price_books, books).where(F.col("amount").isNotNull())
              .join(catalogue_skus, "sku", "left_semi")
              .groupBy("book").agg(F.count(F.lit(1)).alias("priced_skus")))
    names = spark.createDataFrame([(b,) for b in books], "book string")
    return (names.join(priced, "book", "left")
            .select("book", total.cast("long").alias("catalogue_skus"),
                    F.coalesce(F.col("priced_skus"), F.lit(0)).cast("long").alias("priced_skus"))
            .withColumn("missing_skus", F.col("catalogue_skus") - F.col("priced_skus")))


def approx_distinct_skus_per_book(price_books: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct SKUs per book, over every book present; 0 if it has none."""
    return (price_books.where(F.col("book").isNotNull())
            .groupBy("book").agg(F.approx_count_distinct("sku", rsd).cast("long").alias("distinct_skus")))


def approx_amount_quantiles(price_books: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of deduplicated amounts per book."""
    deduped = dedupe_price_book(price_books).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (deduped.groupBy("book").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
            .select("book", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))
