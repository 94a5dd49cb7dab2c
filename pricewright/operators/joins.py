"""Join helpers.

No lookup is hinted: Spark broadcasts a side whose size is below ``spark.sql.autoBroadcastJoinThreshold``
and joins larger ones by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from pricewright.sources.buckets import in_buckets

SPREAD = 1000
PLACES = 65536


def join_by_key(df: DataFrame, lookup: DataFrame, key: str = "sku", how: str = "left") -> DataFrame:
    """Join ``lookup`` on ``key``; rows of ``df`` without a key match nothing and are spread evenly.

    In a shuffle join they would all meet in one task. They are joined on a made-up key instead, dealt out
    by the values of their other columns; only rows without a key are hashed. ``lookup`` is joined on its
    plain column, so a lookup that is stored in buckets of ``key`` needs no shuffle.
    """
    values = [F.col(f"`{f.name}`") for f in df.schema if f.name != key and not isinstance(f.dataType, MapType)]
    dealt = F.pmod(F.xxhash64(*values), F.lit(SPREAD)).cast("string") if values else F.lit("")
    given = df.withColumn("_key", F.coalesce(F.col(key).cast("string"), F.concat(F.lit("\0"), dealt)))
    matches = lookup.withColumn("_match", F.col(key).cast("string")).drop(key)
    return (given.join(matches, (F.col("_key") == F.col("_match")) & F.col(key).isNotNull(), how)
            .drop("_key", "_match"))


def gather_by_key(df: DataFrame, key: str = "sku") -> DataFrame:
    """``df`` dealt out so that the rows of a ``key`` lie together, in tasks of even size.

    For aggregations with many result columns: where a key's rows are scattered over the input, each reading task
    would hold a wide result for nearly every row. Tasks after this step hold one for each key. A key with very
    many rows is spread over several tasks, so the result still has to be grouped by ``key``. Tables in buckets of
    ``key`` stay as they are, and so do all with adaptive execution off.
    """
    if in_buckets(df, key):
        return df
    # Not the key itself: Spark would then take the rows as grouped already and could not spread a large key.
    return (df.withColumn("_place", F.pmod(F.xxhash64(key), F.lit(PLACES)).cast("int"))
            .hint("rebalance", "_place").drop("_place"))


def distinct_keys(df: DataFrame, key: str = "sku") -> DataFrame:
    """Distinct non-NULL values of ``key``."""
    return df.where(F.col(key).isNotNull()).select(key).distinct()


def flag_membership(df: DataFrame, keys: DataFrame, name: str, key: str = "sku",
                    yes: str = "Y", no: str = "N") -> DataFrame:
    """Add ``name`` = ``yes`` where ``df.key`` occurs in ``keys``, else ``no``; rows never multiply."""
    marks = distinct_keys(keys, key).withColumn("_member", F.lit(True))
    return (join_by_key(df, marks, key)
              .withColumn(name, F.when(F.col("_member"), F.lit(yes)).otherwise(F.lit(no)))
              .drop("_member"))


def count_matches(df: DataFrame, lookup: DataFrame, name: str, key: str = "sku") -> DataFrame:
    """Add ``name`` = number of ``lookup`` rows with the same non-NULL ``key`` (0 if none)."""
    counts = (lookup.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias(name)))
    return (join_by_key(df, counts, key)
              .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long")))


def lookup_first(df: DataFrame, lookup: DataFrame, value: str, order_by: str, key: str = "sku",
                 alias: str | None = None) -> DataFrame:
    """Attach ``value`` of the first ``lookup`` row per key, first meaning smallest ``order_by``.

    The lookup is reduced to one row per key with partial (map-side) aggregation before the
    join, so a key with many rows never multiplies ``df``.
    """
    firsts = (lookup.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.min_by(F.col(value), F.col(order_by)).alias(alias or value)))
    return join_by_key(df, firsts, key)
