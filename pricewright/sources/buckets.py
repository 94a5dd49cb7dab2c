"""Tables stored in buckets by SKU, so that weekly joins and aggregations on it need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 1000
MARK = "in_buckets"


def in_buckets(df: DataFrame, key: str = "sku") -> bool:
    """Whether ``df`` comes from a table that ``store_by_sku`` saved by ``key``, so that its rows lie together."""
    return bool(df.schema[key].metadata.get(MARK))


def store_by_sku(df: DataFrame, table: str, buckets: int, key: str = "sku") -> DataFrame:
    """Save ``df`` as the new catalog table ``table``, in sorted buckets of ``key``, and return it.

    Give each week's export a table of its own, and ``buckets`` no smaller than
    ``spark.sql.shuffle.partitions``, or Spark shuffles the table again. The table's rows are shuffled once, here.
    Rows without a key share a bucket but not a task: each task adds its own file to it.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != key]
    dealt = F.coalesce(F.col(key), F.pmod(F.xxhash64(*others), F.lit(SPREAD)).cast("string"))
    df = df.withMetadata(key, df.schema[key].metadata | {MARK: True})
    (df.repartition(buckets, dealt).write.bucketBy(buckets, key).sortBy(key).format("parquet").saveAsTable(table))
    return df.sparkSession.table(table)
