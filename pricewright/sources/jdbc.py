"""Lookup tables from a relational database through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
              where: str | None = None, options: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read ``table`` over JDBC; projection and filter are pushed into the database query.

    Credentials belong in ``options`` (``user``, ``password``) supplied by the caller. For a
    large table give ``partition_column`` and bounds so executors read ranges in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    df = reader.load()
    if columns:
        df = df.select(*columns)
    if where:
        df = df.where(F.expr(where))
    return df
