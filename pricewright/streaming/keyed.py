"""Merge-on-read keyed tables maintained from micro-batches."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from pricewright.sources.publishing import exists


class KeyedDeltaTable:
    """A table keyed by ``keys`` stored as one delta partition per micro-batch.

    ``reduce_batch`` turns a batch of source rows into at most one row per key; ``reduce_all``
    folds delta rows (from any number of batches) into one row per key and must give the same
    result for any grouping of the deltas.
    """

    def __init__(self, path: str, keys: list[str], schema: StructType,
                 reduce_batch: Callable[[DataFrame], DataFrame],
                 reduce_all: Callable[[DataFrame], DataFrame]):
        self.path = path
        self.keys = keys
        self.schema = schema
        self.reduce_batch = reduce_batch
        self.reduce_all = reduce_all

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch: write its reduction as the delta of ``batch_id``.

        The delta partition is replaced whole, so replaying a batch after a failure rewrites the
        same rows instead of adding them twice.
        """
        (self.reduce_batch(batch).write.mode("overwrite")
         .parquet(f"{self.path}/batch_id={batch_id}"))

    def _latest_base(self, spark: SparkSession) -> int | None:
        """Batch id covered by the newest base that was written to its end, as noted in ``_committed``."""
        if not exists(spark, f"{self.path}/_committed"):
            return None
        return spark.read.schema("upto long").parquet(f"{self.path}/_committed").agg(F.max("upto")).first()[0]

    def _deltas(self, spark: SparkSession) -> DataFrame | None:
        if not exists(spark, self.path):
            return None
        return spark.read.schema(StructType(self.schema.fields + [StructField("batch_id", LongType())])).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table: the latest compacted base plus newer deltas, reduced to one row per key."""
        deltas = self._deltas(spark)
        if deltas is None:
            return spark.createDataFrame([], self.schema)
        upto = self._latest_base(spark)
        if upto is None:
            rows = deltas.drop("batch_id")
        else:
            base = spark.read.schema(self.schema).parquet(f"{self.path}/_base/upto={upto}")
            rows = base.unionByName(deltas.where(F.col("batch_id") > upto).drop("batch_id"))
        return self.reduce_all(rows).select(*self.schema.fieldNames())

    def compact(self, spark: SparkSession) -> int | None:
        """Fold every delta written so far into a new base; later reads start from it.

        Deltas stay where they are (readers skip those the base covers), so compaction never
        removes data and a failed compaction leaves the table readable.
        """
        ids, base = self._batches(spark), self._latest_base(spark)
        if not ids or max(ids) == base:
            return base
        upto = max(ids)
        self.read(spark).write.mode("overwrite").parquet(f"{self.path}/_base/upto={upto}")
        spark.createDataFrame([(upto,)], "upto long").coalesce(1).write.mode("append").parquet(f"{self.path}/_committed")
        return upto

    def _batches(self, spark: SparkSession) -> list[int]:
        deltas = self._deltas(spark)
        files = deltas.inputFiles() if deltas is not None else []
        return sorted({int(m.group(1)) for f in files if (m := re.search(r"/batch_id=(\d+)/", f))})

    def compact_if_due(self, spark: SparkSession, every: int = 20) -> None:
        """Compact once ``every`` deltas have come since the last base."""
        base = self._latest_base(spark)
        if sum(base is None or batch > base for batch in self._batches(spark)) >= every:
            self.compact(spark)

    def maintain(self, source: DataFrame, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
        """Start the stream that upserts every micro-batch of ``source`` into this table."""
        writer = (source.writeStream.foreachBatch(self.write_batch)
                  .option("checkpointLocation", checkpoint))
        if processing_time is not None:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


def read_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def max_reducer(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Reduce rows to one per key with the highest non-NULL value of each column."""
    def reduce(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.max(v).alias(v) for v in values])

    return reduce
