"""Streaming jobs over an input folder: each reads a table as a stream of files, runs the
stream until every available file is processed, and returns the maintained table.

A later call goes on where the last one stopped. If a file that was read has vanished or changed since,
the input was replaced: the job then starts a new table from nothing.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from pricewright import schemas
from pricewright.config import RunConfig
from pricewright.session import job_dir
from pricewright.sources.publishing import Publication
from pricewright.streaming.catalogue import INTAKE_COLUMNS, intake_rows, start_intake
from pricewright.streaming.keyed import KeyedDeltaTable, read_stream, run_to_completion
from pricewright.streaming.price_books import deduped_book_table, wide_book_table
from pricewright.streaming.promos import first_discount_table

FILES = "folder string, path string, modificationTime timestamp, length long"


def _files(spark: SparkSession, path: str) -> DataFrame:
    """The input's files with their size and time; their content is not read."""
    return spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")


class StreamFolder:
    """Where one job keeps the table it makes from one input, and which files went into it."""

    def __init__(self, spark: SparkSession, job: str, tables_dir: str, name: str):
        self.spark = spark
        self.input = f"{tables_dir}/{name}.parquet"
        self.root = job_dir(spark, "streams", job, hashlib.sha256(tables_dir.encode()).hexdigest()[:16])
        self.seen = Publication(spark, f"{self.root}/files")
        self.before = {tuple(r) for r in _files(spark, self.input).collect()}  # one row a file, as Spark lists them to plan a scan
        self.held: set = set()
        folder = self._current()
        self.path = f"{self.root}/{folder or uuid.uuid4().hex}"
        if folder is None:
            self._note(self.before)

    def _current(self) -> str | None:
        """The folder to go on with; none at the first call and after the input was replaced."""
        if not self.seen.versions():
            return None
        read = self.seen.read(schema=FILES).collect()
        if not read or not {tuple(r)[1:] for r in read} <= self.before:
            return None
        self.held = {tuple(r)[1:] for r in read}
        return read[0].folder

    def _note(self, files: set) -> None:
        folder = self.path.rsplit("/", 1)[1]
        self.seen.publish({"": self.spark.createDataFrame([(folder, *f) for f in sorted(files)], FILES).coalesce(1)})
        self.held = files

    def finish(self) -> None:
        """Note the files that the table now holds, as they were before and after the run."""
        files = self.before | {tuple(r) for r in _files(self.spark, self.input).collect()}
        if files != self.held:
            self._note(files)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream table ``name`` of a folder, be it a folder of part files or a single file."""
    schema, path = schemas.TABLES[name], f"{tables_dir}/{name}.parquet"
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return read_stream(spark, tables_dir, schema, f"{name}.parquet")
    return read_stream(spark, path, schema)


def _maintain(spark: SparkSession, table_factory, job: str, tables_dir: str, name: str) -> DataFrame:
    folder = StreamFolder(spark, job, tables_dir, name)
    table: KeyedDeltaTable = table_factory(f"{folder.path}/table")
    run_to_completion(table.maintain(read_table_stream(spark, tables_dir, name), f"{folder.path}/checkpoint"))
    table.compact_if_due(spark)
    folder.finish()
    return table.read(spark)


def price_book_stream_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest amount per book and SKU, maintained from price-book rows arriving as a stream."""
    return _maintain(spark, deduped_book_table, "price_book_dedupe", tables_dir, "price_books")


def price_book_stream_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide one-row-per-SKU price table, maintained from a stream of price-book rows."""
    return _maintain(spark, wide_book_table, "price_book_wide", tables_dir, "price_books")


def promo_stream_first_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each promoted SKU's first-row discount, maintained from promotion rows as they arrive."""
    return _maintain(spark, first_discount_table, "promo_first_discount", tables_dir, "promos")


def catalogue_stream_intake(spark: SparkSession, tables_dir: str, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Seasonal export rows taken in as they arrive; malformed dates go to quarantine."""
    folder = StreamFolder(spark, "catalogue_intake", tables_dir, "products")
    root, source = folder.path, read_table_stream(spark, tables_dir, "products")
    for query in start_intake(source, cfg, f"{root}/intake", f"{root}/quarantine", f"{root}/checkpoint"):
        run_to_completion(query)
    folder.finish()
    schema = intake_rows(source, cfg).schema
    return spark.read.schema(schema).parquet(f"{root}/intake").select(*INTAKE_COLUMNS)
