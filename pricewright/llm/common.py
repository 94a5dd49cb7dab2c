"""Small helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pricewright.session import fresh_dir

# Bytes that are part of a word once A-Z are lower-cased; all others separate words.
WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs no
    recomputation of what came before, and nondeterministic columns keep their values.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(name: str = "text") -> Column:
    """The UTF-8 bytes of a text column; NULL stays NULL."""
    return F.col(name).cast("binary")


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so that few long texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of letters, digits and all non-ASCII characters; NULL has none."""
    return (text or b"").lower().translate(WORD_BYTES).split()
