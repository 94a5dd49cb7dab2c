"""From the documents table to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one before it kept. All but
the last return the columns of ``docs``. A document without an id can't be told apart from others
of its kind; no filter drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricewright.llm.common import documents, stored
from pricewright.llm.decontamination import SEED_WORDS, contaminated
from pricewright.llm.language import UNDETERMINED, fit, identify
from pricewright.llm.packing import pack_documents
from pricewright.llm.passages import cut_passages
from pricewright.llm.simhash import near_duplicates


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_readable(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: they have no text or no letters."""
    return _without(docs, identify(docs, fit(docs)).where(F.col("lang_pred") == UNDETERMINED))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("doc_id > component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which nothing is left.

    Where a cut splits a character, what is left of the character goes too.
    """
    kept = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") > 0, F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit(""))).otherwise(kept)
    new = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    others = tuple(c for c in docs.columns if c not in new)
    return (cut_passages(docs, others).where((F.col("n_removed") == 0) | (text != ""))
            .select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark's test item.

    Items of one or two words are left out: documents without any connection to the benchmark hold them too.
    """
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, contaminated(docs, benchmark.where(F.regexp_count("text", F.lit(r"\S+")) >= SEED_WORDS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_readable),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each reading what the one before it wrote."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
