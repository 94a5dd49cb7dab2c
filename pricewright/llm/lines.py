"""Removal of lines that many documents repeat, kept current as documents come and go.

A line's key is the line without white space at its ends and with A-Z lower-cased. The index keeps an
exact table of references, one row per key and document, and the number of documents of each key with the
largest id among them. Cuckoo filters, one a shard of keys, tell which keys are referenced at all: a new
batch counts its unknown keys on its own and looks up only the others in the exact table. A deletion takes
its references back, and a key that no document holds any more leaves its filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from pricewright.llm.common import documents, slices, stored, text_bytes
from pricewright.llm.cuckoo import CuckooFilter
from pricewright.operators.joins import join_by_key
from pricewright.session import fresh_dir
from pricewright.sources.publishing import Publication

MIN_LENGTH = 20  # code points of a key
MIN_DOCS = 3
SHARDS = 64  # one for each million lines or so keeps a shard's keys within 100 MB of a task
KEY = ["key", "check"]  # two halves of a 128-bit hash
REFERENCES = "key long, check long, doc_id long, change long"
COUNTS = "key long, check long, docs_before long, docs long, last_doc long"
FILTERS = "shard long, filters array<binary>"


def line_key(line: bytes) -> bytes | None:
    """Hash of a line's key; None if the key is too short to count."""
    key = line.strip().lower()
    if len(key) < MIN_LENGTH or len(key) < 4 * MIN_LENGTH and len(key.decode("utf-8", "replace")) < MIN_LENGTH:
        return None
    return blake2b(key, digest_size=16).digest()


def references(changes: DataFrame) -> DataFrame:
    """One row per key and document with the sum of its signs; documents without ``doc_id`` have none."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, docs, signs = [], [], []
            for doc, sign, text in zip(*(column.to_pylist() for column in batch.columns)):
                own = {line_key(line) for line in (text or b"").split(b"\n")} - {None}
                found += own
                docs += [doc] * len(own)
                signs += [sign] * len(own)
            halves = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(docs, pa.int64()),
                                              pa.array(signs, pa.int64())], names=[*KEY, "doc_id", "change"])

    given = changes.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("sign").cast("long"), F.lit(1)).alias("sign"), text_bytes())
    return given.mapInArrow(keys, REFERENCES).groupBy(*KEY, "doc_id").agg(F.sum("change").alias("change"))


def _filters(table: pa.Table) -> list[CuckooFilter]:
    return [CuckooFilter.from_bytes(f) for f in table["filters"][0].as_py()] if len(table) else []


def _known(keys: pa.Table, filters: pa.Table) -> pa.Table:
    """Mark the keys of one shard that its filters may hold."""
    values = keys["key"].to_numpy()
    known = np.zeros(len(values), bool)
    for each in _filters(filters):
        known |= each.contains(values)
    return keys.append_column("known", pa.array(known))


def _updated(keys: pa.Table, filters: pa.Table) -> pa.Table:
    """The filters of one shard after its keys came and went; a further one once they are full."""
    held = _filters(filters)
    if len(keys):
        values, came = keys["key"].to_numpy(), keys["came"].to_numpy()
        gone = values[~came]
        for each in held:
            here = each.contains(gone)
            each.delete(gone[here])
            gone = gone[~here]
        new = values[came]
        for each in held:
            each.insert(new[:each.room])
            new = new[min(each.room, len(new)):]
        if len(new):
            held.append(CuckooFilter.for_keys(2 * len(new)))
            held[-1].insert(new)
    shard = (keys if len(keys) else filters)["shard"][:1].cast(pa.int64())
    return pa.table({"shard": shard, "filters": pa.array([[f.to_bytes() for f in held]], pa.list_(pa.binary()))})


@dataclass(frozen=True)
class LineIndex:
    """The lines of all documents committed so far, kept in one folder.

    Batches have rising numbers. Committing the latest batch again replaces it, so a replay changes nothing.
    """

    spark: SparkSession
    root: str
    shards: int = SHARDS

    def _tables(self) -> Publication:
        return Publication(self.spark, self.root)

    def _batches(self) -> list[int]:
        return sorted(int(part.removeprefix("batch=")) for part in self._tables().versions())

    def _read(self, name: str, schema: str, batches: list[int]) -> DataFrame:
        return self._tables().read(name, [f"batch={b}" for b in batches], schema)

    def commit(self, batch: int, changes: DataFrame) -> None:
        """Add (``sign`` +1) and delete (``sign`` -1) documents: columns ``sign``, ``doc_id``, ``text``.

        A NULL sign counts as +1. A deletion needs the text that was added. A document counts once for
        a key however often it holds the line, also if its row is repeated.
        """
        earlier = self._batches()
        if any(b > batch for b in earlier):
            raise ValueError(f"batch {batch} comes after {earlier[-1]}")
        earlier = [b for b in earlier if b < batch]
        shard = F.pmod("check", F.lit(self.shards)).alias("shard")
        new = stored(references(changes), "line-references")
        held = F.col("change") > 0
        counts = new.groupBy(*KEY).agg(F.lit(0).cast("long").alias("docs_before"), F.count_if(held).alias("docs"),
                                       F.max(F.when(held, F.col("doc_id"))).alias("last_doc"))
        filters = self.spark.createDataFrame([], FILTERS)
        if earlier:
            filters = self._read("filters", FILTERS, earlier[-1:]).drop("batch")
            checked = stored(counts.select("*", shard).groupBy("shard").cogroup(filters.groupBy("shard"))
                             .applyInArrow(_known, f"{COUNTS}, shard long, known boolean"), "line-counts")
            known = checked.where("known").select(*KEY)
            log = self._read("references", REFERENCES, earlier).select("*", F.lit(0).alias("now"))
            log = log.drop("batch").unionByName(new.select("*", F.lit(1).alias("now")))
            before, after = F.sum(F.when(F.col("now") == 0, F.col("change")).otherwise(0)), F.sum("change")
            # Dealt out by document too, since one line may be in a third of them.
            by_doc = (log.join(known, KEY, "left_semi").repartition(*KEY, "doc_id").groupBy(*KEY, "doc_id")
                      .agg((before > 0).alias("before"), (after > 0).alias("after")))
            recounted = by_doc.groupBy(*KEY).agg(F.count_if("before").alias("docs_before"), F.count_if("after").alias("docs"),
                                                 F.max(F.when(F.col("after"), F.col("doc_id"))).alias("last_doc"))
            counts = checked.where("NOT known").select(*recounted.columns).unionByName(recounted)
        counts = stored(counts, "line-counts")
        turned = counts.where("(docs > 0) != (docs_before > 0)").select("key", (F.col("docs") > 0).alias("came"), shard)
        updated = (turned.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(_updated, FILTERS))
        self._tables().publish({"references": new, "counts": counts, "filters": updated}, f"batch={batch}")

    def repeated(self, min_docs: int = MIN_DOCS) -> DataFrame:
        """Keys that at least ``min_docs`` documents hold now, with the largest id among them."""
        counts = self._read("counts", COUNTS, self._batches())
        latest = counts.groupBy(*KEY).agg(F.max_by(F.struct("docs", "last_doc"), "batch").alias("now"))
        return latest.where(F.col("now.docs") >= min_docs).select(*KEY, "now.last_doc")

    def clean(self, docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
        """Documents without the lines that at least ``min_docs`` committed documents hold.

        The document with the largest id keeps them. Returns ``doc_id``, ``text``, ``n_lines`` (before) and
        ``n_dropped`` for each row of ``docs``. A NULL text is one empty line; documents without ``doc_id`` and
        documents that were never committed stay whole.
        """
        refs = self._read("references", REFERENCES, self._batches())
        # Stored first, so that Spark can split the join where a third of all documents hold one line. Deleted
        # references are left in: they name lines of texts that the table no longer has.
        repeated = stored(self.repeated(min_docs), "repeated-lines")
        drops = (refs.select(*KEY, "doc_id").join(repeated, KEY).where("doc_id != last_doc")
                 .groupBy("doc_id").agg(F.collect_set(F.struct(*KEY)).alias("drops")))
        given = join_by_key(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes()), drops, "doc_id")
        schema = StructType([StructField("doc_id", LongType()), StructField("text", BinaryType()),
                             StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
        return (given.select("doc_id", "text", "drops").mapInArrow(_without_lines, schema)
                .withColumn("text", F.col("text").cast("string")))


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts, lines, dropped = [], [], []
        for text, drops in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            text = text or b""
            own = text.split(b"\n")
            kept = own
            if drops:
                gone = {np.array([d["key"], d["check"]], np.int64).tobytes() for d in drops}
                kept = [line for line in own if line_key(line) not in gone]
                text = b"\n".join(kept)
            texts.append(text)
            lines.append(len(own))
            dropped.append(len(own) - len(kept))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()), pa.array(lines, pa.int64()),
                                          pa.array(dropped, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated lines: the older half is indexed first, then the newer half is added."""
    docs = documents(spark, tables_dir).select("doc_id", "text", F.lit(1).alias("sign"))
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    index = LineIndex(spark, fresh_dir(spark, "llm", "lines"))
    for batch, half in enumerate((F.col("doc_id") <= middle, F.col("doc_id") > middle)):
        index.commit(batch, docs.where(half))
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped",
                                    F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
