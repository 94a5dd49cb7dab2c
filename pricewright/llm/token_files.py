"""Token ids of a corpus in compact files, and back.

Ids are replaced by their rank of frequency in the corpus, so that common ones are small numbers.
Each rank takes one to four bytes in a data stream. Its length stands in a stream of control bytes,
four lengths to a byte, so a reader finds all positions by looking the control bytes up in a table.

A folder of token files holds ``blocks``, a table of both streams for up to 256 documents a row,
``ranks``, which gives each rank its id, and ``encoded``, the plain ids from which the blocks were made;
readers don't need it. Blocks follow ascending ``doc_id``: by ``shard``, then ``block``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pricewright.llm.common import documents, slices
from pricewright.session import fresh_dir

END = 1  # id that follows every document
KNOWN_WORDS = 1_000_000  # words whose ids each Python worker keeps
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1  # of the four numbers of a control byte
BLOCKS = "shard int, block int, doc_ids array<{}>, counts array<long>, control binary, data binary"


class WordIds:
    """Ids of words as little-endian numbers of type ``kind``, encoded when first asked for.

    The tokenizer never merges across white space, so a text's ids are those of its words in turn. The ids of all
    known words stand in one array; ``places`` tells each word's number, and the number where its ids start and end.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.kind = "<u2" if max(vocabulary.values()) < 1 << 16 else "<u4"
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that close a piece of a word
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.places: dict[str, int] = {}
        self.ids = np.array([END], self.kind)  # word 0 is the end of a text
        self.ends = np.array([0, 1])  # word i has the ids from ends[i] to ends[i + 1]

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of each of the distinct ``words``, and the ids and ends in which to look them up.

        New words are remembered while there is room; after that their ids are for this call only.
        """
        places = np.fromiter((self.places.get(word, -1) for word in words), np.int64, len(words))
        new = np.flatnonzero(places < 0)
        if not len(new):
            return places, self.ids, self.ends
        alike: dict[int, list[int]] = {0: [], 1: [], 2: []}
        for at in new.tolist():
            word = words[at]
            alike[1 if word.isalpha() else 2 if word[-1:] in (*".,;:!?",) and word[:-1].isalpha() else 0].append(at)
        ids, ends, known = [self.ids], [self.ends], len(self.ends) - 1
        for pieces, group in alike.items():
            texts = [words[at] for at in group]
            found, lengths = self._together(texts, pieces) or self._one_by_one(texts)
            places[group] = known + np.arange(len(group))
            known += len(group)
            ids.append(found)
            ends.append(ends[-1][-1] + np.cumsum(lengths))
            if not len(group):
                ends.pop()
        all_ids, all_ends = np.concatenate(ids), np.concatenate(ends)
        if len(all_ends) <= KNOWN_WORDS:
            self.places.update((words[at], int(places[at])) for at in new)
            self.ids, self.ends = all_ids, all_ends
        return places, all_ids, all_ends

    def _one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], self.kind), np.array([len(ids) for ids in found], np.int64)

    def _together(self, words: list[str], pieces: int) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of words that have at least ``pieces`` pieces each, encoded as one text, which is faster.

        If there are no more pieces than that in all, each word has just as many, and their ends tell the
        words apart. Otherwise the result is None.
        """
        if not words or not pieces:
            return None
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, self.kind)
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != pieces * len(words):
            return None
        return ids, np.diff(ends[pieces - 1::pieces], prepend=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each with the end id, and how many each text has; NULL is an empty text."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        places, ids, ends = self._learn(words.dictionary.to_pylist())
        bounds = split.offsets.to_numpy()
        bounds = bounds[1:] - bounds[0]
        used = np.insert(places[words.indices.to_numpy()], bounds, 0)  # word 0 after each text
        starts, lengths = ends[used], ends[used + 1] - ends[used]
        before = np.cumsum(lengths)
        found = ids[np.arange(before[-1] if len(before) else 0) + np.repeat(starts - before + lengths, lengths)]
        return found, np.diff(before[bounds + np.arange(len(bounds))], prepend=0)


@lru_cache(maxsize=1)
def _words(path: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
    return WordIds(path)


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of non-negative numbers below 2 ** 32."""
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fours = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    fours[:len(numbers)] = extra
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.tobytes(), data.tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack_numbers`` packed."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(lengths) - lengths
    stream = np.frombuffer(data, np.uint8)
    numbers = stream[starts].astype(np.uint32)
    for byte in range(1, 4):
        longer = np.flatnonzero(lengths > byte)
        numbers[longer] |= stream[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return numbers


def _encoded(docs: DataFrame, path: str, root: str) -> DataFrame:
    """``doc_id`` and the ids of every document, stored in ``root``, so that each text is encoded once.

    ``width`` is the number of bytes an id takes.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(path)
        width = np.dtype(words.kind).itemsize
        for batch in slices(batches, 1024):
            ids, counts = words.encode(batch.column(1))
            ends = np.append(0, np.cumsum(counts) * width).astype(np.int32)
            held = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([width] * len(counts), pa.int32()), held],
                                             names=["doc_id", "width", "ids"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, width int, ids binary"
    docs.select("doc_id", "text").mapInArrow(encoded, schema).write.option("compression", "zstd").parquet(f"{root}/encoded")
    return docs.sparkSession.read.schema(schema).parquet(f"{root}/encoded")


def _numbers(width: pa.Array, ids: pa.Array) -> np.ndarray:
    """All ids of a batch in one array."""
    return np.frombuffer(b"".join(ids.to_pylist()), f"<u{width[0].as_py()}")


def _ranked_ids(encoded: DataFrame) -> list[int]:
    """All ids of the corpus from the most to the least frequent; as many as the vocabulary, at most."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, np.int64)
        for batch in slices(batches):
            here = np.bincount(_numbers(*batch.columns))
            counts = np.pad(counts, (0, max(0, len(here) - len(counts))))
            counts[:len(here)] += here
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], names=["id", "n"])

    counts = encoded.select("width", "ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return [r.id for r in counts.orderBy(F.desc("n"), "id").collect()]


def write_tokens(docs: DataFrame, tokenizer_path: str, root: str) -> None:
    """Encode every document's whole text and write the token files of ``root``, a new folder."""
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    encoded = _encoded(docs, tokenizer_path, root)
    ids = _ranked_ids(encoded)
    rank = np.zeros(max(ids, default=0) + 1, np.uint32)
    rank[ids] = np.arange(len(ids))
    spark.createDataFrame(list(enumerate(ids)), "rank long, id long").coalesce(1).write.parquet(f"{root}/ranks")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        for block, batch in enumerate(slices(batches)):
            doc_ids, width, ids = batch.columns
            control, data = pack_numbers(rank[_numbers(width, ids)])
            row = [[shard], [block], [doc_ids.to_pylist()], [[len(t) // width[0].as_py() for t in ids.to_pylist()]], [control], [data]]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names=names)

    names = ["shard", "block", "doc_ids", "counts", "control", "data"]
    types = [pa.int32(), pa.int32(), None, pa.list_(pa.int64()), pa.binary(), pa.binary()]
    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(packed, BLOCKS.format(kind))
     .write.option("compression", "zstd").parquet(f"{root}/blocks"))


def _read(spark: SparkSession, root: str, value: str, of: Callable[[np.ndarray], object]) -> DataFrame:
    """One row per document of the files, with ``of`` its ids as a column of the given name and type."""
    blocks = spark.read.parquet(f"{root}/blocks")
    ids = np.array([r.id for r in spark.read.parquet(f"{root}/ranks").orderBy("rank").collect()] or [0], np.uint32)
    name = value.split()[0]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            shard, block, doc_ids, counts, control, data = (batch.column(i)[0] for i in range(6))
            counts = np.array(counts.as_py())
            texts = np.split(ids[unpack_numbers(control.as_py(), data.as_py(), counts.sum())], np.cumsum(counts)[:-1])
            n = len(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard.as_py()] * n, pa.int32()), pa.array([(block.as_py() << 32) + i for i in range(n)]),
                 doc_ids.values, pa.array(counts), pa.array([of(t) for t in texts])],
                names=["shard", "place", "doc_id", "n_tokens", name])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(decoded, f"shard int, place long, doc_id {kind}, n_tokens long, {value}")


def read_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, the end id included."""
    return _read(spark, root, "ids array<long>", lambda ids: ids.astype(np.int64)).select("doc_id", "ids")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids start in the corpus, how many they are, and their checksum.

    Starts are summed within each shard and moved up by the totals of the shards before it.
    """
    docs = _read(spark, root, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
    totals = (spark.read.parquet(f"{root}/blocks").groupBy("shard")
              .agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n")))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("shard", F.coalesce(F.sum("n").over(earlier.orderBy("shard")), F.lit(0)).alias("before"))
    inside = F.coalesce(F.sum("n_tokens").over(earlier.partitionBy("shard").orderBy("place")), F.lit(0))
    return (docs.withColumn("inside", inside).join(before, "shard")
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def token_digests_of_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and describe what they hold."""
    root = fresh_dir(spark, "llm", "tokens")
    write_tokens(documents(spark, tables_dir), tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), root)
    return token_digests(spark, root)
