"""Near-duplicate documents: 64-bit fingerprints that differ in few bits, found with a Golay code.

A fingerprint is cut into three segments. If two fingerprints differ in at most four bits, then
either one segment is equal in both, or two segments differ in one bit each. Equal segments are keys
as they are. For the second case each segment is decoded in the binary Golay code, whose codewords
are at most three bits from any 23-bit word: a word at distance three lies at distance four from five
further codewords, and of two words one bit apart, the nearest codeword of one is always among
these up to six of the other. Each key joins a segment's nearest codeword with a near codeword of
another segment. Fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pricewright.llm.common import documents, slices, stored, text_bytes
from pricewright.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
GENERATOR = 0b101011100011  # of the binary Golay code of length 23
BUCKET = 4096  # fingerprints with one key that are compared in one task; larger groups go another way


def fingerprint(text: bytes | None) -> int:
    """Majority vote over the bits of the XXH64 hashes of all four-word shingles; no words: 0."""
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.append(0, ends[:-1] + 1)
    if len(words) >= SHINGLE_WORDS:
        starts, ends = starts[:1 - SHINGLE_WORDS], ends[SHINGLE_WORDS - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 65536):
        spans = zip(starts[at:at + 65536].tolist(), ends[at:at + 65536].tolist())
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint of the whole text as a signed 64-bit number."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            fps = pa.array([fingerprint(t) for t in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), fps], names=["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes()).mapInArrow(hashed, f"doc_id {kind}, fp long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """For each syndrome the errors of up to four bits that cause it, fewest bits first, -1 for none."""
    table, filled = np.full((2048, 6), -1, np.int64), np.zeros(2048, np.int64)
    for bits in range(5):
        flips = np.array([sum(1 << b for b in c) for c in combinations(range(23), bits)], np.int64)
        for flip, syndrome in zip(flips, _syndrome(flips)):
            if bits < 4 or filled[syndrome] and table[syndrome, 0].item().bit_count() == 3:
                table[syndrome, filled[syndrome]] = flip
                filled[syndrome] += 1
    return table


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords near each 23-bit word: the nearest first, then -1 or up to five more."""
    errors = _errors()[_syndrome(words)]
    return np.where(errors >= 0, (words[:, None] ^ errors) >> 11, -1)


def keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the fingerprints, with the position of the fingerprint that each belongs to."""
    owner, found = [], []
    at = np.arange(len(fps))
    words = [(fps.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << length) - 1) for first, length in SEGMENTS]
    near = [near_codewords(w) for w in words]
    for kind, word in enumerate(words):
        owner.append(at)
        found.append(word << 3 | kind)
    for kind, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2), len(SEGMENTS)):
        for a, b in [(near[i][:, :1], near[j]), (near[i][:, 1:], near[j][:, :1])]:
            key = (a << 12 | b) << 3 | kind
            real = (a >= 0) & (b >= 0)
            owner.append(np.broadcast_to(at[:, None], real.shape)[real])
            found.append(key[real])
    return np.concatenate(owner), np.concatenate(found)


def _forest(fps: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all members of one group which are joined by steps of few bits."""
    left, front = np.arange(len(fps)), []
    while len(left):
        if not front:
            front, left = [left[0]], left[1:]
        here = front.pop()
        close = np.bitwise_count(fps[left] ^ fps[here]) <= MAX_BITS
        for other in left[close]:
            yield ids[here], ids[other]
        front += left[close].tolist()
        left = left[~close]


def _compare(key: np.ndarray, fp: np.ndarray, rep: np.ndarray) -> list[np.ndarray]:
    """Links within groups of equal keys that stand together: for large groups a forest of them."""
    fp = fp.view(np.uint64)
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
    sizes = np.diff(np.append(starts, len(key)))
    links = [np.array([*_forest(fp[s:s + n], rep[s:s + n])], np.int64).reshape(-1, 2)
             for s, n in zip(starts[sizes > 32], sizes[sizes > 32])]
    small = np.flatnonzero(np.repeat(sizes <= 32, sizes))
    for step in range(1, 32):
        small = small[small + step < len(key)]
        small = small[key[small] == key[small + step]]
        close = small[np.bitwise_count(fp[small] ^ fp[small + step]) <= MAX_BITS]
        links.append(np.stack([rep[close], rep[close + step]], 1))
    return links


def near_links(unique: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect fingerprints (``fp``, ``rep``) as all pairs within four bits would.

    A key held by more than ``BUCKET`` fingerprints isn't compared in one task. Its fingerprints are
    linked through all 2,081 words within two bits of each instead: two that share such a word are
    within four bits, and any two within four bits share one. That takes rows in proportion to them.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 8192):
            fps, reps = (batch.column(i).to_numpy() for i in range(2))
            owner, found = keys(fps)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(fps[owner]), pa.array(reps[owner])],
                                             names=["key", "fp", "rep"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, crowded = [np.empty(0, np.int64)] * 3, None
        for batch in _then_none(batches):
            new = [batch.column(i).to_numpy() for i in range(3)] if batch else [np.empty(0, np.int64)] * 3
            key, fp, rep = (np.concatenate(x) for x in zip(held, new))
            if not len(key):
                continue
            over = key == crowded  # more of a group that was found too large
            last = np.searchsorted(key, key[-1]) if batch else len(key)  # the last group may go on
            if len(key) - last > BUCKET:
                crowded, last = key[-1], len(key)
                over |= key == crowded
            done = np.arange(len(key)) < last
            pairs = np.concatenate(_compare(key[done & ~over], fp[done & ~over], rep[done & ~over]) or [np.empty((0, 2), np.int64)])
            pairs = np.unique(np.sort(pairs, 1), axis=0)
            held = [x[~done & ~over] for x in (key, fp, rep)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([pairs[:, 0], rep[over]])), pa.array(np.concatenate([pairs[:, 1], fp[over]])),
                 pa.array(np.arange(len(pairs) + over.sum()) >= len(pairs))], names=["a", "b", "crowded"])

    spread = unique.mapInArrow(keyed, "key long, fp long, rep long")
    found = stored(spread.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "a long, b long, crowded boolean"), "near")
    flips = [0, *(1 << i for i in range(64)), *(1 << i | 1 << j for i, j in combinations(range(64), 2))]
    signed = F.array(*[F.lit(f - (1 << 64) if f >> 63 else f) for f in flips])
    around = (found.where("crowded").select(F.col("a").alias("rep"), F.col("b").alias("fp")).distinct()
              .select("rep", F.explode(F.transform(signed, lambda f: f.bitwiseXOR(F.col("fp")))).alias("word")))
    first = F.first("rep").over(Window.partitionBy("word").orderBy("rep").rowsBetween(Window.unboundedPreceding, 0))
    return found.where("NOT crowded").select("a", "b").unionByName(
        around.select("rep", first.alias("first")).where("rep != first").select(F.col("rep").alias("a"), F.col("first").alias("b")).distinct())


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document and the smallest ``doc_id`` reachable by steps of at most four bits.

    NULL and wordless texts share fingerprint zero. Documents with equal fingerprints are one node
    with the smallest of their ids. A document without an id gets its group's component; it adds
    no node of its own.
    """
    each = stored(fingerprints(docs), "fingerprints")
    unique = stored(each.groupBy("fp").agg(F.min("doc_id").alias("rep")).where("rep IS NOT NULL"), "unique-fingerprints")
    labels = components(near_links(unique)).withColumnRenamed("node", "rep")
    reached = unique.join(labels, "rep", "left").select("fp", F.coalesce("component", "rep").alias("component_id"))
    return each.join(reached, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(documents(spark, tables_dir))
