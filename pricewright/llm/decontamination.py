"""Find documents that hold a test item of a benchmark, word for word or edited.

Three-word runs of the items are the seeds. How many documents hold each is counted over the whole
corpus. A rare one joins its document to the item. Phrases that everybody uses say little, so a
frequent one joins them only if enough of the item's words stand around it to reach the least score;
this leaves out no copy. Around each join the document's passage and the item are aligned with
Smith-Waterman: 1 for an equal word, -1 for a different, missing or additional one. The best score,
divided by the item's words, is 1 for a verbatim copy.

The benchmark is taken in blocks of bounded size, each against all documents, so its size is free.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pricewright.llm.common import documents, slices, text_bytes, words_of

SEED_WORDS = 3
RARE = 8  # a seed is rare if at most so many times the documents of the item's median seed hold it
MIN_SCORE = 0.5
BLOCK_ITEMS = 20_000  # items that are matched in one pass over the documents
BLOCK_BYTES = 64 << 20  # of their texts


class Items:
    """One block of benchmark items as word numbers, with their seeds."""

    def __init__(self, rows: list[tuple[int, bytes | None]]):
        self.vocabulary: dict[bytes, int] = {}
        self.ids, self.words = [], []
        for item_id, text in rows:
            self.ids.append(item_id)
            self.words.append(np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)], np.int64))
        places = [(code, item, at) for item, words in enumerate(self.words) for at, code in enumerate(self.codes(words).tolist())]
        self.places = np.array(sorted(places), np.int64).reshape(-1, 3)  # code, item and first word
        self.rare = np.ones(len(places), bool)
        self.seeds, self.first = np.unique(self.places[:, 0], return_index=True)
        self.last = np.append(self.first[1:], len(places))
        self.sizes = np.array([len(words) for words in self.words], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.all_words = np.concatenate([np.zeros(0, np.int64), *self.words])
        self.short: dict[int, list[int]] = {}  # items too short for a seed, by the number of their words
        for item, words in enumerate(self.words):
            for code in self.short_codes(words)[-1:].tolist() if len(words) < SEED_WORDS else ():
                self.short.setdefault(code, []).append(item)

    def short_codes(self, words: np.ndarray) -> np.ndarray:
        """A number for each word, and then for each pair of words; 0 where a word is in no item."""
        a, b = words[:-1], words[1:]
        return np.append(words, np.where((a > 0) & (b > 0), a * (len(self.vocabulary) + 1) + b, 0))

    def codes(self, words: np.ndarray) -> np.ndarray:
        """A number for each run of three words; 0 where a word is in no item.

        Beyond two million different words the numbers wrap around, and a seed may join in vain.
        """
        a, b, c = words[:-2], words[1:-1], words[2:]
        size = len(self.vocabulary) + 1
        return np.where((a > 0) & (b > 0) & (c > 0), (a * size + b) * size + c, 0)

    def number(self, text: bytes | None) -> np.ndarray:
        words = words_of(text)
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the seeds stand in a text, and which they are."""
        codes = self.codes(words)
        at = np.flatnonzero(codes)
        if not len(at) or not len(self.seeds):
            return at[:0], at[:0]
        seed = np.minimum(np.searchsorted(self.seeds, codes[at]), len(self.seeds) - 1)
        found = self.seeds[seed] == codes[at]
        return at[found], seed[found]

    def short_hits(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Each item of one or two words that stands in a text word for word, and its last place there."""
        if not self.short:
            return
        codes = self.short_codes(words)
        places = np.append(np.arange(len(words)), np.arange(1, len(words)))
        known = np.flatnonzero(np.isin(codes, list(self.short)))
        for code, last in dict(zip(codes[known].tolist(), places[known].tolist())).items():
            yield from ((item, last) for item in self.short[code])

    def mark_rare(self, holders: dict[int, int]) -> None:
        """Tell rare seeds from those that far more documents hold than the median of the item's seeds in use."""
        held = pd.Series([holders.get(code, 0) for code in self.places[:, 0].tolist()], dtype="int64")
        median = held.where(held > 0).groupby(self.places[:, 1]).transform("median")
        self.rare = (held <= RARE * median).to_numpy(bool)

    def joined(self, seed: int, place: int, words: np.ndarray, min_score: float) -> np.ndarray:
        """The rows of ``places`` that a seed at a place of a text joins to the text."""
        rows, rare = self.places[self.first[seed]:self.last[seed]], self.rare[self.first[seed]:self.last[seed]]
        if rare.all():
            return rows
        return np.concatenate([rows[rare], self.reachable(rows[~rare], place, words, min_score)])

    def reachable(self, rows: np.ndarray, place: int, words: np.ndarray, min_score: float) -> np.ndarray:
        """The rows whose item can reach the score: each point takes one of its words near the place."""
        sizes = self.sizes[rows[:, 1]]
        reach = int(sizes.max()) + 2 * slack_of(int(sizes.max()))  # no passage of these items goes further
        near = np.zeros(len(self.vocabulary) + 1, bool)
        near[words[max(0, place - reach):place + reach]] = True
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[rows[:, 1]] - ends + sizes, sizes)
        return rows[np.add.reduceat(near[self.all_words[at]], ends - sizes, dtype=np.int64) / sizes >= min_score]


def slack_of(size: int) -> int:
    """By how many words a copy of an item may be shifted or stretched."""
    return size // 4 + 4


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best Smith-Waterman score of each row of word numbers, and where it ends in the passage.

    Rows are padded: items with -1, passages with -2. Word 0 stands for any word outside the items.
    """
    score = np.zeros((len(items), passages.shape[1] + 1), np.int32)
    step = np.arange(score.shape[1], dtype=np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for i in range(items.shape[1]):
        turn = np.maximum(score - 1, 0)
        np.maximum(turn[:, 1:], score[:, :-1] + np.where(passages == items[:, i:i + 1], 1, -1), out=turn[:, 1:])
        score = np.maximum.accumulate(turn + step, axis=1) - step  # words left out of the passage
        at = score.argmax(1)
        top = score[np.arange(len(items)), at]
        end = np.where(top > best, at - 1, end)
        best = np.maximum(best, top)
    return best, end


def _passages(items: Items, words: np.ndarray, min_score: float) -> Iterator[tuple[int, int, int]]:
    """Item, start and end of each passage of a text that a seed joins to an item."""
    at, seed = items.hits(words)
    seen = set()
    for place, s in zip(at.tolist(), seed.tolist()):
        for _, item, first in items.joined(s, place, words, min_score).tolist():
            size = len(items.words[item])
            slack = slack_of(size)
            start = (place - first) // slack * slack  # seeds of one copy share a start, or two
            if (item, start) not in seen:
                seen.add((item, start))
                yield item, max(0, start - slack), start + size + 2 * slack


def contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """One row per document and item it holds: ``doc_id``, ``item_id``, ``score``, ``last_word``.

    ``last_word`` is the place of the copy's last word in the document, from 0. Items of one or two
    words have no seed; they are found word for word, so a benchmark of single common words finds most
    documents. NULL texts and items without words hold nothing.
    """
    total = benchmark.agg(F.count("*").alias("items"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(1, -(-total.items // BLOCK_ITEMS), -(-total.bytes // BLOCK_BYTES))
    numbered = benchmark.select("item_id", text_bytes(), F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    return reduce(DataFrame.unionByName, [
        _search(docs, Items([(r.item_id, r.text) for r in numbered.where(F.col("block") == block).collect()]),
                benchmark.schema["item_id"].dataType.simpleString(), min_score) for block in range(blocks)])


def _search(docs: DataFrame, items: Items, item_kind: str, min_score: float) -> DataFrame:
    texts = docs.select("doc_id", text_bytes())

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(items.seeds), np.int64)
        for batch in slices(batches):
            for text in batch.column(1).to_pylist():
                holders[np.unique(items.hits(items.number(text))[1])] += 1
        some = holders > 0
        yield pa.RecordBatch.from_arrays([pa.array(items.seeds[some]), pa.array(holders[some])], names=["seed", "docs"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found: dict[tuple[int, int], tuple[float, int]] = {}
            joined = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                words = items.number(text)
                found.update(((row, item), (1.0, last)) for item, last in items.short_hits(words))
                for item, start, end in _passages(items, words, min_score):
                    joined.append((row, item, start, words[start:end]))
                    if len(joined) == 256:
                        _score(items, joined, found, min_score)
                        joined = []
            _score(items, joined, found, min_score)
            ids = batch.column(0).take(pa.array([row for row, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([items.ids[item] for _, item in found], item_type), pa.array([s for s, _ in found.values()], pa.float64()),
                 pa.array([end for _, end in found.values()], pa.int64())], names=["doc_id", "item_id", "score", "last_word"])

    item_type = pa.int64() if item_kind == "bigint" else pa.int32() if item_kind == "int" else pa.string()
    counts = texts.mapInArrow(held, "seed long, docs long").groupBy("seed").agg(F.sum("docs").alias("docs"))
    items.mark_rare({r.seed: r.docs for r in counts.collect()})  # at most one row per seed of the block
    return texts.mapInArrow(scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {item_kind}, "
                                    "score double, last_word long")


def _score(items: Items, joined: list, found: dict, min_score: float) -> None:
    """Align the joined passages and keep each document's best score for an item."""
    if not joined:
        return
    tests = [items.words[item] for _, item, _, _ in joined]
    left = np.full((len(joined), max(map(len, tests))), -1, np.int64)
    right = np.full((len(joined), max(len(x[3]) for x in joined)), -2, np.int64)
    for i, (test, (_, _, _, words)) in enumerate(zip(tests, joined)):
        left[i, :len(test)], right[i, :len(words)] = test, words
    best, end = align(left, right)
    for (row, item, start, _), test, top, last in zip(joined, tests, best.tolist(), end.tolist()):
        score = top / len(test)
        if score >= min_score and score > found.get((row, item), (0.0, 0))[0]:
            found[row, item] = score, start + last


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that the documents hold."""
    return contaminated(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
