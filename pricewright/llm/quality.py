"""Drop low-quality documents with a cascade of rules, cheapest rejections first.

Every document gets its base counts. Those that pass the base limits go through a list of rules and
leave at the first one that rejects them. What a rule costs and whom it rejects is measured on a
sample; the rules then run in the order of rejections per second among the documents still left.
The order changes the time, never the verdict.
"""

from __future__ import annotations

import time
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pricewright.llm.common import documents, slices, text_bytes

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\x0c"
CONTINUATION = bytes(range(0x80, 0xC0))  # second and later bytes of a UTF-8 character
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
SAMPLE_ROWS = 2000  # documents on which costs and rejections are measured


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in a three-word window found twice or more."""
    if len(words) < 4:
        return 0
    codes: dict[bytes, int] = defaultdict(count().__next__)
    code = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    pairs = code[:-1] * len(codes) + code[1:]
    if len(codes) > 2_000_000:  # keep the product below within 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(codes) + code[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    covered = np.zeros(len(words), bool)
    for offset in range(3):
        covered[offset: offset + len(found)] |= found
    return int(covered.sum())


class Profile:
    """Base counts of one text, with the words that the rules share."""

    def __init__(self, text: bytes | None):
        self.text = text or b""
        self.words = self.text.split()
        self.n_words = len(self.words)
        self.word_chars = len(self.text.translate(None, SPACE + CONTINUATION))
        self.n_symbols = len(self.text) - len(self.text.translate(None, SYMBOLS))
        self.lines = [line for line in self.text.split(b"\n") if line.strip()]
        self.n_dup_lines = len(self.lines) - len(set(self.lines))
        self.n_repeat_words = repeated_words(self.words)

    @property
    def failed(self) -> bool:
        return self.n_words < 50 or 100 * self.n_repeat_words > 50 * self.n_words


def _shouts(p: Profile) -> bool:
    upper = len(p.text) - len(p.text.translate(None, UPPER))
    return upper > 0.4 * (upper + len(p.text) - len(p.text.translate(None, LOWER)))


def _word_length(p: Profile) -> bool:
    return not 2 <= p.word_chars / p.n_words <= 15


# Each rule sees a text of at least one word and says whether it rejects it.
RULES: dict[str, Callable[[Profile], bool]] = {
    "mostly symbols": lambda p: p.n_symbols > 0.3 * p.n_words,
    "exclamations": lambda p: p.text.count(b"!") > 0.3 * p.n_words,
    "capital letters": _shouts,
    "word length": _word_length,
    "repeated lines": lambda p: p.n_dup_lines > 0.5 * len(p.lines),
    "one word dominates": lambda p: Counter(p.words).most_common(1)[0][1] > 0.2 * p.n_words,
}


def measure(sample: DataFrame) -> list[tuple[frozenset[str], int, dict[str, float]]]:
    """Run every rule on every sampled document that passes the base limits.

    Returns one entry for each set of rules that rejected the same documents: the set, how many
    documents, and the seconds spent on each rule. That is at most two to the power of the rules.
    """
    names = list(RULES)

    def timed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(len(names) + 1))
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                profile = Profile(text)
                if profile.failed:
                    continue
                rejected, spent = 0, np.ones(len(names) + 1)
                for i, name in enumerate(names):
                    began = time.perf_counter()
                    rejected |= RULES[name](profile) << i
                    spent[i + 1] = time.perf_counter() - began
                seen[rejected] += spent
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.int64()), pa.array([s.tolist() for s in seen.values()], pa.list_(pa.float64()))],
                names=["rejected", "spent"])

    sums = [F.sum(F.col("spent")[i]).alias(f"s{i}") for i in range(len(names) + 1)]
    rows = sample.select(text_bytes()).mapInArrow(timed, "rejected long, spent array<double>").groupBy("rejected").agg(*sums)
    return [(frozenset(n for i, n in enumerate(names) if r.rejected >> i & 1), int(r.s0),
             {n: r[f"s{i + 1}"] for i, n in enumerate(names)}) for r in rows.collect()]


def cascade_order(measured: list[tuple[frozenset[str], int, dict[str, float]]]) -> list[str]:
    """Rules by rejections per second, each judged on the documents that earlier ones let through."""
    left, order = list(measured), []
    while len(order) < len(RULES):
        def gain(name: str) -> tuple[float, float]:
            seconds = sum(spent[name] for _, _, spent in left) + 1e-9
            return sum(n for rejected, n, _ in left if name in rejected) / seconds, -seconds
        best = max((name for name in RULES if name not in order), key=gain)
        order.append(best)
        left = [x for x in left if best not in x[0]]
    return order


def judge(docs: DataFrame, order: list[str]) -> DataFrame:
    """Base counts and verdict of every document's whole text; a NULL or empty text has no words and fails."""
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = [RULES[name] for name in order]
        for batch in slices(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                p = Profile(text)
                failed = p.failed
                rows.append((p.n_words, p.word_chars, p.n_symbols, p.n_dup_lines, p.n_repeat_words, failed,
                             not failed and not any(rejects(p) for rejects in rules)))
            columns = [batch.column(0), *(pa.array(c) for c in zip(*rows))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names[1:6]) + ", base_failed boolean, kept boolean"
    return docs.select("doc_id", text_bytes()).mapInArrow(judged, schema)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents with the rules in the order measured on a sample of them."""
    docs = documents(spark, tables_dir)
    share = min(1.0, SAMPLE_ROWS / max(docs.count(), 1))
    return judge(docs, cascade_order(measure(docs.sample(share, seed=7))))
