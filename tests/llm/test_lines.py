"""Repeated lines against a plain count, and the cuckoo filter on its own."""

import random
from collections import defaultdict

import numpy as np
import pytest

from pricewright.llm.cuckoo import CuckooFilter
from pricewright.llm.lines import LineIndex

SPACE = " \t\n\x0b\x0c\r"


def plain(docs):
    """Texts without the lines that three documents hold, but for the document with the largest id."""
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))

    held = defaultdict(set)
    for doc, text in docs.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                held[key(line)].add(doc)
    out = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held[key(x)]) < 3 or max(held[key(x)]) == doc]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def changes(spark, sign, docs):
    return spark.createDataFrame([(sign, d, t, "clash") for d, t in docs.items()],
                                 "sign int, doc_id long, text string, key string").repartition(3)


def cleaned(index, frame):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in index.clean(frame).collect()}


def test_additions_and_deletions_equal_a_plain_count(spark, scratch):
    dice = random.Random(4)
    lines = ["", "short", "É" * 10, "É" * 20, "x" * 19, *[f"Made-up line number {i} of this test" for i in range(12)]]
    def text():
        return "\n".join(dice.choice(["", " ", "\t"]) + dice.choice((str, str.upper))(dice.choice(lines)) + dice.choice(["", "\r"])
                         for _ in range(dice.randrange(9)))
    first, second = ({i: text() for i in range(a, a + 30)} for a in (0, 30))
    first[3] = None
    index = LineIndex(spark, f"{scratch}/lines", shards=3)
    index.commit(1, changes(spark, None, first).unionByName(changes(spark, 1, {5: first[5]})))  # one row twice
    assert cleaned(index, changes(spark, 1, first)) == plain(first)
    index.commit(2, changes(spark, 1, second))
    index.commit(2, changes(spark, 1, second))  # a replay
    both = first | second
    assert cleaned(index, changes(spark, 1, both)) == plain(both)
    gone = {d: both[d] for d in dice.sample(sorted(both), 35)}
    index.commit(3, changes(spark, -1, gone))
    left = {d: t for d, t in both.items() if d not in gone}
    assert cleaned(index, changes(spark, 1, left)) == plain(left)
    index.commit(4, changes(spark, 1, gone))
    assert cleaned(index, changes(spark, 1, both)) == plain(both)
    with pytest.raises(ValueError):
        index.commit(2, changes(spark, 1, first))


def test_documents_without_id_stay_whole_and_no_documents_are_fine(spark, scratch):
    index = LineIndex(spark, f"{scratch}/lines", shards=2)
    none = changes(spark, 1, {1: "a"}).limit(0)
    index.commit(0, none)
    assert index.clean(none).count() == 0
    line = "A line that each of these documents holds"
    docs = changes(spark, 1, {i: line for i in range(4)})
    docs = docs.unionByName(docs.selectExpr("sign", "CAST(NULL AS long) AS doc_id", "text", "key"))
    index.commit(1, docs)
    got = [(r.doc_id, r.text) for r in index.clean(docs).collect()]
    assert sorted(got, key=str) == sorted([(0, ""), (1, ""), (2, ""), (3, line)] + [(None, line)] * 4, key=str)


def test_cuckoo_filter_keeps_all_keys_and_forgets_deleted_ones():
    keys = np.random.default_rng(1).integers(0, 2 ** 63, 60_000, dtype=np.int64)
    held = CuckooFilter.for_keys(50_000)
    held.insert(keys[:50_000])
    assert held.contains(keys[:50_000]).all() and held.contains(keys[50_000:]).mean() < 0.001
    held.delete(keys[:20_000])
    held = CuckooFilter.from_bytes(held.to_bytes())
    assert held.contains(keys[20_000:50_000]).all() and held.contains(keys[:20_000]).mean() < 0.001
    assert np.count_nonzero(held.slots) == 30_000
