import random

import numpy as np

from pricewright.llm import decontamination as d


def plain_score(item, passage):
    """Smith-Waterman, cell by cell."""
    score, best = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)], 0
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            score[i][j] = max(0, score[i - 1][j - 1] + (1 if a == b else -1), score[i - 1][j] - 1, score[i][j - 1] - 1)
            best = max(best, score[i][j])
    return best


def test_alignment_equals_the_plain_recurrence():
    rng = np.random.default_rng(1)
    items, passages = rng.integers(1, 4, (40, 9)), rng.integers(0, 4, (40, 17))
    assert d.align(items, passages)[0].tolist() == [plain_score(i, p) for i, p in zip(items.tolist(), passages.tolist())]


def test_copies_and_edited_copies_are_found(spark, monkeypatch):
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [[word() for _ in range(30)] + ["as", "we", "all", "know"] for _ in range(6)]
    edited = [w if i % 7 else "other" for i, w in enumerate(items[1])]
    del edited[10]
    filler = lambda n: [word() for _ in range(n)]
    docs = [(0, filler(50) + items[0] + filler(9)), (1, edited), (2, filler(300) + ["as", "we", "all", "know"]),
            (3, filler(40) + items[2][:12]), (4, items[3] + filler(20_000) + items[4]), (5, items[0]), (6, items[0])]
    rows = [(i, ", ".join(w).upper(), 0.5) for i, w in docs] + [(7, None, 0.0), (8, "", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    tests = spark.createDataFrame([(i, " ".join(w), "") for i, w in enumerate(items)] + [(8, None, ""), (9, "a b", "")], "item_id long, text string, doc_id string")
    for block in (20_000, 3):
        monkeypatch.setattr(d, "BLOCK_ITEMS", block)
        got = {(r.doc_id, r.item_id): r for r in d.contaminated(docs, tests).collect()}
        assert set(got) == {(0, 0), (1, 1), (4, 3), (4, 4), (5, 0), (6, 0)}
    assert got[0, 0].score == 1.0 and got[0, 0].last_word == 83 and got[4, 4].last_word == 34 + 20_000 + 33
    assert 0.5 <= got[1, 1].score < 0.8
    assert d.contaminated(docs.limit(0), tests).collect() == []
    assert d.contaminated(docs, tests.limit(0)).collect() == []


def test_an_edited_copy_in_many_documents_is_found_in_all(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [[f"{name}{i}" for i in range(20)] for name in "abc"]
    edited = [[w if i % 4 != 3 or i == 19 else "other" for i, w in enumerate(item)] for item in items]
    rows = [(i, [word() for _ in range(i)] + edited[i % 2] + [word() for _ in range(30)]) for i in range(100)]
    # Item 1 is also copied once verbatim; a common phrase of item 2 stands alone in many documents.
    rows += [(100, items[1])] + [(200 + i, [word() for _ in range(40)] + items[2][:3]) for i in range(50)] + [(300, items[2])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in d.contaminated(docs, tests).collect()}
    assert got == {(i, i % 2): 0.6 for i in range(100)} | {(100, 1): 1.0, (300, 2): 1.0}


def test_the_way_of_frequent_seeds_loses_no_copy():
    rng = np.random.default_rng(4)
    items = d.Items([(i, " ".join(f"w{w}" for w in rng.integers(0, 12, rng.integers(3, 40))).encode()) for i in range(60)])
    pairs = 0
    for _ in range(60):
        words = items.number(" ".join(f"w{w}" for w in rng.integers(0, 20, 300)).encode())
        scores = []
        for rare in (True, False):
            items.rare[:] = rare
            found = {}
            d._score(items, [(0, item, start, words[start:end]) for item, start, end in d._passages(items, words, 0.5)], found, 0.5)
            scores.append({pair: score for pair, (score, _) in found.items()})
        assert scores[0] == scores[1]
        pairs += len(scores[0])
    assert pairs > 20


def test_short_items_are_found_word_for_word(spark):
    texts = ["yes", "No, yes!", "a b a", "b a", "ab", "a, B yes a b", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([(1, "Yes"), (2, "a b"), (3, "yes"), (4, ""), (5, "never seen")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.score, r.last_word) for r in d.contaminated(docs, tests).collect()}
    assert got == {(0, 1, 1.0, 0), (0, 3, 1.0, 0), (1, 1, 1.0, 1), (1, 3, 1.0, 1), (2, 2, 1.0, 1), (5, 1, 1.0, 2), (5, 3, 1.0, 2), (5, 2, 1.0, 4)}


def test_search_equals_aligning_every_item_with_every_text(spark):
    """Texts of few different words, so that seeds are frequent and copies overlap."""
    rng = random.Random(9)
    items = [[f"w{rng.randrange(30)}" for _ in range(rng.randrange(8, 14))] for _ in range(8)]
    texts = []
    for _ in range(40):
        copy = [w for w in rng.choice(items) if rng.random() > 0.1]
        texts.append([f"w{rng.randrange(30)}" for _ in range(rng.randrange(12))] + copy + [f"x{rng.randrange(9)}"] * rng.randrange(9))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.score, 9) for r in d.contaminated(docs, tests).collect()}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            score = plain_score(item, text) / len(item)
            seeded = any(item[a:a + 3] == text[b:b + 3] for a in range(len(item) - 2) for b in range(len(text) - 2))
            assert got.get((i, j), 0) == (round(score, 9) if seeded and score >= d.MIN_SCORE else 0), (i, j)
