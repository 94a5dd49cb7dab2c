import random

from pricewright.llm import passages

SCHEMA = "doc_id long, text string, spans string"


def brute(rows):
    first = {}
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49) if doc_id is not None else ():
            first[data[i:i + 50]] = min(doc_id, first.get(data[i:i + 50], doc_id))
    out = []
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49) if doc_id is not None else ():
            if first[data[i:i + 50]] < doc_id:
                gone[i:i + 50] = [True] * 50
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def test_every_shared_passage_goes_to_the_byte(spark, monkeypatch):
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choices("abcdé ", k=n))
    parts = [noise(n) for n in (49, 50, 51, 60, 75, 120, 400)]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 200, "ab" * 100, parts[6], parts[6], noise(70_000) + parts[5] + noise(99)]
    for _ in range(120):
        texts.append("".join(rng.choice(parts)[rng.randrange(3):] if rng.random() < 0.5 else noise(rng.randrange(80)) for _ in range(5)))
    rows = [(i, t, "") for i, t in enumerate(texts)] + [(None, parts[6], ""), (12, texts[12], ""), (13, parts[4], "")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = sorted(brute(rows), key=repr)
    for crowd, remembered in ((5000, 500_000), (3, 0)):
        monkeypatch.setattr(passages, "CROWD", crowd)
        monkeypatch.setattr(passages, "REMEMBERED", remembered)
        got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept or b"")) for r in passages.cut_passages(docs).collect()]
        assert sorted(got, key=repr) == want
    assert passages.cut_passages(docs.limit(0)).collect() == []
