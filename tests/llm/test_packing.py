import random
from collections import defaultdict

from pricewright.llm.packing import LENGTHS, best_fit, pack


def test_pieces_are_whole_and_fit(spark):
    rng = random.Random(1)
    counts = [(i, rng.choice([0, 30, 400, 700, 1500, 5000, 40_000]) + rng.randrange(90)) for i in range(3000)] + [(None, None), (7, 7), (7, 7)]
    out = pack(spark.createDataFrame(counts, "doc_id long, n_tokens long")).collect()
    assert sum(r.n_tokens for r in out) == sum((n or 0) + 1 for _, n in counts)
    sequences, docs = defaultdict(list), defaultdict(list)
    for r in out:
        sequences[r.sequence].append(r)
        docs[r.doc_id].append((r.first_token, r.n_tokens))
    for rows in sequences.values():
        rows.sort(key=lambda r: r.position)
        used = 0
        for r in rows:
            assert r.position == used
            used += r.n_tokens
        assert {r.sequence_length for r in rows} == {min(n for n in LENGTHS if n >= used)}
    for doc_id, n in counts[:3000]:
        if doc_id != 7:
            at = 0
            for first, size in sorted(docs[doc_id]):
                assert first == at
                at += size
            assert at == n + 1
    capacity = sum(rows[0].sequence_length for rows in sequences.values())
    assert sum(r.n_tokens for r in out) / capacity > 0.97
    assert pack(spark.createDataFrame([], "doc_id long, n_tokens long")).collect() == []


def test_best_fit_takes_the_fullest_sequence_and_shrinks_it():
    assert best_fit([60, 50, 39, 10], (64, 100)) == ([0, 1, 0, 1], [0, 0, 60, 50], [100, 64])
    assert best_fit([64, 1], (64, 100)) == ([0, 1], [0, 0], [64, 64])
    assert best_fit([]) == ([], [], [])


def test_best_fit_equals_trying_every_open_sequence():
    rng = random.Random(5)
    for _ in range(50):
        sizes = sorted((rng.randint(1, 100) for _ in range(80)), reverse=True)
        used, offsets = [], []
        for size in sizes:
            fullest = max((i for i, u in enumerate(used) if u + size <= 100), key=used.__getitem__, default=None)
            if fullest is None:
                fullest = len(used)
                used.append(0)
            offsets.append(used[fullest])
            used[fullest] += size
        sequence, offset, lengths = best_fit(sizes, (100,))
        assert offset == offsets and len(lengths) == len(used)
        assert sorted(sum(s for s, q in zip(sizes, sequence) if q == i) for i in range(len(used))) == sorted(used)
