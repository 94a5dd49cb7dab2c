import random
import re

import numpy as np
import xxhash

from pricewright.llm import simhash
from pricewright.llm.components import components

SCHEMA = "doc_id long, text string, fp string"


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(fps):
    label = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for i in fps:
            for j in fps:
                if label[j] < label[i] and (fps[i] ^ fps[j]).bit_count() <= 4:
                    label[i], changed = label[j], True
    return label


def test_documents_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"Wört{i}" for i in range(500)]
    texts = [None, "", "One two", "one TWO", "a b c d", "x " * 3000]
    for _ in range(25):
        words = rng.choices(vocabulary, k=300)
        for edits in (0, 0, 1, 2):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(300)] = "changed"
            texts.append(" ".join(copy))
    rows = [(i * 3, t, "") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    fps = {i: brute_fingerprint(t) for i, t, _ in rows}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{fp:016x}" for i, fp in fps.items()}
    assert {i: r.component_id for i, r in got.items()} == brute_components(fps)
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_any_two_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(5)
    x = rng.integers(-2**63, 2**63, 4000)
    flips = np.zeros(4000, np.uint64)
    for _ in range(4):
        flips |= np.uint64(1) << rng.integers(0, 64, 4000).astype(np.uint64)
    share = lambda a: set(zip(*map(np.ndarray.tolist, simhash.keys(a))))
    both = share(x) & share((x.view(np.uint64) ^ flips).view(np.int64))
    assert {owner for owner, _ in both} == set(range(4000))


def test_crowded_keys_are_linked_too(spark, monkeypatch):
    rng = random.Random(4)
    base = [rng.getrandbits(63) for _ in range(8)]
    fps = {i: base[i % 8] ^ sum({1 << rng.randrange(40) for _ in range(rng.randrange(5))}) for i in range(160)}
    fps = {min(i for i in fps if fps[i] == fp): fp for fp in fps.values()}
    unique = spark.createDataFrame([(fp, i) for i, fp in fps.items()], "fp long, rep long").repartition(1)
    want = {i: c for i, c in brute_components(fps).items()}
    for bucket in (4096, 5):
        monkeypatch.setattr(simhash, "BUCKET", bucket)
        got = {r.node: r.component for r in components(simhash.near_links(unique)).collect()}
        assert {i: got.get(i, i) for i in fps} == want
