import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pricewright.llm import token_files as t

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_numbers_of_all_lengths_survive():
    for n in (0, 1, 3, 4, 5, 1000):
        numbers = np.random.default_rng(n).integers(0, 2 ** 32, n, dtype=np.uint32) >> (np.arange(n, dtype=np.uint32) % 4 * 8)
        assert t.unpack_numbers(*t.pack_numbers(numbers), n).tolist() == numbers.tolist()


def test_files_hold_what_the_tokenizer_gives(spark, scratch, monkeypatch):
    rng = random.Random(1)
    signs = "abcXYZ'stre ÉéßΣİ́ \u0085 \x1c\x0b\n\t  <|>09,.!😀中"
    texts = [None, "", " \n", "it's <|endoftext|> we're<|endoftext|>x", "e ́a", "x" * 50_000, "Same text", "Same text"]
    texts += ["".join(rng.choices(signs, k=rng.randrange(200))) for _ in range(600)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    docs = spark.createDataFrame([(i * 2 - 50, texts[i], i) for i in order], "doc_id long, text string, start long").repartition(5)
    plain = Tokenizer.from_file(PATH)
    want, start = [], 0
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((i * 2 - 50, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    t.write_tokens(docs, PATH, f"{scratch}/tokens")
    assert sorted(map(tuple, t.token_digests(spark, f"{scratch}/tokens").collect())) == want
    assert {r.doc_id: len(r.ids) for r in t.read_tokens(spark, f"{scratch}/tokens").collect()} == {d: n for d, _, n, _ in want}
    t.write_tokens(docs.limit(0), PATH, f"{scratch}/none")
    assert t.token_digests(spark, f"{scratch}/none").collect() == []


def test_words_beyond_the_known_ones_are_encoded_too(monkeypatch):
    monkeypatch.setattr(t, "KNOWN_WORDS", 3)
    words, texts = t.WordIds(PATH), ["one two", "three four five", "", "one six", "two one", "two, it's 4"]
    plain = Tokenizer.from_file(PATH)
    want = [plain.encode(text, add_special_tokens=False).ids + [1] for text in texts]
    for size in (1, 1, 4, 6):
        for start in range(0, len(texts), size):
            ids, counts = words.encode(pa.array(texts)[start:start + size])
            assert ids.tolist() == sum(want[start:start + size], []) and counts.tolist() == [len(w) for w in want[start:start + size]]
    assert words.encode(pa.array([], pa.string()))[1].tolist() == []
