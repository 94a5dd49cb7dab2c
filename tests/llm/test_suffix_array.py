import random

from pricewright.llm.suffix_array import suffix_array


def test_equals_sorted_suffixes():
    rng = random.Random(1)
    texts = [b"", b"a", b"aaaaaaa", b"banana", b"abcabcabcab", b"mississippi\0mississippi", bytes(range(255, -1, -1))]
    texts += [bytes(rng.choices(rng.choice([b"ab", b"abc", bytes(range(256))]), k=rng.randrange(120))) for _ in range(400)]
    for text in texts:
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])
