import re
from collections import Counter

from pricewright.llm.quality import RULES, cascade_order, judge, measure

SCHEMA = "doc_id long, text string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside),
            len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_counts_equal_brute_force_and_order_does_not_change_the_verdict(spark):
    prose = " ".join(f"wörd{i}" for i in range(60))
    texts = [None, "", "   \x1c\n\n", prose, prose.upper() + " A B C" * 3, prose + "\n" + prose, "a b a b a b a",
             prose + "!" * 40, prose + "\nx y\nx y\n \n", " ".join(f"w{i} #|" for i in range(60)),
             "same " * 20 + " ".join(f"w{i} same" for i in range(50)), "x" * 100_000, prose]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    order = cascade_order(measure(docs))
    assert sorted(order) == sorted(RULES)
    got = {r.doc_id: r for r in judge(docs, order).collect()}
    assert {i: tuple(got[i])[1:7] for i in got} == {i: brute(t) for i, t in enumerate(texts)}
    assert {i for i in got if got[i].kept} == {3, 8, 12}
    assert sorted(judge(docs, order[::-1]).collect()) == sorted(got.values())


def test_order_prefers_rejections_per_second():
    cost = dict.fromkeys(RULES, 1.0)
    cheap, dear, both = "exclamations", "capital letters", "mostly symbols"
    order = cascade_order([(frozenset({cheap, both}), 50, cost | {both: 9.0}), (frozenset({dear, both}), 10, cost | {both: 9.0}),
                           (frozenset(), 100, cost | {both: 9.0})])
    assert order[:2] == [cheap, dear]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert judge(docs, cascade_order(measure(docs))).collect() == []
