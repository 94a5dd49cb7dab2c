import random

import numpy as np

from pricewright.llm.language import FILTERS, WIDTHS, WINDOW, LanguageModel, fit, identify

SCHEMA = "doc_id long, text string, lang string, score string"
# Made-up texts from common words of each language.
WORDS = {"en": "the and that with have this from they which would there their",
         "de": "und der die nicht ist ein zu auch sich wird über können",
         "fr": "les des est une pour dans qui que sur été même aussi"}


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        lang = rng.choice(sorted(WORDS))
        text = " ".join(rng.choices(WORDS[lang].split(), k=rng.randrange(5, 200)))
        rows.append((i, text, lang if i % 10 else None, lang))
    rows += [(1000, None, "en", ""), (1001, "12 !? \n", "fr", ""), (1002, "", None, ""), (None, "the and that with", None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = identify(docs, fit(docs, train_docs=150)).collect()
    assert len(out) == len(rows)
    truth = {r[0]: r[3] for r in rows[:600]}
    judged = [r.lang_pred == truth[r.doc_id] for r in out if r.held_out and r.doc_id in truth]
    assert len(judged) > 100 and sum(judged) / len(judged) > 0.97
    assert {r.doc_id: (r.lang_pred, r.score) for r in out if r.doc_id and r.doc_id >= 1000} == dict.fromkeys((1000, 1001, 1002), ("und", 0.0))
    assert all(0 <= r.score <= 1 for r in out)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, "")], SCHEMA)
    assert [(r.lang_pred, r.score) for r in identify(docs, fit(docs)).collect()] == [("und", 0.0)]


def test_probabilities_equal_a_plain_convolution():
    rng = np.random.default_rng(4)
    tables = {w: rng.normal(size=(w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    model = LanguageModel(("a", "b", "c"), tables, rng.normal(size=(len(WIDTHS) * FILTERS, 3)).astype(np.float32), np.zeros(3, np.float32))
    windows = rng.integers(0, 256, (5, WINDOW), dtype=np.uint8)
    for window, got in zip(windows, model.probabilities(windows)):
        pooled = [max(sum(tables[w][o, window[at + o], f] for o in range(w)) for at in range(WINDOW - 3))
                  for w in WIDTHS for f in range(FILTERS)]
        scores = np.exp(np.array(pooled) @ model.weights)
        assert np.allclose(got, scores / scores.sum(), atol=1e-4)
