import pytest
from pyspark.sql import functions as F

from pricewright.llm.rollups import TokenTotals
from pricewright.llm.tokens import _encoding, vocabulary_path

SCHEMA = "sign int, source string, lang string, text string, tokens long, docs string"


def test_totals_follow_inserts_deletes_revisions_and_replays(spark, scratch):
    size = lambda t: len(_encoding(vocabulary_path()).encode_ordinary(t))
    first = [(1, "a", "en", "one two three", 0, ""), (1, "a", "en", "one two three", 0, ""),
             (1, "b", None, None, 0, ""), (None, None, "de", "drei", 0, "")]
    second = [(-1, "a", "en", "one two three", 0, ""), (1, "a", "en", "one two three four", 0, ""),
              (-1, "b", None, None, 0, "")]
    totals = TokenTotals(spark, f"{scratch}/totals")
    totals.commit(1, spark.createDataFrame(first, SCHEMA))
    for _ in range(2):
        totals.commit(2, spark.createDataFrame(second, SCHEMA))
    totals.commit(3, spark.createDataFrame([], SCHEMA))
    assert {(r.source, r.lang): (r.docs, r.tokens) for r in totals.totals().collect()} == {
        ("a", "en"): (2, size("one two three") + size("one two three four")), (None, "de"): (1, size("drei"))}


def test_failed_replays_and_folded_batches_leave_the_totals_right(spark, scratch):
    rows = lambda *r: spark.createDataFrame(r, "sign int, source string, lang string, text string")
    docs = lambda: {r.source: r.docs for r in totals.totals().collect()}
    totals = TokenTotals(spark, f"{scratch}/totals")
    assert docs() == {}
    totals.commit(1, rows((1, "a", "en", "x"), (1, "b", "en", "y")))
    with pytest.raises(Exception, match="lost"):
        totals.commit(1, rows((1, "a", "en", "x")).withColumn("text", F.raise_error(F.lit("lost"))))
    assert docs() == {"a": 1, "b": 1}
    totals.commit(3, rows((1, "a", "en", "z")))
    totals.fold()
    assert docs() == {"a": 2, "b": 1}
    totals.commit(3, rows((1, "a", "en", "z")))  # a replay
    totals.commit(2, rows((-1, "b", "en", "y")))  # a batch that comes late
    assert docs() == {"a": 2}
    totals.fold()
    assert docs() == {"a": 2}
