import random

import corpus_pipeline as c


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghiklmnoprstué", k=rng.randrange(2, 9))) for _ in range(n))
    item, passage = prose(30), prose(60)
    clean = [prose(200) for _ in range(20)]
    rows = [(i, t) for i, t in enumerate(clean)] + [
        (100, clean[3]), (101, None), (102, "12 34 !"), (103, prose(80) + " " + item + " " + prose(80)),
        (104, prose(90) + " " + passage + " é"), (105, prose(70) + " é" + passage), (None, clean[5]), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, kept int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    at = docs
    left = []
    for name, stage in c.STAGES[:-1]:
        at = c.stored(stage(spark, at, scratch), name)
        assert at.columns == docs.columns
        left.append({r.doc_id for r in at.collect()})
    everything = {i for i, _ in rows}
    assert left[0] == everything - {101, 102}
    assert left[1] == left[0] - {100} == left[2]
    assert left[3] == left[2] - {103}
    texts = {r.doc_id: r for r in at.collect() if r.doc_id is not None}
    assert [texts[i].text for i in range(20)] == clean
    assert passage in texts[104].text and passage[10:50] not in texts[105].text
    assert texts[105].n_chars == len(texts[105].text)
    packed = c.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == left[3]
