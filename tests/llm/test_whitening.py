"""Whitening against a plain eigendecomposition of the covariance."""

import numpy as np
from pyspark.sql import functions as F

from pricewright.llm.whitening import fit, one_length


def frame(spark, rows):
    return spark.createDataFrame([(i, None if r is None else [None if c is None else float(c) for c in r])
                                  for i, r in enumerate(rows)], "id long, vector array<double>").repartition(3)


def test_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(400, 6)) @ np.diag([9, 5, 3, 1, 0.1, 1e-3]) @ rng.normal(size=(6, 6)) + 1e5
    df = frame(spark, rows)
    model = fit(df)
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    assert np.allclose(model.variances, values[::-1], rtol=1e-6)
    assert np.allclose(np.abs(np.sum(model.components * vectors.T[::-1], axis=1)), 1, atol=1e-9)
    got = {r.id: r.whitened for r in model.transform(df, count=4).collect()}
    want = centred @ model.components[:4].T / np.sqrt(model.variances[:4])
    assert len(got) == 400 and np.allclose([got[i] for i in range(400)], want, atol=1e-6)
    assert model.identity_error(df) < 1e-6 and abs(model.explained.sum() - 1) < 1e-12


def test_flat_and_repeated_dimensions_add_no_component(spark):
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 50, size=(2, 300))
    model = fit(frame(spark, np.stack([a, a, b, np.full(300, 7), a + b], axis=1)))
    assert len(model.variances) == 2
    same = fit(frame(spark, [[4, 2]] * 5))
    assert same.n == 5 and len(same.variances) == 0


def test_unusable_vectors_and_other_lengths_are_left_out(spark):
    rows = [[1, 2], [3, 5], [2, 9], None, [], [None, 1], [float("nan"), 1], [float("inf"), 1], [1, 2, 3]]
    kept = one_length(frame(spark, rows).withColumn("n", F.lit("another column")))
    assert sorted(r.id for r in kept.collect()) == [0, 1, 2]
    none = frame(spark, [None, []])
    assert one_length(none).count() == 0 and fit(one_length(none)).n == 0
    assert fit(one_length(none)).transform(one_length(none)).count() == 0
