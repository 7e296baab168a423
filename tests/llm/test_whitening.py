"""Whitening against numpy's own covariance, on vectors made up for the test."""

from fractions import Fraction

import numpy as np
import pytest

from rowguard.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, x string, n string"  # the last columns clash with names used inside


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "n") for i, v in vectors], COLUMNS).repartition(3)


@pytest.mark.parametrize("size", [1.0, 100_000.0])
def test_whitened_vectors_have_unit_covariance(spark, size):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * size + 3).astype(np.float32)
    given = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist()) for i in range(200)]
    rows = whitening.whitened(table(spark, given), k=4).collect()
    assert len(rows) == 4 * 600

    x = np.floor(256 * vectors.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    for r in rows:
        own = x[r["vec_id"]] if r["vec_id"] < 1000 else x[0]
        deviation = sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, sums, strict=True))
        assert r["n"] == n and r["deviation"] == (deviation if deviation < 2**63 else None)
        want = (own - sums / n) @ axes[:, -r["component"]] / np.sqrt(values[-r["component"]])
        assert abs(r["whitened"]) == pytest.approx(abs(want), abs=1e-8)
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum())
        assert r["identity_error"] < 1e-9
    signs = {(r["component"], r["whitened"] > 0) for r in rows if r["vec_id"] in (0, 1000)}
    assert len(signs) == 4  # equal vectors lie on one side


def test_covariances_are_exact(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(-(2**28), 2**28, size=(50, 3))
    model = whitening.fitted(spark.createDataFrame([(r.tolist(),) for r in x], "x array<long>"))
    mean = [Fraction(int(s), 50) for s in x.sum(axis=0)]
    want = [[float(sum((int(r[i]) - mean[i]) * (int(r[j]) - mean[j]) for r in x) / 50) for j in range(3)] for i in range(3)]
    np.testing.assert_allclose(model.components * model.values @ model.components.T, want, rtol=1e-12, atol=1)


def test_odd_vectors(spark):
    odd = [(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0])]
    good = [(None, [1.0, 2.0]), (6, [2.0]), (6, [2.0]), (7, []), (8, [-0.0, 4.0])]
    rows = whitening.whitened(table(spark, odd + good), k=4).collect()
    assert sorted((r["vec_id"] or 0, r["component"]) for r in rows) == [(i, c) for i in (0, 6, 7, 8) for c in (1, 2) for _ in range(1 + (i == 6))]
    assert {r["n"] for r in rows} == {4}
    assert whitening.whitened(table(spark, odd), k=4).count() == 0
    assert whitening.whitened(table(spark, good).limit(0), k=4).count() == 0


def test_dimensions_without_variance_give_null(spark):
    rows = whitening.whitened(table(spark, [(1, [1.0, 5.0]), (2, [2.0, 5.0])]), k=4).collect()
    assert {(r["component"], r["whitened"] is None) for r in rows} == {(1, False), (2, True)}
    same = whitening.whitened(table(spark, [(1, [1.0, 5.0])]), k=4).collect()
    assert len(same) == 2 and all(r["whitened"] is None and r["explained"] is None and r["deviation"] == 0 for r in same)
