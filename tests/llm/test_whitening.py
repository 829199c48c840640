"""Whitening against a dense eigensolver, and its handling of odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from almoner.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label string"


@pytest.mark.parametrize("spectrum", [[3.0], [2.0, 2.0], [9.0, 4.0, 1.0], [5, 5, 5, 3, 3, 1, 1, 1, 0, 0], range(40)])
def test_components_solve_the_covariance(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(4).normal(size=(len(spectrum), len(spectrum))))
    matrix = turn @ np.diag(np.array(spectrum, float)) @ turn.T
    values, vectors = whitening.leading_components(matrix, 32)
    assert np.allclose(values, sorted((v for v in spectrum if v > 0), reverse=True)[:32])
    assert np.allclose(matrix @ vectors, vectors * values) and np.allclose(vectors.T @ vectors, np.eye(len(values)))


def test_rows_are_whitened_by_the_fit_over_all(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=4) * [1, 2, 3, 4]], "x") for i in range(60)]
    odd = [(60, None, None), (61, [1.0, None, 0.0, 0.0], "x"), (62, [1.0, float("nan"), 0.0, 0.0], "x"),
           (63, [float("inf"), 0.0, 0.0, 0.0], "x"), (64, [1.0], "x"), (65, [], "x"), rows[0]]
    got = whitening.whitened_components(spark.createDataFrame(rows + odd, SCHEMA), components=3).toPandas()
    x = np.array([[int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v] for _, v, _ in [*rows, rows[0]]], dtype=object)
    deviation = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    values = np.linalg.eigvalsh(np.cov(x.astype(float).T, bias=True))[::-1]
    assert set(got.vec_id) == set(range(60)) and len(got) == 61 * 3 and (got.n == 61).all()
    assert all(deviation[r.vec_id] == r.deviation for r in got.itertuples())
    shares = got.groupby("component").explained.first()
    assert np.allclose(shares, values[:3] / values.sum()) and got.identity_error.max() < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)
    assert whitening.whitened_components(same).count() == 0
    assert whitening.whitened_components(same.limit(0)).columns == whitening.whitened_components(same).columns


def test_deviations_stay_exact_beyond_a_long():
    fit = whitening.Whitening(10**9, [5 * 10**9 + 7], np.eye(1), np.ones(1), 1.0)
    assert fit.deviations(np.array([[10**6]])) == [(10**15 - 5 * 10**9 - 7) ** 2]
