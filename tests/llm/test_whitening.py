"""Whitening against numpy's eigenvectors, on vectors made up for the test."""

import numpy as np
import pytest

from cardsentry.llm.whitening import eigenvalues_above, leading_eigenpairs, whiten


def covariance(values, seed=1):
    axes = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (axes * values) @ axes.T


@pytest.mark.parametrize("values", [[9, 4, 1, 0.5, 0.1], [5, 5 - 1e-9, 5 - 2e-9, 1, 1], [1e9, 1, 1, 0, 0], [3, 0, 0, 0, 0], np.linspace(1, 1.01, 40)])
def test_leading_eigenpairs(values):
    matrix = covariance(np.array(values, dtype=float))
    matrix = (matrix + matrix.T) / 2
    found, axes = leading_eigenpairs(matrix, 4)
    real = np.sort(np.linalg.eigvalsh(matrix))[::-1]
    real = real[real > real[0] * 1e-12][:4]
    assert found == pytest.approx(real, rel=1e-9, abs=1e-13 * real[0])
    assert np.abs(axes.T @ axes - np.eye(len(found))).max() < 1e-9
    assert np.linalg.norm(matrix @ axes - axes * found) < 1e-10 * real[0] * len(values)


def test_counts_of_eigenvalues_need_no_definite_matrix():
    tricky = np.array([[0.0, 1, 0], [1, 0, 0], [0, 0, 0]])
    assert [eigenvalues_above(tricky, x) for x in (-2, -0.5, 0.5, 2)] == [3, 2, 1, 0]


def test_whitened_vectors(spark):
    draw = np.random.default_rng(2).normal(size=(300, 12)) * np.linspace(3, 0.5, 12)
    rows = [(i, v) for i, v in enumerate(draw.tolist())] + [(900 + i, draw[5].tolist()) for i in range(40)]
    odd = [(1, None), (2, [float("nan")] * 12), (3, [None] + [1.0] * 11), (4, [float("-inf")] * 12), (5, [1.0]), (6, [])]
    table = spark.createDataFrame([(*r, 0) for r in rows + [(2000 + i, v) for i, v in odd]], "vec_id bigint, embedding array<double>, n int").repartition(4)
    x = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    got = sorted(whiten(table).collect(), key=lambda r: (r.vec_id, r.component))
    assert [(r.vec_id, r.component) for r in got] == [(i, k) for i in sorted(i for i, _ in rows) for k in (1, 2, 3, 4)]
    expected = (x - sums / n) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    table_of = np.array([r.whitened for r in got]).reshape(-1, 4)
    assert np.abs(expected * np.sign((expected * table_of).sum(axis=0)) - table_of).max() < 1e-9
    assert [r.deviation for r in got[::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist() and {r.n for r in got} == {n}
    assert [r.explained for r in got[:4]] == pytest.approx((values[:-5:-1] / values.sum()).tolist()) and 0 <= got[0].identity_error < 1e-10


def test_tables_without_variation_have_no_components(spark):
    rows = [(1, [0.5, 0.25]), (2, [0.5, 0.25])]
    kind = "vec_id bigint, embedding array<float>"
    assert whiten(spark.createDataFrame(rows, kind)).count() == whiten(spark.createDataFrame([], kind)).count() == 0
    assert {r.component for r in whiten(spark.createDataFrame([*rows, (3, [1.0, 2.0])], kind)).collect()} == {1}


def test_huge_entries_keep_exact_figures(spark):
    rows = [(1, [1e12, 0.0]), (2, [-1e12, 1.0]), (3, [0.0, 0.0])]
    got = {r.vec_id: r.deviation for r in whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert got == {1: None, 2: None, 3: 256**2}
