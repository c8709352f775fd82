"""Whitening against NumPy's eigenvalues and exact arithmetic. All vectors are invented for these tests."""

import numpy as np
import pytest

from kpiforge.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_pivots_count_eigenvalues(size):
    a = np.random.default_rng(size).standard_normal((size, size))
    a += a.T
    values = np.linalg.eigvalsh(a)
    for shift in np.linspace(values[0] - 1, values[-1] + 1, 23):
        assert whitening.count_above(a, shift) == (values > shift).sum()
    assert whitening.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


@pytest.mark.parametrize("spectrum", [
    [9, 4, 1, 0.5], [5, 5, 5, 2, 2, 1], [3, 0, 0, 0], [2, 2, 2, 2], [1, 1 - 1e-8, 1 - 2e-8, 0.1], [1e6, 1, 1e-3], [0, 0]])
def test_eigenpairs_of_a_known_spectrum(spectrum):
    size, values = len(spectrum), np.array(spectrum, float)
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    for wanted in (1, 2, size):
        found, vectors = whitening.leading_eigenpairs(matrix, wanted)
        expected = values[values > 0][:wanted]
        assert np.allclose(found, expected, rtol=1e-9, atol=1e-9 * values.max(initial=0))
        assert np.allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-7)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-9 * max(1, values.max()))


def rows_of(vectors, spark):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").selectExpr(
        "*", "'other' component", "1 n")


def test_whitens_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((200, 5)) @ draw.standard_normal((5, 5))).astype(np.float32).tolist()
    vectors += [vectors[0]] * 20
    odd = [None, [None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("-inf")] * 5, [], [1.0, 2.0]]
    found = whitening.whiten(rows_of(vectors + odd, spark), components=3).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    n, total = len(x), x.sum(0)
    assert found.vec_id.tolist() == np.arange(n).repeat(3).tolist() and set(found.n) == {n}
    assert found.deviation.tolist() == ((n * x - total) ** 2).sum(1).repeat(3).tolist()
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - total / n) @ directions[:, :1:-1] / np.sqrt(values[:1:-1])
    whitened = found.whitened.to_numpy().reshape(n, 3)
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-8)
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(3), atol=1e-10) and found.identity_error.max() < 1e-10
    assert np.allclose(found.explained[:3], values[:1:-1] / values.sum())


def test_vectors_that_hardly_vary(spark):
    assert whitening.whiten(rows_of([], spark)).count() == 0
    assert whitening.whiten(rows_of([None, [None]], spark)).count() == 0
    assert whitening.whiten(rows_of([[1.0, 2.0]] * 5, spark)).count() == 0
    line = whitening.whiten(rows_of([[float(k), 3.0, 2.0 * k] for k in range(6)], spark)).toPandas()
    assert set(line.component) == {1} and abs(line.whitened.var(ddof=0) - 1) < 1e-12


def test_deviations_beyond_64_bits_are_missing():
    points, rest = np.array([[2.0**20], [0.0]]), np.array([0], object)
    assert whitening._deviations(points, 2**12, rest).tolist() == [None, 0]
