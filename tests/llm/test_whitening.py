"""Whitening against eigenvectors of the whole covariance, with exact integer figures."""

import math
import random

import numpy as np
import pytest

from cardledger.llm import whitening
from cardledger.llm.spectral import leading_eigenvectors

COLUMNS = "vec_id long, embedding array<float>, whitened string, n string"


def _table(spark, vectors, ids=None):
    rows = [(i, v, "clash", "clash") for i, v in zip(ids or range(len(vectors)), vectors)]
    return spark.createDataFrame(rows, COLUMNS)


def _expected(vectors):
    """Whitened values up to sign, deviations and shares of variance, in whole numbers up to the covariance."""
    x = [[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    centred = np.array([[(n * e - s) / n for e, s in zip(row, sums)] for row in x])
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1][:8], basis[:, ::-1][:, :8]
    deviations = [sum((n * e - s) ** 2 for e, s in zip(row, sums)) for row in x]
    return np.abs(centred @ basis / np.sqrt(values)), deviations, values / np.trace(centred.T @ centred / n)


@pytest.mark.parametrize("size", [3, 20])
def test_whitened_vectors(spark, size):
    rng = random.Random(size)
    good = [[rng.gauss(0, 1 + k) + 10 * k for k in range(size)] for _ in range(60)]
    good += good[:3]
    odd = [None, [], [1.0] * (size - 1), [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1)]
    found = whitening.whiten(_table(spark, good + odd)).collect()
    whitened, deviations, explained = _expected(good)
    assert len(found) == len(good) * min(size, 8)
    for r in found:
        assert r.n == len(good) and r.deviation == deviations[r.vec_id] and r.identity_error < 1e-9
        assert abs(r.whitened) == pytest.approx(whitened[r.vec_id, r.component - 1], abs=1e-6)
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)


def test_vectors_without_variance_or_rows(spark):
    assert whitening.whiten(_table(spark, [])).collect() == []
    assert whitening.whiten(_table(spark, [None, []])).collect() == []
    alike = whitening.whiten(_table(spark, [[1.0, 2.0]] * 3, [None, 7, 7])).collect()
    assert sorted((r.vec_id or 0, r.component) for r in alike) == [(0, 1), (0, 2), (7, 1), (7, 1), (7, 2), (7, 2)]
    assert {(r.deviation, r.whitened, r.explained, r.identity_error) for r in alike} == {(0, None, 0.0, None)}
    line = whitening.whiten(_table(spark, [[0.0, 1.0], [1.0, 1.0]])).collect()
    assert [(r.component, r.whitened and abs(r.whitened)) for r in line] == [(1, pytest.approx(1)), (2, None)] * 2


def test_deviation_beyond_64_bits_is_null(spark):
    found = whitening.whiten(_table(spark, [[0.0], [1e14]])).collect()
    assert [(r.deviation, abs(r.whitened)) for r in found] == [(None, pytest.approx(1))] * 2


@pytest.mark.parametrize(
    "values", [[1, 2, 3], [1] * 10, [1] * 5 + [0] * 5, [10.0**-k for k in range(20)], [1 + k * 1e-13 for k in range(9)] + [0], [0, 0], [4], range(64)]
)
def test_leading_eigenvectors(values):
    rng = np.random.default_rng(5)
    basis, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    matrix = basis * np.array(values, float) @ basis.T
    found, vectors = leading_eigenvectors((matrix + matrix.T) / 2, 8)
    top = max(values) or 1
    assert found / top == pytest.approx(np.sort(np.array(values, float))[::-1][:8] / top, abs=1e-14)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * top
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-14
