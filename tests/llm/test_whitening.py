"""Whitened vectors against numpy's eigenvectors, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from rowforge.llm.whitening import leading_components, whiten


@pytest.mark.parametrize("matrix", [
    np.eye(20), np.diag(np.arange(10.0)), np.zeros((5, 5)), np.ones((30, 30)), np.array([[3.0]]),
    np.kron(np.eye(2), np.cov(np.random.default_rng(1).standard_normal((20, 50)))),
    np.cov(np.random.default_rng(2).standard_normal((64, 500))),
], ids=["equal", "diagonal", "zero", "rank 1", "single", "pairs", "common"])
def test_components_solve_the_eigenproblem(matrix):
    k = min(16, len(matrix))
    values, vectors = leading_components(matrix, k)
    size = max(np.abs(matrix).max(), 1)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], atol=1e-13 * size * len(matrix))
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-13 * size * len(matrix))
    assert np.allclose(vectors @ vectors.T, np.eye(k), atol=1e-13)


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<long>, component string")


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((300, 6)) * [9, 8, 7, 6, 5, 4] * 100).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    copies = [(i, x[0].tolist(), "") for i in range(1000, 1200)]
    odd = [(1, None, ""), (2, [], ""), (3, [1, 2, None, 4, 5, 6], ""), (4, [1, 2], "")]
    found = whiten(_table(spark, rows + copies + odd), components=4).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 4 * (len(rows) + len(copies))
    n, sums = len(x), x.sum(axis=0)
    far = n * x - sums
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = far / n @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    own = found[found.vec_id < 1000]
    assert np.allclose(np.abs(own.whitened.to_numpy().reshape(-1, 4)), np.abs(want), atol=1e-9)
    assert (own.deviation.to_numpy().reshape(-1, 4) == (far**2).sum(axis=1)[:, None]).all()
    assert np.allclose(own.explained[:4], values[::-1][:4] / values.sum())
    assert (found.n == n).all() and (found.identity_error < 1e-9).all()


def test_deviations_beyond_64_bits(spark):
    found = whiten(_table(spark, [(1, [0, 0], ""), (2, [2_500_000_000, 1], ""), (3, [5, 9], "")])).collect()
    assert {r.vec_id for r in found if r.deviation is None} == {2} and found[0].component == 1


def test_nothing_varies(spark):
    assert whiten(_table(spark, [])).collect() == []
    assert whiten(_table(spark, [(1, [5, 5], ""), (2, [5, 5], "")])).collect() == []
    assert whiten(_table(spark, [(1, None, "")])).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
