"""Whitening of embeddings, against numpy's own decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from pitchlens.llm import whitening


def random_symmetric(values: list[float]) -> np.ndarray:
    basis, _ = np.linalg.qr(np.random.default_rng(len(values)).normal(size=(len(values), len(values))))
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize("matrix", [
    random_symmetric(list(np.linspace(1, 9, 40))), random_symmetric([3, 2, 2, 2, 1, 2]), random_symmetric([1e8, 1, 1e-4, 0, 0]),
    np.diag([1.0, 0, -1]), np.zeros((4, 4)), np.array([[2.0]])])
def test_components_diagonalise(matrix):
    values, vectors = whitening.components(matrix)
    scale = max(1e-300, np.linalg.norm(matrix))
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1]).max() <= 1e-14 * scale
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-13


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) * [3, 2.5, 2, 1.5, 1, 0.5]).astype(np.float32)
    odd = [None, [], [1.0, None] * 3, [float("nan")] * 6, [float("inf"), 0.0] * 3, [1e30, 0.0] * 3, [1.0, 2.0]]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(5, vectors[5].tolist(), "clash")] * 40 + [(900 + i, v, None) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")
    model = whitening.fit(frame, most=4)
    got = sorted((r.vec_id, r.deviation, r.whitened) for r in whitening.whiten(frame, model).collect())
    x = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    n, sums = 300, x.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - sums / n) @ basis / np.sqrt(values))[:, ::-1][:, :4]
    assert model.n == n and len(got) == 340 and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    signs = np.sign((np.array(got[0][2]) * expected[0]))
    for vec_id, deviation, whitened in got:
        assert deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[vec_id], sums))
        assert np.allclose(np.array(whitened) * signs, expected[vec_id], atol=1e-8)


def test_vectors_without_spread(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.fit(spark.createDataFrame([(1, None)], schema)) is None
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    model = whitening.fit(same)
    assert (model.n, model.identity_error, model.explained) == (1, None, [None, None])
    assert [(r.deviation, r.whitened) for r in whitening.whiten(same, model).collect()] == [(0, [None, None])] * 2
