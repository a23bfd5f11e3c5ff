"""Whitened embeddings against a dense eigendecomposition.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from avimap.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def check(spark, vectors, rows):
    """Compare the result for ``rows`` with numpy's, where ``vectors`` are the sound ones."""
    x = {i: np.floor(np.float64(np.float32(v)) * 256).astype(np.int64) for i, v in vectors}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    away = fit - sums / n
    values, axes = np.linalg.eigh(away.T @ away / n)
    values, axes = values[::-1], axes[:, ::-1]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    k = int((values[:4] > 1e-9 * values[0]).sum())
    assert sorted((r.vec_id, r.component) for r in found) == sorted((i, c + 1) for i, _ in vectors for c in range(k))
    signs = np.zeros(k)
    for r in found:
        c = r.component - 1
        expected = (x[r.vec_id] - sums / n) @ axes[:, c] / np.sqrt(values[c])
        signs[c] = signs[c] or (np.sign(r.whitened * expected) if abs(expected) > 1e-3 else 0)
        assert abs(r.whitened - (signs[c] or 1) * expected) < 1e-7 or abs(expected) <= 1e-3
        assert (r.n, r.deviation) == (n, sum(int(v) ** 2 for v in n * x[r.vec_id] - sums))
        assert r.explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


@pytest.mark.parametrize("width", [3, 20, 50])
def test_components_match_a_dense_eigendecomposition(spark, width):
    random = np.random.default_rng(width)
    points = random.standard_normal((400, width)) * (1 + 1 / np.arange(1, width + 1)) @ random.standard_normal((width, width))
    vectors = [(i, v.tolist()) for i, v in enumerate(points / 20)]
    vectors += [(i + 1000, vectors[7][1]) for i in range(200)]  # copies count once in the fit
    odd = [None, [], [None] * width, [1.0] * (width + 1), [float("nan")] * width, [1e30] * width]
    odd.append([float("-inf"), *[0.0] * (width - 1)])
    rows = [(i, v, "x") for i, v in vectors] + [(i + 5000, v, None) for i, v in enumerate(odd)]
    check(spark, vectors, rows)


def test_few_vectors_and_none(spark):
    vectors = [(1, [0.5, 0.0, -0.0] + [0.0] * 40), (2, [0.0, 0.25, 1.0] + [0.0] * 40), (2, [0.0, 0.25, 1.0] + [0.0] * 40)]
    check(spark, vectors, [(i, v, "x") for i, v in vectors])
    for rows in ([], [(1, [1.0, 2.0], "x")] * 3, [(1, None, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_close_eigenvalues_are_told_apart():
    random = np.random.default_rng(1)
    turn = np.linalg.qr(random.standard_normal((90, 90)))[0]
    values = np.concatenate([[1001.0, 1000.5, 1000.0, 999.9], np.linspace(999, 900, 86)])
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_eigenvectors(lambda block: matrix @ block, 90, 4)
    assert np.abs(found - values[:4]).max() < 1e-9
    assert np.abs(np.abs((vectors * turn[:, :4]).sum(axis=0)) - 1).max() < 1e-12
