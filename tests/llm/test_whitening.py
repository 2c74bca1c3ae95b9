"""Whitened made-up vectors against a decomposition of the whole matrix, and exact sums in whole numbers."""

import numpy as np

from carelake.llm.whitening import whiten


def rows_of(spark, data):
    odd = [None, [], [None] * 6, [1.0, float("nan")] + [0.0] * 4, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(k, [float(c) for c in v], "e") for k, v in enumerate(data)] + [(-k - 1, v, None) for k, v in enumerate(odd)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")


def check(found, data, components):
    x = np.floor(256 * data).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    _, spread, axes = np.linalg.svd(centred, full_matrices=False)
    share = spread**2 / (spread**2).sum()
    assert sorted(r.vec_id for r in found) == list(range(len(data)))
    got = np.array([r.whitened for r in sorted(found, key=lambda r: r.vec_id)])
    want = (x - sums / n) @ axes[:components].T / (spread[:components] / np.sqrt(n))
    assert got.shape == want.shape
    assert np.allclose(np.abs(got), np.abs(want), rtol=1e-6, atol=1e-6)
    for r in found:
        own = [int(c) * n - int(s) for c, s in zip(x[r.vec_id], sums)]
        assert (r.n, int(r.deviation)) == (n, sum(c * c for c in own))
        assert np.allclose(r.explained, share[:components], rtol=1e-9) and r.identity_error < 1e-8


def test_matches_a_decomposition_of_the_matrix(spark):
    rng = np.random.default_rng(0)
    data = rng.normal(size=(500, 6)) @ np.diag([1000.0, 50, 3, 1, 0.5, 0.2]) @ rng.normal(size=(6, 6)) + 7
    data[50:200] = data[50]
    check(whiten(rows_of(spark, data)).collect(), data, 6)
    check(whiten(rows_of(spark, data), components=4).collect(), data, 4)


def test_dependent_dimensions(spark):
    rng = np.random.default_rng(1)
    data = np.floor(rng.normal(size=(300, 6)) * 1000) / 256
    data[:, 3], data[:, 4] = 2.0, data[:, 0] + data[:, 1]
    check(whiten(rows_of(spark, data)).collect(), data, 4)


def test_large_numbers_equal_vectors_and_empty_tables(spark):
    data = np.array([[3e9, 0, 0, 0, 0, -1], [-3e9, 0, 0, 0, 0, 2]] * 3)
    check(whiten(rows_of(spark, data)).collect(), data, 1)
    alone = whiten(rows_of(spark, data[:1])).collect()
    assert [(r.n, int(r.deviation), r.whitened) for r in alone] == [(1, 0, [])]
    assert whiten(rows_of(spark, data).limit(0)).count() == 0
