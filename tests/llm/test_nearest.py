"""Recall against brute force on made-up vectors, with odd ones among them."""

import numpy as np
from pyspark.sql import functions as F

from carelake.llm import nearest


def test_finds_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 700)
    rng = np.random.default_rng(0)
    data = rng.normal(size=(2000, 16)) + rng.normal(size=(20, 16))[rng.integers(0, 20, 2000)]
    data[100:400] = data[100]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(data)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows += [(50 * k + 5000, v, 0) for k, v in enumerate(odd)] + [(None, [1.0] * 16, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, shard int")
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 2000, 50):
        score = unit @ unit[query]
        score[query] = -2
        want = np.lexsort((np.arange(2000), -score.round(12)))[:5].tolist()
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([score[r[1]] for r in own], [r[2] for r in own])
        hits += len({r[1] for r in own} & set(want))
    assert hits >= 0.9 * 200
    assert {r.query_id for r in found} == set(range(0, 2000, 50))


def test_full_shards_of_unclustered_vectors(spark):
    data = np.random.default_rng(0).normal(size=(8000, 64))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    score = unit[::10] @ unit.T
    score[np.arange(800), np.arange(0, 8000, 10)] = -2
    want = {(10 * k, int(near)) for k, row in enumerate(np.argsort(-score, 1)[:, :5]) for near in row}
    assert len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.98 * len(want)


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") == 0)
    assert [(r.rank, r.vec_id) for r in found.orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest.nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0
