"""Approximate nearest neighbours by cosine, with a neighbour graph for each shard of the vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.vector_graph import beam_search, build_graph
from carelake.session import work_dir

GRAPH = "shard int, vec_id long, vector array<double>, point int, edges array<int>"
FOUND = "query_id long, vec_id long, score double"
SHARD_ROWS = 4_000
#: Queries that one task answers for a shard.
QUERY_ROWS = 20_000
#: Points that a search keeps. Wider than for building: a query's own point is in one shard only, and the others are
#: harder to search.
QUERY_BEAM = 96


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return (scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))).astype(np.float32)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, shards: int) -> DataFrame:
    """Every vector with its shard and its edges to others there. Equal vectors of a shard are one point of the graph
    (``point``); only one of them has edges."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        _, first, point = np.unique(_vectors(table["vector"]), axis=0, return_index=True, return_inverse=True)
        point = point.ravel()
        edges = build_graph(_unit(_vectors(table["vector"].take(pa.array(first)))))
        rows = [None] * len(table)
        for k, at in enumerate(first.tolist()):
            rows[at] = edges[k].tolist()
        return pa.table(
            {
                "shard": table["shard"],
                "vec_id": table["vec_id"],
                "vector": table["vector"],
                "point": pa.array(point.astype(np.int32)),
                "edges": pa.array(rows, pa.list_(pa.int32())),
            }
        )

    # Vectors of other lengths can't be compared and have shards of their own.
    shard = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)) + F.size("vector").cast("long") * shards
    return vectors.select(shard.cast("int").alias("shard"), "vec_id", "vector").groupBy("shard").applyInArrow(build, GRAPH)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for the rows where ``queries`` holds, their ``k`` nearest others by cosine.

    Vectors are dealt into shards, each with its own graph; a beam search finds every query's best points in each
    shard, and the best of all shards are its neighbours. Scores are computed from the vectors themselves in double
    precision; ties go to the smaller id. Every row is indexed and can be found. Rows without an id, and vectors that
    are null, zero or hold null, NaN or infinite numbers, take no part. Of rows with equal ids each counts; a query
    never finds its own id. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "neighbours")
    picked = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"),
    ).where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    n, asked = picked.agg(F.count("*"), F.count_if("asks")).first()
    shards = max(1, -(-n // SHARD_ROWS))
    build_index(picked, shards).write.parquet(f"{folder}/index")
    parts = max(1, -(-asked // QUERY_ROWS))
    index = spark.read.parquet(f"{folder}/index").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    first = F.size("vector") * shards
    shard = F.explode(F.sequence(first, first + (shards - 1)))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    asking = picked.where("asks").select(shard.alias("shard"), part.alias("part"), "vec_id", "vector")

    def search(points: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if points.num_rows and asking.num_rows:
            points = points.sort_by([("point", "ascending"), ("vec_id", "ascending")])
            ids, point = points["vec_id"].to_numpy(), points["point"].to_numpy()
            data = _vectors(points["vector"])
            lengths = np.sqrt((data * data).sum(1))
            begins = np.searchsorted(point, np.arange(point[-1] + 2))
            edges = np.array([e for e in points["edges"].to_pylist() if e is not None])
            graph = _unit(data[begins[:-1]])
            names, wanted = asking["vec_id"].to_numpy(), _vectors(asking["vector"])
            for start in range(0, len(names), 1000):
                near, _ = beam_search(graph, edges, _unit(wanted[start : start + 1000]), max(QUERY_BEAM, 2 * k))
                for name, vector, own in zip(names[start : start + 1000], wanted[start : start + 1000], near, strict=True):
                    # Of equal vectors the smallest ids are enough, and one more in case the query is among them.
                    rows = np.concatenate([np.arange(begins[p], min(begins[p + 1], begins[p] + k + 1)) for p in own if p >= 0])
                    rows = rows[ids[rows] != name]
                    score = (data[rows] * vector).sum(1) / (lengths[rows] * np.sqrt((vector * vector).sum()))
                    best = np.lexsort((ids[rows], -score))[:k]
                    found.append((np.full(len(best), name), ids[rows[best]], score[best]))
        columns = zip(*found, strict=True) if found else ([], [], [])
        kinds = (np.int64, np.int64, np.float64)
        arrays = [np.concatenate([np.zeros(0, kind), *c]) for kind, c in zip(kinds, columns, strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), arrays, strict=True)))

    both = index.groupBy("shard", "part").cogroup(asking.groupBy("shard", "part"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = both.applyInArrow(search, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
