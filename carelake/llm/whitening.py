"""Whitening embeddings: principal components of equal variance, from an orthogonalisation of all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import work_dir

#: Rows that a task works on at a time.
TOGETHER = 4_000
#: A direction with less than this share of the largest variance holds nothing but rounding errors.
NO_VARIANCE = 1e-20
NUMBERS = "n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def sum_numbers(df: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of ``part``, which turns a batch of rows into numbers of a fixed count.

    Each task adds up its own rows first, so what meets afterwards grows with tasks, not with rows.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for whole in batches:
            for start in range(0, whole.num_rows, TOGETHER):
                found = part(whole.slice(start, TOGETHER)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": [total.tolist()]})

    exact = "decimal(38,0)" if kind == "long" else kind
    each = df.mapInArrow(add, f"sums array<{kind}>").select(F.posexplode("sums").alias("place", "sum"))
    sums = each.groupBy("place").agg(F.sum(F.col("sum").cast(exact)).alias("sum")).collect()
    return np.array([r["sum"] if kind == "double" else int(r["sum"]) for r in sorted(sums)])


def sum_over_rows(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """As ``sum_numbers``, over the vectors in column ``x``."""
    return sum_numbers(vectors.select("x"), lambda batch: part(_matrix(batch)), kind)


def solve_rows(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn, by forward substitution."""
    for factor in factors:
        solved = np.empty_like(rows)
        for k in range(rows.shape[1]):
            solved[:, k] = (rows[:, k] - solved[:, :k] @ factor[:k, k]) / factor[k, k]
        rows = solved
    return rows


def triangular_root(vectors: DataFrame, mean: np.ndarray, turns: int = 8) -> np.ndarray:
    """R with the same singular values and right singular vectors as the centred rows (shifted CholeskyQR).

    Each turn sums the Gram matrix of the rows as orthogonalised so far and divides them by its Cholesky factor. A
    small shift keeps the factor computable however close to dependent the dimensions are; it only delays orthogonality,
    which later turns reach. R is the product of all factors, so small variances aren't lost in squares of large ones.
    """
    d = len(mean)
    factors: list[np.ndarray] = []
    root = np.eye(d)
    for _ in range(turns):

        def gram(x: np.ndarray) -> np.ndarray:
            rows = solve_rows(x - mean, factors)
            return rows.T @ rows

        sums = sum_over_rows(vectors, gram).reshape(d, d)
        values, directions = np.linalg.eigh(sums)
        # Every direction is orthonormal or, where dimensions depend on each other, empty.
        if factors and np.all(np.minimum(np.abs(values - 1), np.abs(values)) < 1e-13 * d) or values[-1] <= 0:
            break
        shift = 0.0
        if not factors or values[0] < 0.1:
            shift = 11 * (TOGETHER * d + d * (d + 1)) * 2.0**-53 * values[-1]
        factors.append(np.linalg.cholesky(sums + shift * np.eye(d)).T)
        root = factors[-1] @ root
    return np.sqrt(np.maximum(values, 0))[:, None] * (directions.T @ root)


def whiten(
    vectors: DataFrame, components: int | None = None, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``id_col, n, deviation, whitened, explained, identity_error``: each vector in components of variance 1.

    Numbers are first multiplied by ``scale`` and rounded down. Components are fitted to the ``n`` different vectors
    found then, so copies don't count, and come in the order of their share of the variance (``explained``), at most
    ``components`` of them. Directions without variance have no component: equal vectors only give empty lists.
    ``deviation`` is the exact squared distance from the mean, times ``n`` squared, null beyond 38 digits.
    ``identity_error`` says how far the whitened vectors' covariance is from the identity at most.

    One row per input row, but for vectors that are null, empty or hold null, NaN or infinite numbers, and for those
    with another length than most (the longer one if two are as frequent). Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "whitening")
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    scaled = F.transform(vector, lambda c: F.floor(c * scale).cast("long"))
    kept = vectors.where((F.size(vector) > 0) & finite).select(F.col(id_col), scaled.alias("x"))
    kept.write.parquet(f"{folder}/scaled")
    kept = spark.read.parquet(f"{folder}/scaled")
    lengths = kept.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    kept = kept.where(F.size("x") == (lengths["d"] if lengths else 0))
    kept.select("x").distinct().write.parquet(f"{folder}/fit")
    fit = spark.read.parquet(f"{folder}/fit")
    n = fit.count()
    id_type = kept.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, {NUMBERS}"
    if not n:
        return spark.createDataFrame([], schema)
    sums = sum_over_rows(fit, lambda x: x.sum(0), "long")
    mean = sums.astype(float) / n
    _, spread, axes = np.linalg.svd(triangular_root(fit, mean))
    share = spread**2 / max((spread**2).sum(), 1e-300)
    used = int((share > NO_VARIANCE).sum())
    used = used if components is None else min(components, used)
    weights = axes[:used].T / (spread[:used] / np.sqrt(n))

    def covariance(x: np.ndarray) -> np.ndarray:
        rows = (x - mean) @ weights
        return rows.T @ rows

    error = 0.0
    if used:
        error = float(np.abs(sum_over_rows(fit, covariance).reshape(used, used) / n - np.eye(used)).max())
    largest = int(np.abs(sums).max())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, TOGETHER) for whole in batches for k in range(0, whole.num_rows, TOGETHER)):
            x = _matrix(batch)
            # Whole numbers of any size where 64 bits may not be enough.
            small = (float(np.abs(x).max()) * n + largest) ** 2 * x.shape[1] < 2.0**62
            apart = x * n - sums if small else x.astype(object) * n - sums.astype(object)
            deviation = [Decimal(v) if v < 10**38 else None for v in (apart * apart).sum(1).tolist()]
            rows = (x - mean) @ weights
            yield pa.RecordBatch.from_pydict(
                {
                    id_col: batch[id_col],
                    "n": pa.array([n] * len(x), pa.int64()),
                    "deviation": pa.array(deviation, pa.decimal128(38, 0)),
                    "whitened": pa.array(rows.tolist(), pa.list_(pa.float64())),
                    "explained": pa.array([share[:used].tolist()] * len(x), pa.list_(pa.float64())),
                    "identity_error": pa.array([error] * len(x), pa.float64()),
                }
            )

    return kept.mapInArrow(apply, schema)
