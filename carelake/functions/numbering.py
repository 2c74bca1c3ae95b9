"""Dense, repeatable numbering of rows in a declared order, without funnelling rows through one task.

A global ``row_number()`` window runs in a single task and ``monotonically_increasing_id`` leaves gaps that
depend on partitioning. Here rows are range-partitioned on the sort key and sorted inside each partition;
each row's position in its partition plus the sizes of all earlier partitions gives its number. The
partition table has one row per partition, so it is broadcast safely whatever the data size. The ranged
rows are checkpointed first so that partition ids are fixed even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import checkpoint_dir, shuffle_partitions

_PART = "__part"
_MID = "__mid"


def dense_number(
    df: DataFrame,
    order_cols: list[str | Column],
    out_col: str,
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` numbering the rows ``start, start+1, ...`` in ``order_cols`` order (ascending, nulls first).

    Ties on ``order_cols`` are numbered in an arbitrary order; callers number distinct keys.
    ``start`` may be a literal or a column of a one-row frame's value (e.g. ``prior max + 1``) passed as int.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__size"))
    # One row per partition: this window is tiny by construction.
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("__size").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(
            out_col,
            (F.col("__offset") + (F.col(_MID) - F.shiftleft(F.col(_PART).cast("long"), 33)) + start_col).cast("long"),
        )
        .drop(_PART, _MID, "__offset")
    )


def ntile_assign(keys: DataFrame, key_col: str, n: int) -> tuple[DataFrame, int]:
    """Distinct non-null keys with the number (1..n) of their range, as ``ntile(n)`` over the sorted keys.

    The first ``N mod n`` ranges hold ``floor(N/n) + 1`` keys, the rest ``floor(N/n)``. Returns the
    ``key_col, chunk_num`` table and the number of ranges in use.
    """
    distinct = keys.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    numbered = dense_number(distinct, [key_col], "__rn")
    total = numbered.count()
    q, r = divmod(total, n)
    rn0 = F.col("__rn") - 1
    # Rows 1..r*(q+1) fill tiles of q+1 keys, the rest tiles of q keys.
    tile = F.when(rn0 < r * (q + 1), F.floor(rn0 / (q + 1)) + 1).otherwise(
        F.floor((rn0 - r * (q + 1)) / max(q, 1)) + r + 1
    )
    used = min(n, total)
    return numbered.select(key_col, tile.cast("int").alias("chunk_num")), used


def ntile_ranges(keys: DataFrame, key_col: str, n: int) -> DataFrame:
    """Split distinct non-null keys into ``n`` ranges of near-equal count, as ``ntile(n)`` would.

    Returns ``chunk_num, chunk_size, first, last`` for each non-empty range.
    """
    assigned, _ = ntile_assign(keys, key_col, n)
    return assigned.groupBy("chunk_num").agg(
        F.count(F.lit(1)).alias("chunk_size"),
        F.min(key_col).alias("first"),
        F.max(key_col).alias("last"),
    )
