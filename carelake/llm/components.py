"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import work_dir


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _to_least_of_smaller(links: DataFrame) -> DataFrame:
    """Link every node, and its smaller neighbours, to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``a, b``: every linked node ``a`` but the smallest of its component, with that smallest node ``b``.

    ``links`` has columns ``a`` and ``b`` of one sortable type, in any order; links to oneself don't count. The two
    steps shorten every path to the smallest node until only stars are left, in a number of turns that grows with
    the logarithm of the component's size. Each turn is written to the shared folder, so a lost executor costs one
    turn at most.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for turn in range(1000):
        path = f"{folder}/{turn}"
        links.write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links
        before = state
        links = _to_least_of_smaller(_to_least_neighbour(links).distinct()).distinct()
    raise RuntimeError("the components did not settle")
