"""A Merkle manifest of a data set: one digest for all rows, and for each row the proof that it is covered."""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.numbering import dense_number
from carelake.session import work_dir

#: Nodes that become one.
ARITY = 16
#: Characters of a digest.
WIDTH = 64
#: ``count`` leaves of a tree with ``n``; ``split`` if it has more blocks.
SEGMENT = "tree long, block long, count int, height int, split boolean, n long, top string, log string"
PROOF = "top string, before array<string>, after array<string>"


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row's values, each as its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    steps = F.arrays_zip(before.alias("before"), after.alias("after"))
    return F.aggregate(steps, leaf, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def tree_height(n: int) -> int:
    """Levels above ``n`` leaves until one node is left."""
    height = 0
    while n > 1:
        n, height = -(-n // ARITY), height + 1
    return height


def position(level: int, index: int, n: int) -> int:
    """Where a node stands in the log of ``n`` leaves.

    A node is complete once its last leaf is there. Before that leaf stand all earlier leaves and the nodes that were
    complete by then, one for each full run at each level; after it, its own ancestors follow from the bottom up.
    """
    last = min((index + 1) * ARITY**level, n) - 1
    return last + sum(last // ARITY**k for k in range(1, tree_height(n) + 1)) + level


def append_nodes(leaves: list[str], height: int) -> str:
    """The log of a tree: each node's digest, written as soon as it is complete."""
    log: list[str] = []
    open_: list[list[str]] = [[] for _ in range(height + 1)]
    for index, digest in enumerate(leaves):
        last = index == len(leaves) - 1
        for level in range(height + 1):
            log.append(digest)
            open_[level].append(digest)
            if level == height or not (last or len(open_[level]) == ARITY):
                break
            digest = sha256("".join(open_[level]).encode()).hexdigest()
            open_[level] = []
    return "".join(log)


def append_log(leaves: DataFrame, folder: str, levels: int) -> list[DataFrame]:
    """Build trees over ``tree, index, n, digest`` (``n`` leaves in the tree) and write their logs to ``folder``.

    Each builder takes an aligned block of leaves, as many as ``levels`` levels make one node of, and appends the nodes
    above them in the order of completion. The tops of a tree's blocks are the leaves of the next tier, until the tree
    has one block. Returns the tiers.
    """
    size = ARITY**levels

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("index")
        n, block = int(rows["n"].iloc[0]), int(rows["index"].iloc[0]) // size
        height = levels if n > size else tree_height(n)
        log = append_nodes(rows["digest"].tolist(), height)
        count = min(size, n - block * size)
        return pd.DataFrame([(rows["tree"].iloc[0], block, count, height, n > size, n, log[-WIDTH:], log)])

    tiers: list[DataFrame] = []
    while True:
        path = f"{folder}/{len(tiers)}"
        block = F.floor(F.col("index") / size).alias("block")
        leaves.groupBy("tree", block).applyInPandas(build, SEGMENT).write.parquet(path)
        tiers.append(leaves.sparkSession.read.parquet(path))
        split = tiers[-1].where("split")
        if split.isEmpty():
            return tiers
        n = F.ceil(F.col("n") / size).alias("n")
        leaves = split.select("tree", F.col("block").alias("index"), n, F.col("top").alias("digest"))


def tree_tops(tiers: list[DataFrame]) -> DataFrame:
    """``tree, top``: the last digest of each tree."""
    tops = [tier.where("not split").select("tree", "top") for tier in tiers]
    for more in tops[1:]:
        tops[0] = tops[0].union(more)
    return tops[0]


def _siblings(log: str, n: int, height: int) -> list[list[tuple[str, str]]]:
    """For each level and node below the top, what its run holds before and after it, read from the log."""
    levels = []
    for level in range(height):
        count = -(-n // ARITY**level)
        steps = []
        for start in range(0, count, ARITY):
            places = [WIDTH * position(level, k, n) for k in range(start, min(start + ARITY, count))]
            run = "".join(log[p : p + WIDTH] for p in places)
            steps += [(run[: WIDTH * k], run[WIDTH * (k + 1) :]) for k in range(len(places))]
        levels.append(steps)
    return levels


def extract_proofs(tiers: list[DataFrame], leaves: DataFrame, levels: int, above: DataFrame | None = None) -> DataFrame:
    """Add ``top``, the top of each leaf's tree, and its proof, ``before`` and ``after``: from the bottom up, the
    digests beside its branch.

    ``leaves`` has ``tree, index`` and any other columns. ``above`` has ``tree, before, after`` for the trees' tops if
    they are leaves of another tree.
    """
    if above is None:
        none = F.array().cast("array<string>")
        above = tree_tops(tiers).select("tree", none.alias("before"), none.alias("after"))
    found = None
    for depth in range(len(tiers) - 1, -1, -1):
        segments = tiers[depth].where("not split").join(above, "tree")
        if found is not None:
            split = tiers[depth].where("split").drop("top")
            segments = segments.unionByName(split.join(found.withColumnRenamed("index", "block"), ["tree", "block"]))
        if depth:
            wanted = tiers[depth - 1].where("split").select("tree", F.col("block").alias("index"))
        else:
            wanted = leaves
        found = _extract(segments, wanted, ARITY**levels)
    return found


def _extract(segments: DataFrame, leaves: DataFrame, size: int) -> DataFrame:
    names = leaves.columns

    def extract(segment: pa.Table, own: pa.Table) -> pa.Table:
        block = segment.to_pylist()[0]
        start, height = block["block"] * size, block["height"]
        steps = _siblings(block["log"], block["count"], height)
        paths = [[steps[level][(k - start) // ARITY**level] for level in range(height)] for k in own["index"].to_pylist()]
        found = own.select(names).append_column("top", pa.array([block["top"]] * len(paths), pa.string()))
        for side, name in enumerate(("before", "after")):
            digests = [[step[side] for step in path] + block[name] for path in paths]
            found = found.append_column(name, pa.array(digests, pa.list_(pa.string())))
        return found

    keyed = leaves.withColumn("_block", F.floor(F.col("index") / size))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema)
    both = segments.groupBy("tree", "block").cogroup(keyed.groupBy("tree", "_block"))
    return both.applyInArrow(extract, f"{kinds}, {PROOF}")


def number_leaves(rows: DataFrame, tree_col: str, order_cols: list[str], folder: str) -> DataFrame:
    """Give every row ``tree``, the place of its ``tree_col`` among all values (nulls first), and ``index`` and ``n``:
    its place in the tree and the tree's size.

    Rows are sorted across tasks, so a tree may hold any share of them.
    """
    spark = rows.sparkSession
    ranged = rows.repartitionByRange(tree_col, *order_cols).sortWithinPartitions(tree_col, *order_cols)
    ranged = ranged.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    ranged.write.parquet(f"{folder}/sorted")
    ranged = spark.read.parquet(f"{folder}/sorted")
    # One row for each task that holds a part of a tree.
    pieces = ranged.groupBy(tree_col, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_size"))
    trees = dense_number(pieces.select(tree_col).distinct(), [tree_col], "tree", start=0)
    named = trees.withColumnRenamed(tree_col, "_name")
    pieces = pieces.join(named, pieces[tree_col].eqNullSafe(named["_name"]))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first")
    pieces = pieces.select("_name", F.col("_part").alias("_p"), "tree", F.sum("_size").over(whole).alias("n"), shift.alias("_shift"))
    same = ranged[tree_col].eqNullSafe(pieces["_name"]) & (ranged["_part"] == pieces["_p"])
    placed = ranged.join(pieces, same).withColumn("index", F.col("_row") + F.col("_shift"))
    return placed.drop("_name", "_part", "_p", "_row", "_shift")


def prove_rows(rows: DataFrame, tree_col: str, order_col: str, digest_col: str, levels: int = 3) -> DataFrame:
    """Add ``subroot, root, before, after`` to rows that have a digest: a Merkle manifest and every row's proof.

    The rows of each value of ``tree_col`` form a tree, in the order of ``order_col`` and then of their digests, so
    equal rows may change places without effect; nulls come first. While a tree has several nodes, every ``ARITY``
    consecutive ones become the digest of their digests, the last run with fewer. The trees' tops form a last tree in
    the same way, whose top is ``root``. ``before`` and ``after`` hold for each level what stands beside the row's
    branch; ``fold`` leads from a row's digest to the root. An empty table gives no rows. Other columns stay; they
    can't be named ``tree``, ``index``, ``n`` or ``top``, like an added one, or begin with an underscore. One task builds and
    reads ``levels`` levels at a time.
    """
    spark = rows.sparkSession
    folder = work_dir(spark, "manifest")
    number_leaves(rows, tree_col, [order_col, digest_col], folder).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    tiers = append_log(leaves.select("tree", "index", "n", F.col(digest_col).alias("digest")), f"{folder}/log", levels)
    tops = tree_tops(tiers)
    n = F.lit(tops.count()).cast("long").alias("n")
    subroots = tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("index"), n, F.col("top").alias("digest"))
    upper = append_log(subroots, f"{folder}/roots", levels)
    above = extract_proofs(upper, subroots.select("tree", "index"), levels)
    above = above.select(F.col("index").alias("tree"), "before", "after")
    root = tree_tops(upper).first()
    found = extract_proofs(tiers, leaves, levels, above).withColumnRenamed("top", "subroot")
    return found.drop("tree", "index", "n").withColumn("root", F.lit(root and root["top"]))
