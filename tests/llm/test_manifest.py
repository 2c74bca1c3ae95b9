"""Trees of made-up rows against a plain construction, and proofs against the root."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from carelake.llm.manifest import append_nodes, fold, leaf_digest, position, prove_rows, tree_height


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, paths):
    """The top of a tree and each leaf's siblings, level by level; ``paths`` are the leaves' numbers by node."""
    siblings = {leaf: [] for path in paths for leaf in path}
    while len(nodes) > 1:
        above, over = [], []
        for k in range(0, len(nodes), 16):
            run = nodes[k : k + 16]
            for j in range(len(run)):
                for leaf in paths[k + j]:
                    siblings[leaf] += run[:j] + run[j + 1 :]
            above.append(digest(run))
            over.append([leaf for path in paths[k : k + 16] for leaf in path])
        nodes, paths = above, over
    return nodes[0], siblings


@pytest.mark.parametrize("n", [1, 2, 16, 17, 256, 257, 300, 4095, 4096])
def test_positions_in_the_log(n):
    leaves = [digest([str(k)]) for k in range(n)]
    height = tree_height(n)
    log = append_nodes(leaves, height)
    nodes, level = leaves, 0
    while True:
        for k, node in enumerate(nodes):
            at = 64 * position(level, k, n)
            assert log[at : at + 64] == node
        if level == height:
            break
        nodes, level = [digest(nodes[k : k + 16]) for k in range(0, len(nodes), 16)], level + 1
    assert log.endswith(nodes[0]) and len(nodes) == 1


@pytest.mark.parametrize("levels", [1, 3])
def test_matches_a_plain_tree(spark, levels):
    rows = [(k, "hot", f"Text {k}", k) for k in range(300)] + [(k, f"s{k:02}", "Á\n", None) for k in range(20)]
    rows += [(5, None, None, 1), (None, None, "x", 2), (None, None, "x", 2), (400, "", "", 3), (401, "", "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, extra int")
    leaf = leaf_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    found = prove_rows(docs.withColumn("leaf", leaf), "source", "doc_id", "leaf", levels)
    found = found.withColumn("folded", fold(F.col("leaf"), F.col("before"), F.col("after"))).collect()

    def plain_leaf(row):
        texts = [None if v is None else str(v) for v in row[:3]]
        return digest("-" if t is None else f"{len(t.encode())}:{t}" for t in texts)

    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0, plain_leaf(row)), row))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops, want = [], {}
    for name in names:
        leaves = sorted(trees[name], key=lambda x: x[0])
        top, siblings = plain_tree([k[2] for k, _ in leaves], [[k] for k in range(len(leaves))])
        tops.append(top)
        want[name] = (top, [(k[2], siblings[i]) for i, (k, _) in enumerate(leaves)])
    root, upper = plain_tree(tops, [[k] for k in range(len(tops))])
    expected = sorted(
        (leaf, want[name][0], root, "".join(own + upper[k])) for k, name in enumerate(names) for leaf, own in want[name][1]
    )
    got = sorted((r.leaf, r.subroot, r.root, "".join(b + a for b, a in zip(r.before, r.after))) for r in found)
    assert got == expected
    assert {r.folded for r in found} == {root}
    assert sorted(str(r.extra) for r in found) == sorted(str(r[3]) for r in rows)


def test_a_changed_row_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "T"), (2, "a", "U"), (3, "b", "V")], "doc_id long, source string, text string")
    rows = docs.withColumn("leaf", leaf_digest(F.col("text")))
    proven = prove_rows(rows, "source", "doc_id", "leaf")
    claimed = leaf_digest(F.when(F.col("doc_id") == 2, "u").otherwise(F.col("text")))
    found = proven.select("doc_id", fold(claimed, F.col("before"), F.col("after")).alias("folded"), "root").collect()
    assert {r.doc_id: r.folded == r.root for r in found} == {1: True, 2: False, 3: True}
    assert prove_rows(rows.limit(0), "source", "doc_id", "leaf").count() == 0
