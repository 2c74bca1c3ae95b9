"""Near copies against comparing all pairs of small made-up texts."""

import random

import numpy as np
import pytest

from carelake.llm import near_copies
from carelake.llm.components import components
from carelake.llm.signature_tree import links_between


def shingles(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def smallest_reachable(keys, linked):
    group = list(range(len(keys)))
    for a in range(len(keys)):
        for b in range(a):
            if linked(a, b):
                group = [group[a] if g == group[b] else g for g in group]
    return [min(k for k, g in zip(keys, group, strict=True) if g == mine) for mine in group]


@pytest.mark.parametrize("task_shingles", [2_000_000, 300])
def test_groups_match_all_pairs(spark, monkeypatch, task_shingles):
    monkeypatch.setattr(near_copies, "TASK_SHINGLES", task_shingles)
    rng = random.Random(3)
    base = [[str(rng.randrange(10**6)) for _ in range(rng.randrange(20, 120))] for _ in range(6)]
    texts = [None, "", " \t", "One", "one", "two words", "TWO words ", "É x", "é x"]
    for _ in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = str(rng.randrange(10**6))
        texts.append(rng.choice([" ", "\n"]).join(words))
    texts += texts[-8:]
    ids = rng.sample(range(10**6), len(texts))
    sets = [shingles(t, 5) for t in texts]
    want = smallest_reachable(
        ids, lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    )
    rows = [(i, t, "x") for i, t in zip(ids, texts, strict=True)]
    got = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string, set string"))
    got = got.select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == sorted(zip(ids, map(len, sets), want, strict=True))


def test_no_documents_and_no_ids(spark):
    schema = "doc_id long, text string"
    assert near_copies.group_near_copies(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (None, "alone")]
    got = near_copies.group_near_copies(spark.createDataFrame(rows, schema))
    got = got.select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(str, got)) == sorted(
        f"Row(doc_id={d}, n_shingles={n}, component_id={c})" for d, n, c in [(None, 2, 7), (7, 2, 7), (None, 1, None)]
    )


def test_tree_connects_what_all_pairs_connect():
    rng = np.random.default_rng(5)
    base = rng.choice(10**6, (9, 60), replace=False).astype(np.uint64)
    sets = []
    for k in range(300):
        chosen = base[k % 9][rng.random(60) < 0.93]
        sets.append(np.unique(np.concatenate([chosen, rng.integers(0, 10**6, 2).astype(np.uint64)])))
    sizes = np.array([len(s) for s in sets])
    tree = {frozenset(pair) for pair in links_between(sets, sizes, 80)}
    plain = [set(s.tolist()) for s in sets]
    similar = lambda a, b: 100 * len(plain[a] & plain[b]) >= 80 * len(plain[a] | plain[b])
    assert all(similar(*pair) for pair in tree)
    keys = range(len(sets))
    assert smallest_reachable(keys, lambda a, b: frozenset((a, b)) in tree) == smallest_reachable(keys, similar)


def test_components_of_paths_and_rings(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 50), (50, 70), (70, 100), (5, 5), (200, 200)]
    got = {r.a: r.b for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {70: 50, 100: 50}
