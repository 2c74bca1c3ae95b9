"""Benchmark passages against a direct search over small made-up texts."""

import random
import re
from collections import Counter

from carelake.llm.decontamination import find_contamination


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_hits_match_direct_search(spark):
    rng = random.Random(2)
    vocabulary = ["a", "B", "Ünder", "ünder", "c3", "🙂", "d", "É"]
    line = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choice(vocabulary) + str(rng.randrange(60)) for _ in range(n))
    items = [(k, line(rng.choice([2, 9, 10, 11, 30]))) for k in range(12)] + [(12, None), (13, ""), (14, "?!"), (None, line(12))]
    items.append((15, items[0][1]))
    docs = [(None, "no id"), (1, None), (2, ""), (3, items[3][1]), (3, items[3][1]), (3, "other")]
    for k in range(10, 60):
        text = line(rng.randrange(40))
        if k % 2:
            part = (rng.choice(items)[1] or "").split(" ")
            text += " " + " ".join(part[rng.randrange(3) :]) + " " + line(5)
        docs.append((k if k % 9 else None, text))
    want = Counter()
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            theirs = words(item)
            size = min(10, len(theirs))
            for start in range(len(theirs) - size + 1) if size else ():
                for k in range(len(own) - size + 1):
                    if own[k : k + size] == theirs[start : start + size]:
                        hit.update(range(k, k + size))
                        found.update([] if item_id is None else [str(item_id)])
        want[doc_id, len(own), len(hit), tuple(sorted(found))] += 1
    got = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS digest", "2 AS item_id"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got) == want


def test_no_rows(spark):
    docs, items = (spark.createDataFrame([], f"{k} long, text string") for k in ("doc_id", "item_id"))
    full = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_contamination(docs, items).count() == 0
    assert find_contamination(docs, full.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert [tuple(r)[2:] for r in find_contamination(full, items).collect()] == [(2, 0, [])]
