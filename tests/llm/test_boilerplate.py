"""Widespread lines against counting each line's sites."""

import random
from collections import Counter, defaultdict

from carelake.llm.boilerplate import remove_widespread_lines


def test_matches_exact_counts(spark):
    rng = random.Random(4)
    lines = [f"line {k}" for k in range(60)]
    rows = [(None, None, "a"), (1, "", "b"), (2, "\n", None)]
    for k in range(3, 120):
        text = "\n".join(rng.choice([" ", "", "\t"]) + lines[min(int(rng.expovariate(0.07)), 59)] for _ in range(rng.randrange(9)))
        rows.append((k if k % 10 else None, text, rng.choice([None, *"abcdefghij"])))
    rows += rows[-3:]
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites[line.strip()] |= {site} - {None}
    want = Counter()
    for doc_id, text, _ in rows:
        own = (text or "").split("\n")
        kept = [line for line in own if not line.strip() or len(sites[line.strip()]) < 5]
        want[doc_id, len(own) if text else 0, len(own) - len(kept), "\n".join(kept)] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS line", "2 AS site")
    assert Counter(map(tuple, remove_widespread_lines(docs).collect())) == want
    assert remove_widespread_lines(docs.limit(0)).count() == 0
