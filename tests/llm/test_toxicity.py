"""Held-out accuracy on made-up texts; the rude words are made up for the test."""

import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from carelake.llm.toxicity import choose_threshold, predict_toxicity


def test_finds_unlabelled_toxic_texts(spark):
    # Sessions that have observed metrics can't be sent to tasks.
    spark.range(1).observe(Observation(), F.count("*").alias("n")).collect()
    rng = random.Random(1)
    rude, plain = ["zork", "blarg", "fnord", "grumf"], [f"w{k}" for k in range(300)]
    rows, labels = [], []
    for k in range(900):
        toxic = k % 5 == 0
        words = rng.choices(plain, k=rng.randrange(20, 120)) + (rng.sample(rude, 3) if toxic else [])
        rng.shuffle(words)
        rows.append((k, " ".join(words), toxic, 7))
        if k % 3:
            labels.append((k, int(k % 7 > 0), int(toxic)))
    long = " ".join(rng.choices(plain, k=200_000))
    rows += [(1000, None, False, 7), (1001, " ", False, 7), (1002, long, False, None), (1003, f"{long} zork fnord {long}", True, 7)]
    labels += [(None, 1, 1), (5000, 1, 0), (3, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth boolean, p_toxic int")
    docs = docs.selectExpr("*", "p_toxic as _features", "p_toxic as _counts", "text as toxic")
    found = predict_toxicity(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert found.columns == ["doc_id", "text", "truth", "_features", "_counts", "p_quality", "p_toxic", "toxic"]
    found = found.collect()
    assert len(found) == len(rows)
    unlabelled = [r for r in found if r.doc_id % 3 == 0 and r.doc_id < 1000]
    assert sum(r.toxic for r in unlabelled if r.truth) >= 0.95 * sum(r.truth for r in unlabelled)
    assert sum(not r.toxic for r in unlabelled if not r.truth) >= 0.99 * sum(not r.truth for r in unlabelled)
    assert {r.doc_id for r in found if r.toxic and r.doc_id >= 1000} == {1003}
    assert all(r._counts == r._features for r in found)


def test_threshold_weighs_missed_documents_more(spark):
    rows = [(0.9, 1.0)] * 8 + [(0.3, 1.0)] * 2 + [(0.3, 0.0)] * 4 + [(0.01, 0.0)] * 50
    scored = spark.createDataFrame(rows, "p double, y double")
    assert 0.05 <= choose_threshold(scored, "p", "y") <= 0.3
    assert choose_threshold(scored.where("y = 0"), "p", "y") == 0.5


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [(r.p_toxic, r.toxic) for r in predict_toxicity(docs, labels).collect()] == [(None, False)]
    assert predict_toxicity(docs.limit(0), labels).count() == 0
