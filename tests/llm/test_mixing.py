"""Targets worked out by hand, and mixes of small made-up sources."""

import pytest

from carelake.llm.mixing import capped_targets, mix_sources


def test_targets_are_capped_and_reshared():
    # 150 to share: the first would get 93.75 and is full at 20; the other two share 130 as 2 to 1.
    assert capped_targets([10, 80, 10], [5, 2, 1], 1.5, 2) == pytest.approx([20, 110, 20])
    assert capped_targets([0, 100], [5, 2], 1.5, 2) == pytest.approx([0, 150])
    assert capped_targets([], [], 1.5, 2) == []


def test_sources_meet_their_targets(spark):
    rows = [(k, " ".join(["w"] * (k * 37 % 90)), ["a", "b", "c", "é", None][k % 5], 0) for k in range(1500)]
    rows += [(None, None, "a", 0), (3, "", "b", 0), (4, "x y", "a", 0), (4, "x y", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows) and all(0 <= r.copies <= 2 for r in mixed)
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.002)
    assert sum({r.source: r.target for r in mixed}.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))
    assert sorted(map(str, mix_sources(docs.repartition(7)).collect())) == sorted(map(str, mixed))


def test_priors_tilt_the_rates(spark):
    rows = [(k, "w " * 10, "a", 0.1 if k % 2 else 1.0) for k in range(2000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, p double"), share=0.5, prior_col="p")
    copies = {r.odd: r.n for r in mixed.selectExpr("doc_id % 2 AS odd", "copies").groupBy("odd").agg({"copies": "sum"}).toDF("odd", "n").collect()}
    assert copies[0] + copies[1] == pytest.approx(1000, abs=3)
    assert copies[0] == pytest.approx(10 * copies[1], rel=0.25)


def test_no_documents(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
