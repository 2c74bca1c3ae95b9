"""Each stage of the corpus pipeline, and all of them, on small made-up documents; the rude words are made up."""

import random

import numpy as np
import pytest

import corpus_pipeline
from carelake.llm.near_copies import rarity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
PASSAGE = " ".join(f"item{k}" for k in range(14))


def made_up_words(rng, n):
    return " ".join(f"w{rng.randrange(400)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents, labels and benchmark items, and the sets of ids that should go."""
    rng, folder = random.Random(2), str(tmp_path_factory.mktemp("corpus"))
    rows, labels, toxic = [], [], set()
    for k in range(600):
        text = made_up_words(rng, rng.randrange(30, 90))
        if k % 4 == 0:
            text, _ = f"{text} zork fnord blarg", toxic.add(k)
        rows.append((k, text, "en", f"s{k % 3}", None))
        if k % 5:
            labels.append((k, 1, int(k % 4 == 0)))
    copy = made_up_words(rng, 60)
    rows += [(700 + k, f"{copy} more{k}", "en", "s1", None) for k in range(5)]
    rows += [(800, f"{made_up_words(rng, 30)} {PASSAGE} end", None, None, None), (801, None, None, None, None), (801, "", None, "s1", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, toxic


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_toxic_documents_go(spark, corpus):
    folder, toxic = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns
    gone = set(range(600)) - set(ids(left))
    assert len(gone & toxic) >= 0.95 * len(toxic) and len(gone - toxic) <= 5


def test_contaminated_documents_go(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    left = corpus_pipeline.drop_contaminated(spark, docs, corpus[0])
    assert left.columns == docs.columns and set(ids(docs)) - set(ids(left)) == {800} and ids(left).count(801) == 2


def test_mix_repeats_whole_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    mixed = corpus_pipeline.mix(spark, docs, corpus[0])
    words = {r.doc_id: len((r.text or "").split()) for r in docs.collect()}
    taken = sum(len(r.text.split()) for r in mixed.collect())
    assert mixed.columns == docs.columns and abs(taken / sum(words.values()) - 1.5) < 0.05
    assert max(ids(mixed).count(k) for k in range(20)) <= 2


def test_all_stages(spark, corpus):
    found = corpus_pipeline.run(spark, corpus[0])
    kept = set(ids(found))
    assert not kept & {701, 702, 703, 704, 800} and len(kept - corpus[1]) > 350
    assert found.where("n_tokens < 2").count() == 0


def test_one_of_each_group_stays_with_or_without_ids(spark):
    a, b, c = (" ".join(f"{letter}{k}" for k in range(60)) for letter in "abc")
    rows = [(None, a), (None, a + " more"), (None, a + " more"), (None, b), (7, b + " more"), (9, b), (3, c), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(kept) == 4 and {(7, b + " more"), (3, c), (None, None)} < set(kept)
    assert len({(None, a), (None, a + " more")} & set(kept)) == 1


def test_one_of_each_group_stays_where_ids_repeat(spark):
    a, b = (" ".join(f"{letter}{k}" for k in range(60)) for letter in "ab")
    docs = spark.createDataFrame([(3, a), (5, a + " more"), (5, b), (5, b)], "doc_id long, text string")
    kept = sorted(tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect())
    assert kept == [(3, a), (5, b)]


def test_rarity_of_very_common_shingles():
    keys = np.array([1, 2, 2], np.uint64)
    assert rarity(keys, keys, np.array([1, 4e9, 4e9])).tolist() == [0, 255, 255]
