"""Held-out accuracy on made-up languages, whose words are drawn from different syllables."""

import random

import numpy as np
import pyarrow as pa

from carelake.llm.language import PIECE, fit_languages, predict_languages, presence, times

SYLLABLES = {"xa": ["ka", "to", "mi", "ru", "ña"], "xb": ["ber", "ung", "sch", "ka"], "xc": ["да", "не", "ко", "ka"]}


def made_up_text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(words))


def test_tells_unseen_texts_apart(spark):
    rng = random.Random(3)
    rows = [(k, lang := rng.choice(list(SYLLABLES)), made_up_text(rng, lang, rng.randrange(4, 80)), 0.5) for k in range(600)]
    long = made_up_text(rng, "xb", 400_000)
    assert len(long) > 2 * PIECE
    odd = [(1000, "xb", long, None), (1001, "xa", None, None), (1002, "xa", "", None), (1003, None, "12 !?", None)]
    docs = spark.createDataFrame(rows + odd + [odd[1]], "doc_id long, lang string, text string, score double")
    model = fit_languages(docs.where("doc_id % 4 != 0 or doc_id > 1000").unionByName(docs.where("doc_id = 1003")))
    found = predict_languages(docs.select("doc_id", "text", "score"), model).collect()
    assert len(found) == len(rows) + 5
    truth = {r[0]: r[1] for r in rows + odd}
    unseen = [r for r in found if r.doc_id % 4 == 0]
    assert sum(r.lang_pred == truth[r.doc_id] for r in unseen) >= 0.97 * len(unseen)
    assert next(r.lang_pred for r in found if r.doc_id == 1000) == "xb"
    assert [(r.lang_pred, r.score) for r in found if r.doc_id > 1000] == [("und", 0.0)] * 4
    assert all(0 <= r.score <= 1 for r in found)


def test_one_language_and_none(spark):
    docs = spark.createDataFrame([(1, "xa", "ka to"), (2, None, "mi")], "doc_id long, lang string, text string")
    assert {r.lang_pred for r in predict_languages(docs, fit_languages(docs)).collect()} == {"xa"}
    assert fit_languages(docs.where("lang is null")) is None
    assert {r.lang_pred for r in predict_languages(docs, None).collect()} == {"und"}
    assert predict_languages(docs.limit(0), fit_languages(docs)).count() == 0


def test_matrix_product_counts_each_n_gram_once():
    texts = pa.array(["abab", "b", "xyz abab"])
    grams, starts = presence(texts)
    dense = np.random.default_rng(0).normal(size=(grams.max() + 1, 2))
    want = [dense[list(set(own.tolist()))].sum(0) for own in np.split(grams, starts[1:])]
    assert np.allclose(times((grams, starts), dense), want)
    assert len(np.split(grams, starts[1:])[0]) == 4 + 4 + 3
