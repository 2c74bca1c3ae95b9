"""Repeated word and byte windows against direct searches over small made-up texts."""

import random
from collections import Counter

import pytest

from carelake.llm.substrings import doubled_lengths, remove_earlier_sequences
from carelake.llm.suffixes import remove_repeated_bytes


def made_up_texts(seed):
    """Random words with shared passages, copies, repetitions and odd texts."""
    rng = random.Random(seed)
    words = ["a", "b", "été", "word", "x" * 9, "🙂", "end."]
    passage = " ".join(rng.choice(words) + str(rng.randrange(9)) for _ in range(30))
    texts = [None, "", " \n\t ", "short", "z" * 700, "ab" * 300, passage]
    for _ in range(40):
        own = [rng.choice(words) + str(rng.randrange(400)) for _ in range(rng.randrange(60))]
        if rng.random() < 0.5:
            cut = rng.randrange(len(own) + 1)
            part = passage.split(" ")[rng.randrange(10) : rng.randrange(15, 31)]
            own[cut:cut] = part
        texts.append(rng.choice([" ", "  ", "\n"]).join(own))
    return texts + texts[-5:]


@pytest.mark.parametrize(("window", "shortest"), [(13, 7), (5, 1), (9, 2), (3, 3)])
def test_earlier_sequences_match_direct_search(spark, window, shortest):
    texts = made_up_texts(window)
    rows = [(i * 3 % 53 if i % 17 else None, t, "extra") for i, t in enumerate(texts)]
    first = {}
    split = [(float("inf") if i is None else i, (t or "").split()) for i, t, _ in rows]
    for i, w in split:
        for s in range(len(w) - window + 1):
            key = tuple(w[s : s + window])
            first[key] = min(first.get(key, i), i)
    want = Counter()
    for (i, w), (doc_id, _, _) in zip(split, rows, strict=True):
        gone = {s + k for s in range(len(w) - window + 1) if first[tuple(w[s : s + window])] < i for k in range(window)}
        want[doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string")
    got = remove_earlier_sequences(docs, window, shortest).collect()
    assert Counter(tuple(r) for r in got) == want


@pytest.mark.parametrize("threshold", [40, 7, 1])
def test_repeated_bytes_match_direct_search(spark, threshold):
    rows = list(enumerate(made_up_texts(threshold)))
    data = [(i, (t or "").encode()) for i, t in rows]
    times = Counter(b[s : s + threshold] for _, b in data for s in range(len(b) - threshold + 1))
    want = Counter()
    for i, b in data:
        gone = [False] * (len(b) + 1)
        for s in range(len(b) - threshold + 1):
            if times[b[s : s + threshold]] > 1:
                gone[s : s + threshold] = [True] * threshold
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(b)))
        want[i, len(b), sum(gone), spans, bytes(x for k, x in enumerate(b) if not gone[k])] += 1
    got = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), threshold).collect()
    assert Counter((*r[:4], bytes(r[4])) for r in got) == want


def test_order_of_rows_does_not_matter(spark, monkeypatch):
    monkeypatch.setattr("carelake.llm.repeats.CHUNK", 64)
    rows = [(i, t) for i, t in enumerate(made_up_texts(1))] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for operator, size in ((remove_earlier_sequences, 13), (remove_repeated_bytes, 40)):
        found = [operator(d, size).collect() for d in (docs, docs.repartition(9), docs.orderBy("text"))]
        assert len({tuple(sorted(map(str, f))) for f in found}) == 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_earlier_sequences(docs).count() == 0
    assert remove_repeated_bytes(docs).count() == 0


def test_lengths_double():
    assert doubled_lengths(50, 7) == (7, 14, 28)
    assert doubled_lengths(13, 7) == (7,)
