"""Section counts against decoding token by token."""

import os

import numpy as np
import pytest

from carelake.llm.token_counts import attribute, count_section_tokens


def test_crossing_tokens_follow_the_rule():
    sizes, bounds = np.array([2, 5, 1]), np.array([0, 3, 6, 8])
    got = {rule: [x.tolist() for x in attribute(sizes, bounds, rule)] for rule in ("first", "last", "most")}
    assert got == {"first": [[2, 0, 1], [1, 0, 0]], "last": [[1, 0, 2], [0, 0, 1]], "most": [[1, 1, 1], [0, 1, 0]]}


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_sections_add_up(spark, rule):
    texts = [None, "", "\n", "one line", "two\nlines\n", "\n\n\n  x\n\n", "é\nÉ 🙂🙂\n" * 50, "<|endoftext|>\nz"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] * 2, "doc_id long, text string, section int")
    rows = count_section_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), rule).collect()
    for k, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.section)[::2]
        assert [(r.begin, r.end) for r in own][-1][1] == len((text or "").encode())
        assert [r.end - r.begin for r in own] == [len(line.encode()) for line in (text or "").splitlines(True)] or not text
        assert (sum(r.n_tokens for r in own) > 0) == bool(text)
