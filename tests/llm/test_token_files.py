"""Token files against encoding each text at once."""

import os

import numpy as np
from tokenizers import Tokenizer

from carelake.llm.token_files import read_token_files, write_token_files


def test_round_trip(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " ", "It's  a test\n\n'S", "a | b|c || ", "<|endoftext|> x<|startoftext|>y", "É́ ́e é",
             "x y z ​", "word " * 3000, "ΑΣ ΑΣ. 12 345", "🙂🙃 a\x00b", "z" * 5000, "İI", "A <|ENDOFTEXT|> B|C x<|EndOfText|>Y<|endoftext|> D"]
    rows = [(k * 7 % 15, t, "x") for k, t in enumerate(texts)] + [(None, "no id", "x"), (5, "twice", "x"), (5, "twice", "x")]
    folder = f"file:{tmp_path}/tokens"
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, id string"), file, folder)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _, _ in rows), key=lambda i: -1 if i is None else i)
    tokenizer = Tokenizer.from_file(file)
    want = sorted((str(i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _ in rows)
    assert sorted((str(r.doc_id), np.frombuffer(r.tokens, np.uint32).tolist()) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0] + [len(r.tokens) // 4 for r in got])[:-1].tolist()


def test_no_documents(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), file, f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0
