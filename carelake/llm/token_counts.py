"""Tokens per section of a document that is encoded as a whole."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the tokenizer cuts a text into pieces before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS = "doc_id long, section int, begin long, end long, n_tokens long, n_crossing long"
_loaded: dict[str, tuple] = {}


def _encoding(rank_file: str, ranks: bytes):
    """The tokenizer, and the number of bytes of each token; loaded once in each Python worker."""
    if rank_file not in _loaded:
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        sizes = np.zeros(max(table.values()) + 1, np.int64)
        sizes[list(table.values())] = [len(token) for token in table]
        _loaded[rank_file] = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=table, special_tokens={}), sizes
    return _loaded[rank_file]


def attribute(sizes: np.ndarray, bounds: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and those among them that reach into another.

    ``bounds`` are the sections' first bytes and the text's end. A token across a boundary belongs to the section of
    its ``first`` byte, of its ``last`` byte, or to the one that holds ``most`` of it (the earlier one of two equals).
    """
    ends = np.cumsum(sizes)
    inner = bounds[1:-1]
    first, last = (np.searchsorted(inner, at, side="right") for at in (ends - sizes, ends - 1))
    owner = {"first": first, "last": last, "most": first.copy()}[rule]
    if rule == "most":
        for k in np.flatnonzero(first != last):
            cuts = np.clip(bounds[first[k] : last[k] + 2], ends[k] - sizes[k], ends[k])
            owner[k] = first[k] + int(np.argmax(np.diff(cuts)))
    n = len(bounds) - 1
    return np.bincount(owner, minlength=n), np.bincount(owner[first != last], minlength=n)


def count_section_tokens(
    docs: DataFrame, rank_file: str, rule: str = "first", separator: str = "\n", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, section, begin, end, n_tokens, n_crossing`` for each section of each document.

    Sections end after each ``separator``; ``begin`` and ``end`` are byte positions. A document is encoded once, as a
    whole. The tokens of a byte-level tokenizer are exactly the text's bytes, so their sizes give their positions, and
    these are joined with the sections. ``rule`` says which section gets a token that crosses a boundary (see
    ``attribute``); so the sections' counts always add up to the document's. Null and empty texts have one empty
    section; repeated rows are all counted; other columns are ignored.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    mark = separator.encode()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, token_sizes = _encoding(rank_file, ranks.value)
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                text = text or ""
                pieces = [len(p) for p in text.encode().split(mark)]
                bounds = np.cumsum([0] + [p + len(mark) for p in pieces])
                bounds[-1] -= len(mark)
                if len(pieces) > 1 and not pieces[-1]:
                    bounds = bounds[:-1]
                found = attribute(token_sizes[encoding.encode_to_numpy(text, disallowed_special=())], bounds, rule)
                parts.append((doc_id, bounds, *found))
            counts = [len(p[1]) - 1 for p in parts]
            ids = pa.array([p[0] for p in parts], pa.int64()).take(pa.array(np.repeat(np.arange(len(parts)), counts)))
            join = lambda arrays, kind: pa.array(np.concatenate([np.zeros(0, kind), *arrays]).astype(kind))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": ids,
                    "section": join([np.arange(n) for n in counts], np.int32),
                    "begin": join([p[1][:-1] for p in parts], np.int64),
                    "end": join([p[1][1:] for p in parts], np.int64),
                    "n_tokens": join([p[2] for p in parts], np.int64),
                    "n_crossing": join([p[3] for p in parts], np.int64),
                }
            )

    picked = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return picked.mapInArrow(count, COUNTS)
