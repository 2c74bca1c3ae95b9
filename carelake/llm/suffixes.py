"""Removing byte strings that occur more than once, found by hashes of their windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.llm.repeats import Search, blocked, rewrite_repeats
from carelake.llm.units import byte_units, text_array, text_column

SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _without(table: pa.Table, removed: np.ndarray) -> pa.Table:
    data, lengths = byte_units(text_column(table["text"]))
    ends = np.cumsum(lengths)
    begins = ends - lengths
    opens = removed.copy()
    opens[1:] &= ~removed[:-1]
    # A run that goes on from the previous document begins anew.
    firsts = begins[lengths > 0]
    opens[firsts] = removed[firsts]
    gone, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (removed, opens))
    n_removed = (gone[ends] - gone[begins]).astype(np.int64)
    return pa.table(
        {
            "doc_id": table["id"],
            "n_bytes": pa.array(lengths),
            "n_removed": pa.array(n_removed),
            "n_spans": pa.array((spans[ends] - spans[begins]).astype(np.int64)),
            "kept": text_array(data[~removed], lengths - n_removed, pa.binary()),
        }
    )


def remove_repeated_bytes(
    docs: DataFrame, threshold: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove each byte inside a string of ``threshold`` bytes that also starts anywhere else in the corpus.

    In each window of ``threshold`` bytes the part of half that length with the smallest hash stands for the window.
    Neighbouring windows that share it are compared as one run; only where the same part occurs in different
    surroundings are windows compared one by one.

    Returns one row per input row: ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs) and ``kept``,
    the bytes left, which may cut a character in two. Matches may lie in the same document and may overlap, but
    never cross documents; all are judged on the input. Repeated rows are matches of each other. Null texts are
    empty; texts shorter than ``threshold`` are kept whole. Null ids are returned as they are, other columns
    ignored.
    """
    search = Search(byte_units, threshold, ((threshold + 1) // 2,))
    return rewrite_repeats(blocked(docs, id_col, text_col), search, False, _without, SCHEMA)
