"""Removing word sequences that an earlier document already holds, found by level-wise doubling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.llm.repeats import Search, blocked, rewrite_repeats
from carelake.llm.units import SPACE, byte_units, find_words, text_array, text_column, word_hashes

SCHEMA = "doc_id long, n_words long, n_removed long, kept string"


def doubled_lengths(window: int, shortest: int) -> tuple[int, ...]:
    """Window lengths below ``window``, each at most twice the one before: 50 from 7 gives 7, 14, 28."""
    lengths = [min(shortest, window)]
    while 2 * lengths[-1] < window:
        lengths.append(2 * lengths[-1])
    return tuple(lengths)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, sizes = byte_units(texts)
    first, stop, lengths = find_words(data, sizes)
    return word_hashes(data, first, stop), lengths


def _without(table: pa.Table, removed: np.ndarray) -> pa.Table:
    data, sizes = byte_units(text_column(table["text"]))
    first, stop, lengths = find_words(data, sizes)
    kept = ~removed
    owner = np.repeat(np.arange(len(lengths)), lengths)[kept]
    # Each kept word takes the white space after it along, but for the last one of a document.
    along = np.append(owner[1:] == owner[:-1], False)[: len(owner)]
    change = np.zeros(len(data) + 1, np.int8)
    change[first[kept]] += 1
    change[stop[kept] + along] -= 1
    chosen = np.cumsum(change[:-1], dtype=np.int8) > 0
    n_kept = np.bincount(owner, minlength=len(lengths))
    bytes_kept = np.bincount(owner, weights=(stop - first)[kept] + along, minlength=len(lengths))
    text = data[chosen]
    return pa.table(
        {
            "doc_id": table["id"],
            "n_words": pa.array(lengths),
            "n_removed": pa.array(lengths - n_kept),
            "kept": text_array(np.where(SPACE[text], np.uint8(32), text), bytes_kept, pa.string()),
        }
    )


def remove_earlier_sequences(
    docs: DataFrame, window: int = 13, shortest: int = 7, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove each word inside a run of ``window`` words that also starts in a document with a smaller id.

    Sequences repeated at length ``shortest`` alone are compared at twice that length, and so on up to
    ``window``. Words are runs free of ASCII white space, compared as they are. All windows are judged on the
    input, not on what is left after other removals.

    Returns one row per input row: ``doc_id, n_words, n_removed, kept`` (the words left, joined by one space).
    Null and empty texts have no words and ``kept`` is empty. Documents with equal ids, and repeated rows among
    them, do not remove one another's words. A null id counts as larger than every id. Other columns are ignored.
    """
    search = Search(_words, window, doubled_lengths(window, shortest))
    return rewrite_repeats(blocked(docs, id_col, text_col), search, True, _without, SCHEMA)
