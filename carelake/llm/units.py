"""Words, bytes and the hashes of their n-grams as numpy arrays, for use inside Spark tasks."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values that spreads every input bit."""
    x = x ^ (x >> np.uint64(32))
    x *= _MIX
    x ^= x >> np.uint64(29)
    return x


#: Longer words are hashed one by one.
LONG_WORD = 64
#: Words that are hashed together.
STRETCH = 4096
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
BYTE_HASHES = scramble((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)


def text_column(column: pa.ChunkedArray) -> pa.Array:
    """A text column as one array, null texts as empty ones."""
    merged = column.combine_chunks()
    if isinstance(merged, pa.ChunkedArray):
        merged = merged.chunk(0) if merged.num_chunks else pa.array([], column.type)
    return pc.fill_null(merged, "")


def byte_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the number of bytes of each text."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.uint8), lengths
    first = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset]
    return np.frombuffer(texts.buffers()[2], np.uint8)[first : first + total], lengths


def text_array(data: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The reverse of ``byte_units``: bytes in a row as an array of texts of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())]
    return pa.Array.from_buffers(kind, len(lengths), buffers)


def find_words(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word (a run free of ASCII white space), and the number of words of each text."""
    ends = np.cumsum(lengths)
    begins = ends - lengths
    filled = lengths > 0
    space = SPACE[data]
    opens, closes = ~space, ~space
    opens[1:] &= space[:-1]
    closes[:-1] &= space[1:]
    # Words end where their text ends, whatever follows in the next one.
    opens[begins[filled]] = ~space[begins[filled]]
    closes[ends[filled] - 1] = ~space[ends[filled] - 1]
    first = np.flatnonzero(opens)
    return first, np.flatnonzero(closes) + 1, np.searchsorted(first, ends) - np.searchsorted(first, begins)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number, zeros following the last byte."""
    padded = np.concatenate([data, np.zeros(15, np.uint8)])
    numbers = np.empty(len(data) // 8 * 8 + 8, np.uint64)
    for shift in range(8):
        numbers[shift::8] = padded[shift : shift + len(numbers)].view("<u8")
    return numbers[: len(data)]


def word_hashes(data: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word. Goes through the text in short stretches, which stay in the processor's cache."""
    parts = [np.zeros(0, np.uint64)]
    for k in range(0, len(first), STRETCH):
        begin, end = first[k : k + STRETCH], stop[k : k + STRETCH]
        parts.append(_hash_stretch(data[begin[0] : end[-1]], begin - begin[0], end - begin[0]))
    return np.concatenate(parts)


def _hash_stretch(data: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Eight bytes of all words at a time; very long words one by one."""
    sizes = stop - first
    numbers = eight_bytes(data)
    hashes = sizes.astype(np.uint64)
    rest = np.arange(len(first))
    for done in range(0, LONG_WORD, 8):
        rest = rest[sizes[rest] > done]
        if not len(rest):
            return hashes
        part = numbers[first[rest] + done] & _FIRST_BYTES[np.minimum(sizes[rest] - done, 8)]
        hashes[rest] = scramble(scramble(hashes[rest] * _ODD + part))
    for k in np.flatnonzero(sizes > LONG_WORD):
        digest = hashlib.blake2b(data[first[k] : stop[k]].tobytes(), digest_size=8).digest()
        hashes[k] = np.frombuffer(digest, np.uint64)[0]
    return hashes


def gram_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` units, built from runs of half the length.

    Two overlapping halves that cover a run decide it, so any length is reached in about log2(length) steps.
    """
    if len(units) < length:
        return np.zeros(0, np.uint64)
    reached = 1
    if units.dtype != np.uint8:
        grams = units
    elif length < 8:
        grams = BYTE_HASHES[units]
    else:
        grams, reached = scramble(eight_bytes(units)[: len(units) - 7]), 8
    while reached < length:
        step = min(reached, length - reached)
        # Each level has its own odd factor, so that swapped parts make a difference.
        joined = grams[:-step] * np.uint64(0x9E3779B97F4A7C15 * (2 * reached + 1) & 0xFFFFFFFFFFFFFFFF)
        joined += grams[step:]
        grams = joined
        reached += step
    return scramble(grams)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of each pair, in this order."""
    joined = left * _ODD
    joined += right
    return scramble(joined)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        values = np.minimum(values[:-step], values[step:])
        reached += step
    return values
