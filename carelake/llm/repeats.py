"""Finding every text window that occurs more than once in a corpus.

Documents are dealt into blocks. A block describes its windows by hashes, drops its own duplicates and sends the
sorted hashes, cut into hash ranges, to the tasks that own those ranges. A range task sees the hashes of all
blocks, judges them and answers each block with one byte per hash. A passage that a third of all documents share
therefore costs one entry per block, never one per document, and no task holds more than one hash range.

Windows are not compared one by one at first. In each window of ``size`` units the gram with the smallest hash
stands for the window. Equal windows have equal representatives, and neighbouring windows mostly share one, so
they form runs. Windows whose representative is unique are out. Where the text under a whole run is repeated, so
is every window in it. Only runs with the same representative in different surroundings, as at the edge of a
shared passage, are compared window by window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.units import gram_hashes, join_hashes, scramble, sliding_min, text_column
from carelake.session import shuffle_partitions

CHUNK = 1 << 15
_POSITION_BITS = np.uint64(20)
_POSITIONS = np.uint64((1 << 20) - 1)

SENT = "bucket int, block int, keys binary, runs binary, notes binary"
JUDGED = "block int, level int, bucket int, answers binary"
NO_ID = np.iinfo(np.int64).max


def blocked(docs: DataFrame, id_col: str, text_col: str, per_partition: int = 2) -> DataFrame:
    """``block, digest, id, text``: documents dealt evenly into ``per_partition`` blocks for every shuffle partition.

    The text takes part in the digest, so rows without an id spread as well.
    """
    blocks = per_partition * shuffle_partitions(docs.sparkSession)
    picked = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    digest = F.xxhash64("id", "text")
    return picked.select(F.pmod(digest, F.lit(blocks)).cast("int").alias("block"), digest.alias("digest"), "id", "text")


def _planes(values: np.ndarray) -> bytes:
    """64-bit values with their bytes regrouped by significance: the many zero bytes then compress away."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _values(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def send(block: int, keys: np.ndarray, runs: np.ndarray, notes: np.ndarray, ranges: int) -> pa.Table:
    """One row per hash range: the block's sorted ``keys`` in it, each with the hash of its run and a note."""
    range_of = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    cuts = np.searchsorted(range_of, np.arange(ranges + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(cuts))
    pieces = [slice(cuts[r], cuts[r + 1]) for r in used]
    return pa.table(
        {
            "bucket": pa.array(used, pa.int32()),
            "block": pa.array([block] * len(used), pa.int32()),
            "keys": pa.array([_planes(np.diff(keys[p], prepend=np.uint64(0))) for p in pieces], pa.binary()),
            "runs": pa.array([runs[p].tobytes() for p in pieces], pa.binary()),
            "notes": pa.array([_planes(notes[p]) for p in pieces], pa.binary()),
        }
    )


# A judge's answers, added up.
REPEATED, MIXED, FIRST = 1, 2, 4


def distinct_runs(keys: np.ndarray, runs: np.ndarray, notes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal (key, run) pairs together, smallest note first, and where each pair begins."""
    order = np.lexsort((notes, runs, keys)) if len(runs) else np.lexsort((notes, keys))
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[order][1:] != keys[order][:-1]
    if len(runs):
        fresh[1:] |= runs[order][1:] != runs[order][:-1]
    return order, fresh


def answers_to(keys: np.ndarray, runs: np.ndarray, notes: np.ndarray, earlier_only: bool) -> np.ndarray:
    """For each entry: is it REPEATED, is its key MIXED (several runs), is it the FIRST entry of its run?

    Notes are document ids with ``earlier_only``: an entry is repeated if another has a smaller one. Otherwise
    they tell whether the entry stands for several places: then it is repeated, as are two equal entries.
    """
    order, fresh = distinct_runs(keys, runs, notes)
    pair = np.cumsum(fresh) - 1
    sorted_notes = notes[order]
    if earlier_only:
        repeated = sorted_notes > sorted_notes[fresh][pair]
    else:
        repeated = (np.bincount(pair, minlength=1)[pair] > 1) | (sorted_notes > 0)
    new_key = np.ones(len(keys), bool)
    new_key[1:] = keys[order][1:] != keys[order][:-1]
    key = np.cumsum(new_key) - 1
    mixed = np.bincount(key[fresh], minlength=1)[key] > 1
    answers = np.empty(len(keys), np.uint8)
    answers[order] = repeated * REPEATED + mixed * MIXED + fresh * FIRST
    return answers


def hash_ranges(docs: DataFrame) -> int:
    """One hash range for every four blocks: hashes take less room than texts, and fewer ranges make fewer rows."""
    return -(-shuffle_partitions(docs.sparkSession) // 2)


def judge(sent: DataFrame, level: int, compare: Callable) -> DataFrame:
    """Answer every block. ``compare(keys, runs, notes)`` gives one byte for each entry of a hash range."""

    def answer(table: pa.Table) -> pa.Table:
        # Which of two equal entries is first must not depend on the order in which the blocks' rows arrive.
        table = table.sort_by("block")
        keys = [_values(k).cumsum(dtype=np.uint64) for k in table["keys"].to_pylist()]
        runs = np.frombuffer(b"".join(table["runs"].to_pylist()), np.uint64)
        notes = np.concatenate([_values(n).view(np.int64) for n in table["notes"].to_pylist()])
        found = compare(np.concatenate(keys), runs, notes)
        parts = np.split(found, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table(
            {
                "block": table["block"],
                "level": pa.array([level] * len(keys), pa.int32()),
                "bucket": table["bucket"],
                "answers": pa.array([p.tobytes() for p in parts], pa.binary()),
            }
        )

    return sent.groupBy("bucket").applyInArrow(answer, JUDGED)


def read_answers(judged: pa.Table, level: int) -> np.ndarray:
    """A level's answers to one block, in the order of the keys that it sent."""
    rows = sorted((r["bucket"], r["answers"]) for r in judged.to_pylist() if r["level"] == level)
    return np.frombuffer(b"".join(a for _, a in rows), np.uint8)


@dataclass
class Runs:
    """Neighbouring windows of a block that share a representative (``key``); ``text`` hashes all they cover."""

    key: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    length: np.ndarray

    def windows(self, chosen: np.ndarray) -> np.ndarray:
        """Starts of the windows of the chosen runs."""
        length = self.length[chosen]
        skipped = np.cumsum(length) - length
        return np.repeat(self.begin[chosen] - skipped, length) + np.arange(int(length.sum()))


@dataclass(frozen=True)
class Search:
    """Windows of ``size`` units, represented by grams of the lengths ``grams``, the last at least half a window.

    ``units`` turns a text array into (units, units per text); bytes or 64-bit hashes serve as units.
    """

    units: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    size: int
    grams: tuple[int, ...]

    def starts(self, lengths: np.ndarray) -> np.ndarray:
        """Where a window fits into its document."""
        fits = np.ones(int(lengths.sum()), bool)
        ends = np.cumsum(lengths)
        for begin, end in zip((ends - lengths).tolist(), ends.tolist(), strict=True):
            fits[max(begin, end - self.size + 1) : end] = False
        return fits

    def runs(self, units: np.ndarray, open_: np.ndarray, gram: int) -> Runs:
        """The runs of the open windows."""
        keys, texts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        begins, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(units) - self.size + 1, CHUNK):
            part = units[at : at + CHUNK + self.size - 1]
            windows = np.flatnonzero(open_[at : at + len(part) - self.size + 1])
            if not len(windows):
                continue
            grams = gram_hashes(part, gram)
            placed = (grams & ~_POSITIONS) | np.arange(len(grams), dtype=np.uint64)
            least = sliding_min(placed, self.size - gram + 1)[windows]
            fresh = np.ones(len(windows), bool)
            fresh[1:] = (least[1:] != least[:-1]) | (windows[1:] != windows[:-1] + 1)
            first = np.flatnonzero(fresh)
            length = np.diff(first, append=len(windows))
            begin = windows[first]
            ends = self.whole(grams, begin, gram), self.whole(grams, begin + length - 1, gram)
            keys.append(scramble(scramble(least[first] >> _POSITION_BITS)) & ~_POSITIONS)
            texts.append(join_hashes(join_hashes(*ends), length.astype(np.uint64)))
            begins.append(begin + at)
            lengths.append(length)
        return Runs(*map(np.concatenate, (keys, texts, begins, lengths)))

    def whole(self, grams: np.ndarray, starts: np.ndarray, gram: int) -> np.ndarray:
        """Hash of the windows at ``starts``: their first and their last gram cover them."""
        return join_hashes(grams[starts], grams[starts + self.size - gram])

    def windows(self, units: np.ndarray, starts: np.ndarray, gram: int) -> np.ndarray:
        """Hash of the window at each of the ascending ``starts``."""
        hashes = [np.zeros(0, np.uint64)]
        cuts = np.searchsorted(starts, np.arange(0, len(units) + CHUNK, CHUNK))
        for k, (begin, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if begin < end:
                at, here = k * CHUNK, starts[begin:end]
                hashes.append(self.whole(gram_hashes(units[at : at + CHUNK + self.size - 1], gram), here - at, gram))
        return np.concatenate(hashes)


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Units inside any window that begins at one of ``starts``, which may repeat."""
    begins = np.zeros(total + 1, np.int8)
    begins[starts] = 1
    change = begins.copy()
    change[size:] -= begins[: max(total + 1 - size, 0)]
    return np.cumsum(change[:-1], dtype=np.int32) > 0


def _ids(table: pa.Table) -> np.ndarray:
    return table["id"].combine_chunks().fill_null(NO_ID).to_numpy(zero_copy_only=False)


def rewrite_repeats(
    docs: DataFrame, search: Search, earlier_only: bool, rewrite: Callable, schema: str
) -> DataFrame:
    """Find the repeated windows of blocked ``docs`` and rebuild each block's documents without them.

    With ``earlier_only`` a window counts as repeated where a document with a smaller id has it too; without, where
    it starts anywhere else. ``rewrite(table, covered units)`` returns the block's rows of ``schema``.
    """
    ranges = hash_ranges(docs)
    *shorter, longest = search.grams
    last = len(search.grams)

    def entries(keys: np.ndarray, texts: np.ndarray, ids: np.ndarray):
        """Equal (key, text) pairs merged: the pairs' places in the input, the pair of each input, their notes."""
        order, fresh = distinct_runs(keys, texts, ids)
        pair = np.empty(len(keys), np.int64)
        pair[order] = np.cumsum(fresh) - 1
        first = order[fresh]
        return first, pair, ids[first] if earlier_only else (np.bincount(pair, minlength=1) > 1).astype(np.int64)

    def look(table: pa.Table, judged: pa.Table | None, level: int):
        """What a block sends at ``level``; after the last level, the units in repeated windows."""
        units, lengths = search.units(text_column(table["text"]))
        ends, ids = np.cumsum(lengths), _ids(table)
        none = np.zeros(0, np.uint64)
        open_ = search.starts(lengths)
        for k, gram in enumerate(shorter):
            runs = search.runs(units, open_, gram)
            keys, pair = np.unique(runs.key, return_inverse=True)
            if k == level:
                return keys, none, (np.bincount(pair, minlength=len(keys)) > 1).astype(np.int64)
            open_[open_] = np.repeat((read_answers(judged, k) & REPEATED)[pair] > 0, runs.length)
        runs = search.runs(units, open_, longest)
        owner = ids[np.searchsorted(ends, runs.begin, side="right")]
        first, pair, notes = entries(runs.key, runs.text, owner)
        if level == last - 1:
            return runs.key[first], runs.text[first], notes
        answer = read_answers(judged, last - 1)[pair]
        repeated = (answer & REPEATED) > 0
        if earlier_only:
            repeated |= owner > notes[pair]
        speaks = np.zeros(len(pair), bool)
        speaks[first] = True
        unsure = ((answer & MIXED) > 0) & (~repeated | (speaks & ((answer & FIRST) > 0)))
        starts = runs.windows(unsure)
        windows = search.windows(units, starts, longest)
        owner = np.repeat(owner[unsure], runs.length[unsure])
        first, pair, notes = entries(windows, none, owner)
        if level == last:
            return windows[first], none, notes
        hit = (read_answers(judged, last)[pair] & REPEATED) > 0
        if earlier_only:
            hit |= owner > notes[pair]
        return covered(np.concatenate([runs.windows(repeated), starts[hit]]), search.size, len(units))

    def sent(level: int, judged: DataFrame | None) -> DataFrame:
        def block_sends(table: pa.Table, answers: pa.Table | None = None) -> pa.Table:
            # Rows arrive in any order; a block must send the same keys each time it is asked.
            return send(table["block"][0].as_py(), *look(table.sort_by("digest"), answers, level), ranges)

        if judged is None:
            return docs.groupBy("block").applyInArrow(lambda table: block_sends(table), SENT)
        return docs.groupBy("block").cogroup(judged.groupBy("block")).applyInArrow(block_sends, SENT)

    judged = None
    for level in range(last + 1):
        answers = judge(sent(level, judged), level, partial(answers_to, earlier_only=earlier_only and level >= last - 1))
        judged = answers if judged is None else judged.unionByName(answers)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.sort_by("digest")
        return rewrite(table, look(table, answers, last + 1))

    return docs.groupBy("block").cogroup(judged.groupBy("block")).applyInArrow(finish, schema)
