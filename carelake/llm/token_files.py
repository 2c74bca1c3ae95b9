"""Encoding texts into flat files of token ids with an index, and reading them back."""

from __future__ import annotations

import os
import string
import uuid
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.units import LOWER, byte_units, find_words, text_column, word_hashes
from carelake.session import shuffle_partitions

MANIFEST = "part int, name string, id_bytes int, n_docs long, n_tokens long"
TOKENS = "doc_id long, start long, tokens binary"
#: Encoded words that a Python worker remembers, at most.
REMEMBERED = 4_000_000
#: Documents read together.
TOGETHER = 1000
#: Bytes of text encoded together, except that a longer text is encoded whole.
TOGETHER_BYTES = 1 << 21
#: Stands between words that are encoded together.
SEPARATOR = "|"
_encoders: dict[tuple[str, int], WordEncoder] = {}


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """The rows of a batch in order, cut by the bytes of their texts."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TOGETHER_BYTES)) + 1
    for begin, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
        yield pa.Table.from_batches([batch.slice(begin, end - begin)])


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def _same_case(data: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Texts in lower case, except for words that hold the separator: ``<|END|>`` must not become a marker."""
    lower = LOWER[data]
    marks = np.flatnonzero(data == ord(SEPARATOR))
    if len(marks):
        odd = np.unique(np.searchsorted(first, marks, side="right") - 1)
        change = np.zeros(len(data) + 1, np.int8)
        change[first[odd]] += 1
        change[stop[odd]] -= 1
        kept = np.cumsum(change[:-1], dtype=np.int8) > 0
        lower[kept] = data[kept]
    return lower


class WordEncoder:
    """Encodes texts word by word, each different word once.

    For tokenizers that drop white space and never join what it separates: a text's tokens are then those of its
    words in a row. Known words are kept as sorted hashes with their places in one array of ids.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        # A task has one core; more threads would only hold more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = id_kind(self.tokenizer.get_vocab_size())
        self.separator = self._ids(SEPARATOR)
        if len(self.separator) != 1 or self._ids(" a \n b") != self._ids("a") + self._ids("b"):
            raise ValueError("the tokenizer keeps white space")
        # Markers are matched before case is dropped; words that can hold one keep theirs, see _same_case.
        markers = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.any_case = all(SEPARATOR in marker for marker in markers) and (
            self._ids(string.ascii_uppercase) == self._ids(string.ascii_lowercase)
        )
        self.end_id = end_id
        self.forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def forget(self) -> None:
        self.hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self.begins, self.lengths = np.zeros(1, np.int64), np.ones(1, np.int64)
        self.ids = np.array([self.end_id], self.kind)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids that hold those of every word, where each word's begin, and how many it has.

        Many words are encoded at a time, a separator after each; those that hold the separator by themselves.
        """
        odd = np.array([SEPARATOR in w for w in words])
        plain = [w for w in words if SEPARATOR not in w]
        mark = f" {SEPARATOR} "
        texts = [mark.join(plain[k : k + 1000]) + mark for k in range(0, len(plain), 1000)]
        alone = [w for w in words if SEPARATOR in w]
        encoded = self.tokenizer.encode_batch_fast(texts + alone, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, self.kind) for e in encoded])
        own = np.array([len(e.ids) for e in encoded[len(texts) :]], np.int64)
        ends = np.flatnonzero(ids[: len(ids) - own.sum()] == self.separator[0])
        begins, lengths = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        begins[~odd] = np.append(0, ends + 1)[:-1]
        lengths[~odd] = ends - begins[~odd]
        begins[odd], lengths[odd] = len(ids) - own.sum() + np.cumsum(own) - own, own
        return ids, begins, lengths

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, begins, lengths = self._encode_words(words)
        places = np.searchsorted(self.hashes, hashes) + np.arange(len(hashes))
        known = np.ones(len(self.hashes) + len(hashes), bool)
        known[places] = False

        def merge(old: np.ndarray, new: np.ndarray) -> np.ndarray:
            merged = np.empty(len(known), old.dtype)
            merged[known], merged[places] = old, new
            return merged

        self.begins = merge(self.begins, begins + len(self.ids))
        self.lengths = merge(self.lengths, lengths)
        self.hashes = merge(self.hashes, hashes)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, the end id after each, and the number of ids of each text."""
        data, sizes = byte_units(texts)
        first, stop, counts = find_words(data, sizes)
        data = _same_case(data, first, stop) if self.any_case else data
        hashes, at, word = np.unique(word_hashes(data, first, stop), return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > REMEMBERED:
            self.forget()
        new = np.flatnonzero(self.hashes[np.searchsorted(self.hashes, hashes)] != hashes)
        spans = zip(first[at[new]].tolist(), stop[at[new]].tolist(), strict=True)
        if len(new):
            self._learn(hashes[new], [data[a:b].tobytes().decode() for a, b in spans])
        known = np.searchsorted(self.hashes, hashes)
        # The end id stands at place 0.
        begins, lengths = np.append(self.begins[known], 0), np.append(self.lengths[known], 1)
        ends = np.cumsum(counts)
        order = np.insert(word, ends, len(hashes))
        taken = lengths[order]
        after = np.cumsum(taken)
        total = int(after[-1]) if len(after) else 0
        places = np.repeat(begins[order] - after + taken, taken) + np.arange(total)
        return self.ids[places], np.diff(after[ends + np.arange(len(ends))], prepend=0)


def id_kind(vocabulary: int) -> type:
    """The smallest of two unsigned kinds that holds all ids."""
    return np.uint16 if vocabulary <= 1 << 16 else np.uint32


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text and write the ids in ascending document order; returns the manifest (``part, name, ...``).

    A part is two files: ``<name>.ids``, unsigned ids in a row (16 bits each if the
    vocabulary allows, else 32), and ``<name>.index``, 64-bit numbers: the
    document ids, then one more than as many offsets into the ids. A null id is stored as the smallest 64-bit number,
    so such rows come first. Null texts are empty and have the end id only; equal ids keep all their rows, ordered by
    a hash of the text. Task attempts write files of their own, and the manifest, written last, names those that
    count; so lost executors and repeated tasks do no harm. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = tokenizer_file, end_id
        encoder = _encoders.get(key) or _encoders.setdefault(key, WordEncoder(definition.value, end_id))
        system, base = _file_system(folder)
        system.create_dir(base, recursive=True)
        name = uuid.uuid4().hex
        ids, lengths = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        with system.open_output_stream(f"{base}/{name}.ids") as out:
            for batch in batches:
                for table in _pieces(batch):
                    tokens, counts = encoder.encode(text_column(table["text"]))
                    out.write(tokens.tobytes())
                    ids.append(table["id"].combine_chunks().to_numpy())
                    lengths.append(counts)
        ids, offsets = np.concatenate(ids), np.cumsum(np.concatenate(lengths), dtype=np.int64)
        with system.open_output_stream(f"{base}/{name}.index") as out:
            out.write(ids.tobytes() + offsets.tobytes())
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict(
            {
                "part": pa.array([part], pa.int32()),
                "name": [name],
                "id_bytes": pa.array([np.dtype(encoder.kind).itemsize], pa.int32()),
                "n_docs": pa.array([len(ids)], pa.int64()),
                "n_tokens": pa.array([int(offsets[-1])], pa.int64()),
            }
        )

    id_ = F.coalesce(F.col(id_col).cast("long"), F.lit(np.iinfo(np.int64).min))
    ordered = docs.select(id_.alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = ordered.repartitionByRange(shuffle_partitions(spark), "id").sortWithinPartitions("id", F.xxhash64("text"))
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, tokens``: each document's ids (unsigned 32-bit) and the number of ids before them in all files.

    The parts' bases are prefix sums over the manifest, which has one row per part. Local files are memory-mapped.
    """
    parts = spark.read.parquet(f"{folder}/manifest").where("n_docs > 0").orderBy("part").collect()
    bases = np.cumsum([0] + [p.n_tokens for p in parts]).tolist()
    rows = [(p.name, p.id_bytes, p.n_docs, base) for p, base in zip(parts, bases[:-1], strict=True)]
    table = spark.createDataFrame(rows, "name string, id_bytes int, n_docs long, base long").repartition(max(len(rows), 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _file_system(folder)
        local = isinstance(system, fs.LocalFileSystem)
        for part in (row for batch in batches for row in batch.to_pylist()):
            with system.open_input_file(f"{base}/{part['name']}.index") as file:
                index = np.frombuffer(file.read(), np.int64)
            ids, offsets = index[: part["n_docs"]], index[part["n_docs"] :]
            path = f"{base}/{part['name']}.ids"
            with pa.memory_map(path) if local else system.open_input_file(path) as file:
                for k in range(0, len(ids), TOGETHER):
                    cuts = offsets[k : k + TOGETHER + 1]
                    width = part["id_bytes"]
                    file.seek(int(width * cuts[0]))
                    data = np.frombuffer(file.read_buffer(int(width * (cuts[-1] - cuts[0]))), f"<u{width}").astype("<u4")
                    places = pa.py_buffer((4 * (cuts - cuts[0])).astype(np.int32).tobytes())
                    own = ids[k : k + TOGETHER]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": pa.array(own, mask=own == np.iinfo(np.int64).min),
                            "start": pa.array(cuts[:-1] + part["base"]),
                            "tokens": pa.Array.from_buffers(pa.binary(), len(own), [None, places, pa.py_buffer(data)]),
                        }
                    )

    return table.mapInArrow(read, TOKENS)
