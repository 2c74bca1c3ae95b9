"""Telling languages apart by the n-grams that texts share with known ones (string kernels)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.whitening import sum_numbers
from carelake.session import work_dir

#: Lengths of n-grams, in bytes of lower-case text. The kernel counts n-grams of all lengths alike.
LENGTHS = (2, 3, 4)
#: N-grams of a length are told apart by this many bits of a hash.
BITS = 17
SIZE = len(LENGTHS) << BITS
#: Bytes of a text that are looked at together.
PIECE = 1 << 20
UNKNOWN = "und"


def _mark(text: str, seen: np.ndarray) -> np.ndarray:
    """The numbers of a text's different n-grams. ``seen`` is all false before and after."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    for start in range(0, len(data), PIECE):
        piece = data[start : start + PIECE + max(LENGTHS) - 1]
        code = piece
        for length in range(2, max(LENGTHS) + 1):
            code = (code[:-1] << np.uint32(8)) | piece[length - 1 :]
            if length in LENGTHS:
                place = (code * np.uint32(2654435761)) >> np.uint32(32 - BITS)
                seen[place + np.uint32(LENGTHS.index(length) << BITS)] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


def presence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of all texts, one text after the other, and where each text's begin.

    That is a sparse matrix of zeros and ones with a row for each text.
    """
    seen = np.zeros(SIZE, bool)
    rows = [_mark(text, seen) for text in texts.to_pylist()]
    return np.concatenate(rows), np.cumsum([0] + [len(r) for r in rows[:-1]])


def times(matrix: tuple[np.ndarray, np.ndarray], dense: np.ndarray) -> np.ndarray:
    """The matrix product of texts' n-grams with a dense matrix that has a row for each n-gram."""
    grams, starts = matrix
    return np.add.reduceat(dense[grams], starts, axis=0)


def _lengths(matrix: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    grams, starts = matrix
    return np.sqrt(np.diff(np.append(starts, len(grams))))


@dataclass
class LanguageModel:
    """``weights`` has a row for each n-gram and a column for each language."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        found = presence(texts)
        return times(found, self.weights) / _lengths(found)[:, None]


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 1_000,
    landmarks: int = 160,
    ridge: float = 1e-3,
) -> LanguageModel | None:
    """Fit one-versus-rest kernel ridge regressions on about ``per_language`` different texts of each language.

    Two texts are as alike as the n-grams they share, over the geometric mean of what each has. The kernel is
    approximated by its values with about ``landmarks`` texts, equally many of each language (Nyström); all others of
    the sample are compared with these only. The regressions' sums are made by the tasks that hold the texts. Texts
    without a letter or a language are left out; None if no others are there.
    """
    spark = docs.sparkSession
    text, lang = F.col(text_col).cast("string"), F.col(lang_col).cast("string")
    known = docs.where(lang.isNotNull()).select(lang.alias("lang"), text.alias("text"))
    counts = known.groupBy("lang").count().withColumnRenamed("lang", "name")
    # A text's draw is its place among those of its language if they were shuffled. Copies have the same.
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / F.lit(float(1 << 40)) * F.col("count")
    # One row for each language, as many as the model has columns. Texts stay where they are.
    drawn = known.join(F.broadcast(counts), F.col("lang") == F.col("name"))
    drawn = drawn.where((draw < per_language) & has_letter(F.col("text")))
    path = f"{work_dir(spark, 'languages')}/sample"
    drawn.groupBy("lang", draw.alias("draw")).agg(F.min("text").alias("text")).write.parquet(path)
    sample = spark.read.parquet(path)
    languages = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    if not languages:
        return None

    def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                grams, starts = presence(batch["text"])
                rows = [r.tolist() for r in np.split(grams, starts[1:])]
                yield pa.RecordBatch.from_pydict({"grams": pa.array(rows, pa.list_(pa.int32()))})

    few = F.lit(max(2.0, landmarks / len(languages)))
    chosen = sample.where(F.col("draw") < few).select("text").mapInArrow(grams_of, "grams array<int>").collect()
    if not chosen:
        chosen = sample.orderBy("draw").limit(1).select("text").mapInArrow(grams_of, "grams array<int>").collect()
    rows = [np.array(r["grams"]) for r in chosen]
    marks = np.concatenate(rows), np.cumsum([0] + [len(r) for r in rows[:-1]])
    m = len(rows)

    def kernel(found: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        grams, starts = found
        seen, values = np.zeros(SIZE, np.float32), []
        for own in np.split(grams, starts[1:]):
            seen[own] = 1
            values.append(np.add.reduceat(seen[marks[0]], marks[1]))
            seen[own] = 0
        return np.array(values, float) / _lengths(found)[:, None] / _lengths(marks)

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        alike = kernel(presence(batch["text"]))
        truth = np.array([[1.0 if x == lang else -1.0 for lang in languages] for x in batch["lang"].to_pylist()])
        return np.hstack([alike.T @ alike, alike.T @ truth])

    total = sum_numbers(sample.select("text", "lang"), sums).reshape(m, m + len(languages))
    penalty = ridge * sample.count() * kernel(marks)
    shares = np.linalg.lstsq(total[:, :m] + penalty, total[:, m:], rcond=1e-10)[0]
    # Landmarks' n-grams times shares: a text's kernel values needn't be made to know their weighted sum.
    weights = np.zeros((SIZE, len(languages)), np.float32)
    owner = np.repeat(np.arange(m), [len(r) for r in rows])
    for k in range(len(languages)):
        weights[:, k] = np.bincount(marks[0], (shares[:, k] / _lengths(marks))[owner], SIZE)
    return LanguageModel(languages, weights)


def predict_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, from 0 to 1, in place of columns that have these names.

    Whole texts are looked at. A text that is null or has no letter is ``und`` with score 0; so is every text if no
    language is known. Equal scores go to the language that comes first by name. Other columns stay; none may be
    named ``_text`` or ``_known``.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                known = np.array(part["_known"].to_pylist(), bool)
                lang, score = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
                if known.any():
                    found = model.scores(part["_text"].filter(pa.array(known)))
                    best = found.argmax(1)
                    lang[known] = np.array(model.languages, object)[best]
                    score[known] = np.clip((1 + found.max(1)) / 2, 0, 1)
                columns = {name: part[name] for name in names}
                yield pa.RecordBatch.from_pydict(columns | {"lang_pred": pa.array(lang, pa.string()), "score": score})

    text = F.col(text_col).cast("string")
    ready = docs.select("*", F.when(has_letter(text), text).alias("_text"), has_letter(text).alias("_known"))
    return ready.mapInArrow(predict, f"{kinds}, lang_pred string, score double")
