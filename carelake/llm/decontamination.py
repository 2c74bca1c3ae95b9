"""Finding benchmark passages in training documents by winnowed fingerprints, in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What separates words: ASCII characters other than digits and letters.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM = 7
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def split_words(text: Column) -> Column:
    """The words of a text; null for a null text."""
    return F.array_remove(F.split(text, BREAKS), "")


def _pairs(values: Column, step: int, join) -> Column:
    """``join(values[i], values[i + step])`` for every i that has both."""
    longer = F.size(values) > step
    places = F.sequence(F.lit(0), F.size(values) - step - 1)
    joined = F.transform(places, lambda i: join(F.get(values, i), F.get(values, i + step)))
    return F.when(longer, joined).otherwise(F.array().cast("array<bigint>"))


def _grow(df: DataFrame, column: str, reached: int, length: int, join) -> DataFrame:
    """Widen what each element of ``column`` stands for from ``reached`` to ``length`` places, doubling it."""
    while reached < length:
        step = min(reached, length - reached)
        df = df.withColumn(column, _pairs(F.col(column), step, join))
        reached += step
    return df


def fingerprints(df: DataFrame, window: int, whole: bool) -> DataFrame:
    """Add ``least``: for each window of words the smallest hash of a gram in it; ``whole``: the window's own hash.

    ``df`` has a column ``words``, which goes.
    """
    gram = min(GRAM, window)
    df = df.withColumn("gram", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    df = _grow(df, "gram", 1, gram, F.xxhash64)
    if whole:
        df = _grow(df.withColumn("whole", F.col("gram")), "whole", gram, window, F.xxhash64)
    return _grow(df.withColumnRenamed("gram", "least"), "least", 1, window - gram + 1, F.least)


def _words(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*keys, split_words(lower_ascii(F.col("text"))).alias("words"))


def _windows(df: DataFrame, window: int, *keys: str) -> DataFrame:
    """One row per window: its place, its fingerprint and its hash."""
    prints = fingerprints(_words(df, *keys), window, whole=True)
    zipped = prints.select(*keys, F.posexplode(F.arrays_zip("least", "whole")).alias("place", "w"))
    return zipped.select(*keys, "place", "w.least", "w.whole")


def _hits(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``id, digest, place, size, item_ids``: windows of documents that occur in items."""
    known = _windows(items, window, "item_id")
    known = known.groupBy("least", "whole").agg(F.collect_set("item_id").alias("item_ids"))
    prints = fingerprints(_words(docs, "id", "digest"), window, whole=False)
    # Neighbouring windows mostly have the same fingerprint: keep the first of each run.
    fresh = F.filter("least", lambda x, i: (i == 0) | (x != F.get("least", i - 1)))
    kept = prints.select("id", "digest", F.explode(fresh).alias("least"))
    met = kept.join(known.select("least").distinct(), "least", "left_semi").select("id", "digest").distinct()
    same = docs["id"].eqNullSafe(met["id"]) & (docs["digest"] == met["digest"])
    again = _windows(docs.join(met, same, "left_semi").distinct(), window, "id", "digest")
    found = again.join(known, ["least", "whole"])
    return found.select("id", "digest", "place", F.lit(window).alias("size"), "item_ids")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``doc_id, digest, n_words, n_hit, item_ids``: words of each document inside a window that a benchmark item has too.

    A window is ``window`` consecutive words of an item; a shorter item is one window. Of every window only the
    smallest hash of its seven-word grams is looked up among the items' (winnowing), so any shared span of
    ``window`` words is found. Documents with a match are then compared window by window, which extends each match
    to its whole length.

    One row per input row, repeated rows included; ``digest`` is the text's ``xxhash64``. Null texts have no words. ``item_ids`` lists the items with
    windows in the document, as strings in order; items without id are counted in ``n_hit`` only. Other columns
    are ignored. Short items need one more pass over the documents for each of their at most ``window - 1``
    lengths.
    """
    text = F.col(text_col).cast("string")
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"))
    items = items.select(F.col(item_id_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
    n_words = F.coalesce(F.size(split_words(F.col("text"))), F.lit(0))
    items = items.withColumn("size", F.least(n_words, F.lit(window))).where("size > 0")
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())
    counted = docs.select("id", "digest", n_words.cast("long").alias("n_words"))
    if not sizes:
        none = F.array().cast("array<string>")
        return counted.select(
            F.col("id").alias("doc_id"), "digest", "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("item_ids")
        )
    hits = None
    for size in sizes:
        found = _hits(docs, items.where(F.col("size") == size), size)
        hits = found if hits is None else hits.union(found)
    end = F.col("place") + F.col("size")
    before = Window.partitionBy("id", "digest").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("place", F.coalesce(F.max(end).over(before), F.lit(0)))
    per_doc = (
        hits.withColumn("new", F.greatest(end - begin, F.lit(0)))
        .groupBy("id", "digest")
        .agg(F.sum("new").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
    )
    same = counted["id"].eqNullSafe(per_doc["id"]) & (counted["digest"] == per_doc["digest"])
    return counted.join(per_doc, same, "left").select(
        counted["id"].alias("doc_id"),
        counted["digest"],
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
