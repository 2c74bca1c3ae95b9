"""Removing lines that many sites share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches of 2^10 registers estimate the number of sites with a standard error of about 3 %.
SKETCH_BITS = 10
DOUBT = 0.15


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line``: hashes of lines on ``min_sites`` sites or more; ``lines`` has ``line, site``.

    Sketches of each line's sites merge before and after the shuffle, so a line on every page costs one row per task.
    Only lines whose estimate is within ``DOUBT`` of the limit have their sites counted exactly.
    """
    sketched = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"))
    guessed = sketched.select("line", F.hll_sketch_estimate("sites").alias("n"))
    sure = guessed.where(F.col("n") > min_sites * (1 + DOUBT)).select("line")
    near = guessed.where(F.col("n").between(min_sites * (1 - DOUBT), min_sites * (1 + DOUBT))).select("line")
    pairs = lines.join(near, "line", "left_semi").distinct()
    return sure.union(pairs.groupBy("line").count().where(F.col("count") >= min_sites).select("line"))


def remove_widespread_lines(
    docs: DataFrame, min_sites: int = 5, id_col: str = "doc_id", site_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_lines, n_removed, kept``: documents without the lines found on ``min_sites`` sites or more.

    Lines end at line feeds and are compared without the white space around them; blank lines always stay. One row
    per input row, repeated rows included. Null texts have no lines and ``kept`` is empty; documents without a site
    lose such lines but don't count as a site. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), F.col(site_col).cast("string").alias("site"), text.alias("text")
    )
    pieces = docs.select("id", "digest", "site", F.posexplode(F.split("text", "\n", -1)).alias("place", "piece"))
    bare = F.regexp_replace("piece", r"^\s+|\s+$", "")
    lines = pieces.select("id", "digest", "site", "place", bare.alias("bare")).where("bare != ''")
    lines = lines.select("id", "digest", "site", "place", F.xxhash64("bare").alias("line"))
    spread = widespread_lines(lines.where("site is not null").select("line", "site"), min_sites)
    hits = lines.join(spread, "line").groupBy("id", "digest").agg(F.collect_set("place").alias("places"))
    hits = hits.withColumnsRenamed({"id": "hit_id", "digest": "hit_digest"})
    found = docs.join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("digest") == F.col("hit_digest")), "left")
    split = F.split("text", "\n", -1)
    none = F.array().cast("array<int>")
    kept = F.filter(split, lambda _, k: ~F.array_contains(F.coalesce("places", none), k))
    return found.select(
        F.col("id").alias("doc_id"),
        F.when(F.col("text") == "", 0).otherwise(F.size(split)).cast("long").alias("n_lines"),
        F.size(F.coalesce("places", none)).cast("long").alias("n_removed"),
        F.array_join(kept, "\n").alias("kept"),
    )
