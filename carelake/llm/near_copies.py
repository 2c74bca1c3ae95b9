"""Groups of documents whose word n-gram sets have a high Jaccard similarity, without missing any link."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import components
from carelake.llm.repeats import SENT, blocked, hash_ranges, judge, read_answers, send
from carelake.llm.signature_tree import links_between
from carelake.llm.units import LOWER, byte_units, find_words, gram_hashes, scramble, text_column, word_hashes
from carelake.session import work_dir

SETS = "doc_id long, digest long, n_shingles long, set binary, rarest array<long>, shared binary"
#: Shared shingles that one task compares at once; larger groups are compared part by part.
TASK_SHINGLES = 1_000_000
#: The bits of a shingle's hash by which blocks ask whether it occurs elsewhere. A false alarm only costs room.
ASKED = np.uint64(0xFFFFFFFFFFFF0000)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the hash of each distinct shingle, sorted by both."""
    data, sizes = byte_units(texts)
    data = LOWER[data]
    first, stop, counts = find_words(data, sizes)
    words = word_hashes(data, first, stop)
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    grams = gram_hashes(words, length)
    whole = np.arange(len(grams)) + length <= ends[owner[: len(grams)]]
    owners, shingles = [owner[: len(grams)][whole]], [grams[whole]]
    for k in np.flatnonzero((counts > 0) & (counts < length)):
        owners.append(np.array([k]))
        shingles.append(scramble(gram_hashes(words[ends[k] - counts[k] : ends[k]], counts[k]) + np.uint64(counts[k])))
    owner, shingle = np.concatenate(owners), np.concatenate(shingles)
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
    return owner[fresh], shingle[fresh]


def rarity(keys: np.ndarray, runs: np.ndarray, notes: np.ndarray) -> np.ndarray:
    """How many documents hold each key, on a logarithmic scale with 0 for one; ``notes`` are the blocks' counts."""
    _, where = np.unique(keys, return_inverse=True)
    return np.minimum(np.ceil(8 * np.log2(np.bincount(where, weights=notes))), 255)[where].astype(np.uint8)


def _described(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Each document's set, and for sets that may have a match what it takes to find it.

    A set matches another only if they share ``percent`` of either. So sets with more shingles of their own are
    out. Of the others, two that match share one of their few ``rarest`` shingles: any order common to all sets
    would do, but in this one passages that many documents quote bring few of them together.
    """
    # Nearly every word begins a shingle: half the usual range is enough for a task.
    ranges = 2 * hash_ranges(docs)

    def block_sends(table: pa.Table) -> pa.Table:
        _, shingles = shingle_sets(text_column(table["text"]), length)
        keys, times = np.unique(shingles & ASKED, return_counts=True)
        return send(table["block"][0].as_py(), keys, np.zeros(0, np.uint64), times.astype(np.int64), ranges)

    def describe(table: pa.Table, judged: pa.Table) -> pa.Table:
        owner, shingles = shingle_sets(text_column(table["text"]), length)
        _, where = np.unique(shingles & ASKED, return_inverse=True)
        holders = read_answers(judged, 0)[where]
        cuts = np.searchsorted(owner, np.arange(table.num_rows + 1))
        sums = [np.concatenate([[0], np.cumsum(scramble(shingles + np.uint64(k)), dtype=np.uint64)]) for k in (1, 2)]
        names, starts, shared, seen = [], [], [], set()
        for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            n = end - begin
            name = b"".join((s[end] - s[begin]).tobytes() for s in sums) if n else None
            common = begin + np.flatnonzero(holders[begin:end])
            mine = shingles[common]
            spare = len(mine) - (percent * n + 99) // 100
            found = n > 0 and spare >= 0 and name not in seen
            if found:
                seen.add(name)
            names.append(name)
            rarest = np.argsort(holders[common], kind="stable")[: spare + 1] if found else None
            starts.append(mine[rarest].view(np.int64) if found else None)
            shared.append(mine.tobytes() if found else None)
        return pa.table(
            {
                "doc_id": table["id"],
                "digest": table["digest"],
                "n_shingles": pa.array(np.diff(cuts).astype(np.int64)),
                "set": pa.array(names, pa.binary()),
                "rarest": pa.array(starts, pa.list_(pa.int64())),
                "shared": pa.array(shared, pa.binary()),
            }
        )

    judged = judge(docs.groupBy("block").applyInArrow(block_sends, SENT), 0, rarity)
    return docs.groupBy("block").cogroup(judged.groupBy("block")).applyInArrow(describe, SETS)


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links that connect all similar sets, each set named by its digest."""
    nodes = sets.where("shared is not null").groupBy("set").agg(
        F.first("n_shingles").alias("n"), F.first("rarest").alias("rarest"), F.first("shared").alias("shared"),
        F.max(F.length("shared")).alias("bytes"),
    )
    holders = nodes.select("set", F.explode("rarest").alias("shingle"))
    leaders = holders.groupBy("shingle").agg(F.min("set").alias("leader"), F.max("set").alias("last"))
    leaders = leaders.where("leader != last").drop("last")
    met = holders.join(leaders, "shingle").select(F.col("set").alias("a"), F.col("leader").alias("b"))
    reach = components(met)
    heads = reach.select(F.col("b").alias("a"), "b").distinct().union(reach).withColumnRenamed("a", "set")
    sizes = heads.join(nodes.select("set", "bytes"), "set").groupBy("b").agg(F.sum("bytes").alias("bytes"))
    parts = sizes.select("b", F.ceil(F.col("bytes") / (8 * TASK_SHINGLES)).cast("int").alias("parts"))
    # The shingles join last: they are moved to their set and from there to the tasks that compare them.
    placed = nodes.select("set", "n", "shared").join(heads.join(parts, "b"), "set")
    # Two parts at a time meet in a task, so that every pair of sets does.
    part = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: (k != part) | (F.col("parts") == 1))
    dealt = placed.select("set", "n", "shared", "b", part.alias("part"), F.explode(others).alias("k"))
    dealt = dealt.select("set", "n", "shared", "b", F.least("part", "k").alias("i"), F.greatest("part", "k").alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        names = table["set"].to_pylist()
        elements = [np.frombuffer(x, np.uint64) for x in table["shared"].to_pylist()]
        found = links_between(elements, table["n"].to_numpy(), percent)
        return pa.table({k: pa.array([names[pair[i]] for pair in found], pa.binary()) for i, k in enumerate("ab")})

    return dealt.groupBy("b", "i", "j").applyInArrow(compare, "a binary, b binary")


def group_near_copies(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, digest, n_shingles, component_id, first_digest``: each document's set size and the smallest id it is
    connected with.

    A document's set holds its distinct runs of ``shingle`` words (free of ASCII white space, A-Z in lower case);
    a shorter text is one shingle. Documents are linked if their sets have a Jaccard similarity of ``percent`` %
    or more. No link is missed: candidates come from an exact bound, and a signature tree joins them.

    One row per input row. ``digest`` is the ``xxhash64`` of id and text; ``first_digest`` is that of one document with
    the smallest id, which can stand for its group even if ids repeat. Null, empty and blank texts have no shingles and stay alone. Equal sets count as one
    until the end, so copies are never paired. Rows without an id are grouped too but name no group; a group of
    such rows only has a null ``component_id``. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-copies")
    _described(blocked(docs, id_col, text_col, per_partition=4), shingle, percent).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    reach = components(_links(sets, percent))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("least")
    least = sets.where("set is not null").groupBy("set").agg(first)
    rooted = least.join(reach.withColumnRenamed("a", "set"), "set", "left").withColumn("b", F.coalesce("b", "set"))
    named = rooted.groupBy("b").agg(F.min("least").alias("first"))
    by_set = rooted.join(named, "b").select("set", "first")
    found = sets.select("doc_id", "digest", "n_shingles", "set").join(by_set, "set", "left")
    alone = F.col("set").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id")
    first_digest = F.when(alone, F.col("digest")).otherwise(F.col("first.digest")).alias("first_digest")
    return found.select("doc_id", "digest", "n_shingles", component, first_digest)
