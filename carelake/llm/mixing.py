"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import work_dir

#: Sources are named data sets, one target each; their totals and factors fit in the driver.
MAX_SOURCES = 100_000
#: Documents whose copies are rounded together.
ROUNDED_TOGETHER = 2_000


def capped_targets(sizes: list[int], weights: list[float], share: float, cap: float) -> list[float]:
    """Share ``share`` of all sizes out by weight; what a source gets beyond ``cap`` times its size is reshared."""
    targets = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), [k for k, size in enumerate(sizes) if size]
    while open_ and left > 0:
        unit = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if unit * weights[k] >= cap * sizes[k]]
        for k in full or open_:
            targets[k] = float(cap * sizes[k] if full else unit * weights[k])
        if not full:
            break
        left -= sum(targets[k] for k in full)
        open_ = [k for k in open_ if k not in set(full)]
    return targets


def balance_factors(docs: DataFrame, targets: dict, sizes: dict, cap: float, turns: int = 60) -> dict:
    """The factor of each source that makes its documents' words meet the target.

    ``docs`` has ``source, size, prior``: how often a document would be taken without targets. Of all rates that meet
    the targets, those closest to the priors in relative entropy are ``prior * exp(factor of the source)``, at most
    ``cap``. The factors minimise a convex function; each Newton turn sums its slope and curvature over all documents.
    """
    spark = docs.sparkSession
    factors = {source: math.log(target / sizes[source]) for source, target in targets.items() if target > 0}
    low, high = dict.fromkeys(factors, -700.0), dict.fromkeys(factors, 700.0)
    open_ = set(factors)
    for _ in range(turns):
        if not open_:
            break
        table = spark.createDataFrame([(s, factors[s]) for s in open_], "name string, factor double")
        rate = F.col("prior") * F.exp("factor")
        sums = (
            docs.join(F.broadcast(table), docs["source"].eqNullSafe(table["name"]))
            .groupBy("name")
            .agg(
                F.sum(F.col("size") * F.least(rate, F.lit(float(cap)))),
                F.sum(F.when(rate < cap, F.col("size") * rate).otherwise(0.0)),
                F.sum(F.when(F.col("prior") > 0, F.col("size") * float(cap)).otherwise(0.0)),
            )
            .collect()
        )
        for source, words, slope, most in sums:
            gap = min(targets[source], most) - words
            if abs(gap) <= 1e-6 * targets[source]:
                open_.discard(source)
                continue
            (low if gap > 0 else high)[source] = factors[source]
            step = factors[source] + gap / slope if slope else math.inf
            inside = low[source] < step < high[source]
            factors[source] = step if inside else (low[source] + high[source]) / 2
    return factors


def _round_copies(docs: pd.DataFrame) -> pd.DataFrame:
    """Whole copies whose words stay next to the sum of the rates: large documents first, small ones even it out.

    ``toss``, a number from 0 to 1 for each document, keeps equal rates from always falling to the same neighbour.
    """
    docs = docs.sort_values(["size", "digest", "doc_id"], ascending=[False, True, True])
    owed, copies = 0.0, []
    for size, rate, toss in docs[["size", "rate", "toss"]].itertuples(index=False):
        owed += size * rate
        low = math.floor(rate + 1e-9)
        more = rate - low > 1e-9 and owed - low * size > size * toss
        copies.append(low + more)
        owed -= copies[-1] * size
    return docs.assign(copies=np.array(copies, np.int32))[["doc_id", "digest", "source", "size", "copies"]]


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    cap: int = 2,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    prior_col: str | None = None,
) -> DataFrame:
    """``doc_id, digest, source, size, source_size, target, copies``: how often a weighted mix takes each document.

    Sources in code point order, null last, have the ``weights`` in turn and share ``share`` of all words (runs free
    of ASCII white space); none gets more than ``cap`` times its own. Rates come from entropy balancing, with
    ``prior_col`` as the rates to stay close to (1 without it; null is 0), and are rounded to whole copies, at most
    ``cap``.

    One row per input row; ``digest`` is the text's ``xxhash64``, which tells rows with equal ids apart. Results depend
    on the rows alone, so reruns agree. Null and empty texts have size 0 and no copies. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.col(text_col).cast("string")
    size = F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")
    prior = F.lit(1.0) if prior_col is None else F.coalesce(F.col(prior_col).cast("double"), F.lit(0.0))
    folder = work_dir(spark, "mix")
    docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(text).alias("digest"),
        F.col(source_col).cast("string").alias("source"),
        size.alias("size"),
        prior.alias("prior"),
    ).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    totals = totals.limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = {r.source: r["size"] for r in totals}
    shares = capped_targets(list(sizes.values()), [weights[k % len(weights)] for k in range(len(sizes))], share, cap)
    targets = dict(zip(sizes, shares, strict=True))
    factors = balance_factors(sized, targets, sizes, cap)
    per_source = spark.createDataFrame(
        [
            (r.source, r["size"], targets[r.source], factors.get(r.source), -(-r.n // ROUNDED_TOGETHER))
            for r in totals
        ],
        "name string, source_size long, target double, factor double, parts long",
    )
    met = sized.join(F.broadcast(per_source), sized["source"].eqNullSafe(per_source["name"]))
    rate = F.when(F.col("size") > 0, F.least(F.col("prior") * F.exp("factor"), F.lit(float(cap))))
    part = F.pmod(F.xxhash64("doc_id", "digest"), F.col("parts"))
    toss = (F.pmod(F.xxhash64(F.lit("toss"), "doc_id", "digest"), F.lit(1 << 20)) / (1 << 20)).alias("toss")
    copied = (
        met.select(
            "doc_id", "digest", "source", "size", F.coalesce(rate, F.lit(0.0)).alias("rate"), part.alias("part"), toss
        )
        .groupBy("source", "part")
        .applyInPandas(_round_copies, "doc_id long, digest long, source string, size long, copies int")
    )
    return copied.join(F.broadcast(per_source), copied["source"].eqNullSafe(per_source["name"])).select(
        "doc_id", "digest", "source", "size", "source_size", "target", "copies"
    )
