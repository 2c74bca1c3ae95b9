"""The corpus operators applied to whole tables of a folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.boilerplate import remove_widespread_lines
from carelake.llm.decontamination import find_contamination, lower_ascii
from carelake.llm.language import fit_languages, predict_languages
from carelake.llm.manifest import fold, leaf_digest, prove_rows
from carelake.llm.mixing import mix_sources
from carelake.llm.near_copies import group_near_copies
from carelake.llm.nearest import nearest_neighbours
from carelake.llm.substrings import remove_earlier_sequences
from carelake.llm.suffixes import remove_repeated_bytes
from carelake.llm.token_counts import count_section_tokens
from carelake.llm.token_files import read_token_files, write_token_files
from carelake.llm.toxicity import predict_toxicity
from carelake.llm.whitening import whiten
from carelake.session import work_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def earlier_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the 13-word sequences that an earlier document holds; the words left as a digest."""
    found = remove_earlier_sequences(_table(spark, source_dir, "documents"), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the 200-byte strings that occur again anywhere; the bytes left as a digest."""
    found = remove_repeated_bytes(_table(spark, source_dir, "documents"), threshold=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with the smallest id among their near copies: 80% of five-word shingles in common, link by link."""
    found = group_near_copies(_table(spark, source_dir, "documents"), shingle=5, percent=80)
    return found.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document inside ten-word passages of benchmark items, and the items as a digest."""
    found = find_contamination(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), window=10
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2, 1 in turn and fill 150% of all words."""
    mixed = mix_sources(_table(spark, source_dir, "documents"), weights=(5, 2, 1), share=1.5, cap=2)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's probability of being toxic, learned from the labelled ones, and the verdict."""
    found = predict_toxicity(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
    return found.select("doc_id", "p_quality", "p_toxic", "toxic")


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids to flat files, read them back and describe each document's ids."""
    folder = work_dir(spark, "tokens")
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_files(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json"), folder, end_id=1)
    n_tokens = (F.octet_length("tokens") / 4).cast("long").alias("n_tokens")
    return read_token_files(spark, folder).select("doc_id", "start", n_tokens, F.crc32("tokens").alias("ids_crc32"))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in the token files, its number of ids and their checksum."""
    return encode_documents(spark, _table(spark, source_dir, "documents"))


def section_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document, each document encoded as a whole."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_section_tokens(_table(spark, source_dir, "documents"), ranks, rule="first")


def boilerplate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that five or more sources share; the rest as a digest."""
    found = remove_widespread_lines(_table(spark, source_dir, "documents"), min_sites=5)
    return found.select("doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other embeddings of each one whose id is divisible by 50."""
    return nearest_neighbours(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def manifest_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Merkle manifest of the documents, and whether each one's proof still holds for what is claimed to be its text.

    To show that changes are found, every fifth document (by its id's checksum) claims to have no capital letters.
    """
    docs = _table(spark, source_dir, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    claimed = F.when(changed, leaf_digest(*values, lower_ascii(F.col("text"))))
    rows = docs.select("doc_id", "source", leaf_digest(*values, F.col("text")).alias("leaf"), claimed.alias("claimed"))
    proven = prove_rows(rows, "source", "doc_id", "leaf")
    siblings = F.array_join(F.zip_with("before", "after", lambda b, a: F.concat(b, a)), "")
    folded = fold(F.coalesce("claimed", "leaf"), F.col("before"), F.col("after"))
    found = proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding in its four main components, one row each."""
    found = whiten(_table(spark, source_dir, "embeddings"), components=4)
    both = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c")
    rows = found.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", both)
    component = (F.col("place") + 1).alias("component")
    return rows.select("vec_id", component, "n", "deviation", "c.whitened", "c.explained", "identity_error")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents; the others (``held_out``) test it."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    found = predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
