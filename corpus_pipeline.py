"""From raw documents to token files: toxic texts, near copies and benchmark passages go, sources are mixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.decontamination import find_contamination
from carelake.llm.mixing import mix_sources
from carelake.llm.near_copies import group_near_copies
from carelake.llm.queries import encode_documents
from carelake.llm.toxicity import predict_toxicity
from carelake.session import work_dir


def _of_rows(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join results to their documents by id and text digest, so that equal or missing ids don't mix rows up."""
    found = found.withColumnsRenamed({"doc_id": "_id", "digest": "_digest"})
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_digest"])
    return docs.join(found, same, how)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't find toxic."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return predict_toxicity(docs, labels).where(~F.col("toxic")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies, one with the smallest id there; repeated rows count once."""
    groups = group_near_copies(docs)
    kept = groups.where("digest = first_digest").select(F.col("digest").alias("_digest")).distinct()
    digest = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.join(kept, digest == F.col("_digest"), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    hit = find_contamination(docs, benchmark).where("n_hit > 0").select("doc_id", "digest")
    return _of_rows(docs, hit, "left_anti")


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document as often as the weighted mix takes it; repeated rows are taken equally often."""
    copies = mix_sources(docs).groupBy("doc_id", "digest").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    repeated = _of_rows(docs, copies, "inner")
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token files of the mix, described document by document."""
    return encode_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
