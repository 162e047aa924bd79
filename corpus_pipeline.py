"""From raw documents to packed training sequences.

Each stage takes what the one before kept: documents of poor quality go, one document
of each group of near duplicates stays, secrets are masked, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairtime.llm import near_duplicates, quality, queries, secret_scan
from chairtime.session import run_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = queries.quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(quality.score(model, F.col("text")) >= queries.ACCEPTED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its
    five-word shingles. Different texts under one id are documents of their own. Rows
    without an id stay."""
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("print")))
    keyed = docs.withColumn("key", key)
    kept = near_duplicates.near_duplicates(keyed, id_col="key").filter("kept").select("key")
    known = keyed.join(kept, "key", "left_semi").dropDuplicates(["key"])
    return known.unionByName(keyed.filter(F.col("key").isNull())).drop("key")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of each secret."""
    found = secret_scan.scan_secrets(docs, run_dir(spark, "secrets"))
    masked = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets")))
    return masked.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")) \
        .select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens."""
    return queries.pack(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again."""
    folder = run_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
