"""Reports of the training-data operators over the tables of one folder.

Each function reads whole tables under ``root`` (``documents``, ``labels``,
``embeddings``, ``pages``) and returns one row per document, vector, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairtime.llm import packing, pieces, quality, sharding
from chairtime.llm import license_scan as licenses
from chairtime.llm import main_text as extraction
from chairtime.llm import near_duplicates as duplicates
from chairtime.llm import secret_scan as secrets
from chairtime.llm import token_counts as tokens
from chairtime.llm import top_k as search
from chairtime.llm import vector_groups as vectors
from chairtime.session import run_dir

FIT_ROWS = 4096  # labelled documents that the quality model learns from, at most
ACCEPTED = 0.3  # documents with a lower quality score are rejected
SHARDS = 40
MAX_TOKENS = 1024  # longer documents are marked in the token report


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file, read once by the driver and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.license_scan(_table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning: one in five, by its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> quality.QualityModel:
    """A model learnt from ``fit_rows`` labelled documents that are not held out, picked by hash."""
    picked = (labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
              .select(F.col("doc_id").alias("labelled"), "quality", F.xxhash64("doc_id").alias("order"))
              .orderBy("order", "labelled").limit(fit_rows))
    known = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("labelled"))
    return quality.fit(known, label="quality")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from ``labels.quality``."""
    docs = _table(spark, root, "documents")
    model = quality_model(docs, _table(spark, root, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether these decode to its text again
    (all do but those that hold the model's own mark for a space)."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = _table(spark, root, "documents").select("doc_id", pieces.proven_pieces(F.col("text"), model).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_ids"), "coded.ids", "coded.round_trip")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    rows = _table(spark, root, "embeddings")
    return search.top_k(rows, rows.filter(F.col("vec_id") % 50 == 0))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to shards of near equal bytes."""
    docs = _table(spark, root, "documents")
    loads = sharding.slot_loads(docs)
    folder = f"{run_dir(spark, 'shards')}/map"
    sharding.save_map(spark, sharding.balance(loads, SHARDS), folder, version=1)
    rows = docs.select("doc_id", sharding.record_bytes(F.col("text")).alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.assign(rows, sharding.load_map(spark, folder, version=1), loads)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def pack(docs: DataFrame) -> DataFrame:
    """Documents as tokens of the byte-level vocabulary, packed into sequences of 2048."""
    definition = tokenizer_file("byte_bpe_50k.json")
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"), added=packing.added_tokens(definition), definition=definition)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 2048."""
    return pack(_table(spark, root, "documents")).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, from a new ledger."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = secrets.scan_secrets(docs, run_dir(spark, "secrets")).drop("text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("secrets", lambda s: s.kind.isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *map(count, secrets.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors whose cosine is 0.9 or more."""
    return vectors.vector_groups(_table(spark, root, "embeddings"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return duplicates.near_duplicates(_table(spark, root, "documents"), size=2)


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extraction.main_text(_table(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "template_chars", "named_chars")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``MAX_TOKENS``."""
    count = tokens.count_tokens(F.col("text"), tokenizer_file("byte_bpe_50k.json"))
    counted = _table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
