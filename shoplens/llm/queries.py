"""Corpus jobs over the tables of one folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.embedding_dedup import near_duplicate_vectors
from shoplens.llm.hamming_search import nearest_codes, sign_code
from shoplens.llm.packing import pack_documents
from shoplens.llm.quality import QualityModel, quality_score, train_quality
from shoplens.llm.secret_scan import find_secrets
from shoplens.llm.sentencepiece_fst import encode_pieces
from shoplens.llm.sharding import hilbert_shards
from shoplens.llm.simhash import near_duplicates
from shoplens.llm.substring_dedup import remove_repeated_passages
from shoplens.llm.suffix_dedup import remove_repeated_bytes
from shoplens.llm.toxicity import toxicity_score, train_toxicity

#: Score from which a document counts as good text.
MIN_QUALITY = 0.7


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def passage_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the 50-word passages an earlier document holds."""
    return remove_repeated_passages(read(spark, base_dir, "documents"), min_words=50).drop("kept_text")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicates(read(spark, base_dir, "documents"), shingle_words=4, max_bits=4)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens laid into sequences of 2,048; id 1 ends a document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read(spark, base_dir, "documents"), ranks, end_id=1, size=2048, with_ids=False)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's secrets: counts of the known forms, their digest, and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda x: x["kind"] != "random")
    return find_secrets(read(spark, base_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def held_out() -> Column:
    """Documents whose labels are never used for training: a quarter of all, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_model(spark: SparkSession, base_dir: str) -> QualityModel:
    """The classifier, fitted on labelled documents that are not held out."""
    return train_quality(read(spark, base_dir, "documents"), read(spark, base_dir, "labels").where(~held_out()))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being good text; 0.7 is needed to be kept."""
    scored = read(spark, base_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), quality_score(quality_model(spark, base_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and the group it belongs to."""
    return near_duplicate_vectors(read(spark, base_dir, "embeddings"), least=0.93)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 16 shards of equal row count, along a curve through language, source and size."""
    docs = read(spark, base_dir, "documents").select(
        "doc_id", "lang", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return hilbert_shards(docs, "doc_id", ["lang", "source", "size"], shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest rows, by sign code, of every embedding whose id is a multiple of 50."""
    codes = read(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), sign_code().alias("code"))
    return nearest_codes(codes, codes.where("id % 50 = 0"), k=10)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to its text."""
    return encode_pieces(read(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def byte_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the 50-byte strings an earlier document holds."""
    return remove_repeated_bytes(read(spark, base_dir, "documents"), length=50).drop("kept")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being toxic; a fifth of all labels, by a checksum of the id, is never learned from."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    kept_back = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(docs, labels.where(~kept_back))
    scored = docs.select("doc_id", kept_back.alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
