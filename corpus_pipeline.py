"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before has kept.  ``run`` writes every stage's
result as Parquet in the shared checkpoint folder and reads it back, so a lost
executor costs no more than the stage in hand.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.packing import pack_documents
from shoplens.llm.quality import quality_score
from shoplens.llm.queries import MIN_QUALITY, quality_model
from shoplens.llm.secret_scan import mask_secrets
from shoplens.llm.simhash import near_duplicates
from shoplens.llm.substring_dedup import remove_repeated_passages
from shoplens.session import stored


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as its texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the folder's labels, accepts."""
    return docs.where(quality_score(quality_model(spark, base_dir)) >= MIN_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id, once even if its row is repeated."""
    groups = near_duplicates(docs, shingle_words=4, max_bits=4)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier one holds; none is dropped."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = remove_repeated_passages(docs, min_words=50, carry=others)
    rest = [F.col("carried")[c].alias(c) for c in others]
    return _measured(cut.select("doc_id", F.col("kept_text").alias("text"), *rest).select(docs.columns))


def hide_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with passwords, keys and random-looking tokens masked."""
    return _measured(mask_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token pieces laid into sequences of 2,048."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(docs, ranks, end_id=1, size=2048)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces with their token ids."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
