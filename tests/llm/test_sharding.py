"""Shards are even and gapless, and each covers a small part of every dimension."""

import os

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm.queries import document_shards
from shoplens.llm.sharding import hilbert_index, hilbert_shards, write_shards


def test_curve_visits_every_cell_and_moves_by_one_step():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(2 ** bits)] * dimensions), -1).reshape(-1, dimensions)
        order = hilbert_index(cells, bits)
        assert sorted(order) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(order)], axis=0)).sum(1) == 1).all()


def test_even_gapless_shards_that_can_be_skipped(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    placed = document_shards(spark, base)
    rows = placed.groupBy("shard").agg(F.count("*"), F.min("slot"), F.max("slot"), F.count_distinct("slot")).collect()
    assert len(rows) == 16 and max(r[1] for r in rows) - min(r[1] for r in rows) <= 1
    assert all(r[2] == 0 and r[3] == r[1] - 1 and r[4] == r[1] for r in rows)
    # A query on one language, source and half of the sizes finds its rows in a few shards.
    half = placed.approxQuantile("size", [0.5], 0.0)[0]
    cells = (placed.join(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang", "source"), "doc_id")
             .groupBy("lang", "source", F.col("size") > half).agg(F.count_distinct("shard").alias("shards"), F.count("*").alias("n")))
    assert cells.where("n >= 16").agg(F.avg("shards")).first()[0] < 16 / 5
    write_shards(placed, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == placed.count()


def test_texts_with_a_long_common_start_are_told_apart(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") == 0, "other").otherwise(F.concat(
        F.lit("https://www.example.org/archive/"), F.format_string("%03d", F.col("id") * 7919 % 400))).alias("source"),
        (F.col("id") * 104729 % 4001).alias("size"))
    placed = hilbert_shards(rows, "id", ["source", "size"], 16)
    spread = placed.groupBy("source").agg(F.count_distinct("shard").alias("shards")).agg(F.avg("shards")).first()[0]
    assert spread < 16 / 3


def test_odd_rows(spark, make_docs):
    docs = make_docs({i: None for i in range(5)} | {9: "a" * 100_000}).withColumns({"shard": F.lit("x"), "_part": F.lit(1), "_curve": F.lit(2), "position": F.lit(3), "key": F.lit(4), "lang": F.lit(None).cast("string")})
    placed = hilbert_shards(docs, "doc_id", ["lang", "n_chars", "source"], 4)
    assert {tuple(r) for r in placed.select("_part", "_curve", "position", "key").collect()} == {(1, 2, 3, 4)}
    assert sorted(placed.groupBy("shard").count().rdd.map(lambda r: r[1]).collect()) == [1, 1, 2, 2]
    assert hilbert_shards(make_docs({}), "doc_id", ["lang"], 4).count() == 0
