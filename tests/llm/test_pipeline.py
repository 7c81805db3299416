"""Each stage's decisions take effect, and clean documents come through whole."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_on_small_rows(spark, make_docs, prose):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    shared = " ".join(prose("shared", 70))
    clean = {i: " ".join(prose(i, 200)) for i in range(5)}
    # The credential is made up for the test.
    texts = clean | {10: clean[1], 11: clean[2] + " end", 12: " ".join(prose("x", 90)) + " " + shared,
                     13: shared + " " + " ".join(prose("y", 90)), 14: "token = \"0123456789abcdef01234567\" " + " ".join(prose("z", 90)), 15: None}
    docs = make_docs(texts).withColumn("carried", F.lit("extra"))
    steps = dict(corpus_pipeline.STAGES)
    one = steps["near duplicates"](spark, docs, base)
    assert {r["doc_id"] for r in one.collect()} == set(texts) - {10, 11}
    cut = steps["repeated passages"](spark, one, base)
    assert cut.columns == docs.columns
    found = {r["doc_id"]: r for r in cut.collect()}
    assert found[13]["text"] == " ".join(prose("y", 90)) and found[13]["n_chars"] == len(found[13]["text"])
    assert found[12]["text"] == texts[12] and found[12]["carried"] == "extra" and found[15]["text"] is None
    hidden = {r["doc_id"]: r["text"] for r in steps["secrets"](spark, cut, base).collect()}
    assert hidden[14].startswith("[secret]\" ") and all(hidden[i] == t for i, t in clean.items())


def test_a_repeated_row_counts_once(spark, make_docs, prose):
    docs = make_docs({i: " ".join(prose(i, 80)) for i in range(3)})
    steps = dict(corpus_pipeline.STAGES)
    one = steps["near duplicates"](spark, docs.unionByName(docs.where("doc_id = 1")), "")
    cut = steps["repeated passages"](spark, one, "")
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, docs.collect()))


def test_whole_run(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, base)
    documents = spark.read.parquet(f"{base}/documents.parquet").count()
    assert 0.5 * documents < packed.select("doc_id").distinct().count() < documents
    assert packed.where(F.size("ids") != F.col("length")).count() == 0
