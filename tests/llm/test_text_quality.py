"""Held-out accuracy of the quality classifier, and texts without words."""

import os

from pyspark.sql import functions as F

from shoplens.llm.quality import quality_score, train_quality
from shoplens.llm.queries import quality_scores


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = quality_scores(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out")
    rows = scored.groupBy("quality", "predicted").count().collect()
    counts = {(r[0], r[1]): r[2] for r in rows}
    assert counts[0, 0] > 0.95 * (counts[0, 0] + counts.get((0, 1), 0))
    assert counts[1, 1] > 0.99 * (counts[1, 1] + counts.get((1, 0), 0))


def test_odd_rows(spark, make_docs, prose):
    texts = {i: " ".join(prose(i, 40)) + (" !!" if i % 2 else "") for i in range(60)} | {100: None, 101: "", 102: "a " * 300_000}
    docs = make_docs(texts).withColumns({c: F.lit(1) for c in ("quality", "columns")})
    labels = spark.createDataFrame([(i, i % 2 ^ 1) for i in texts] + [(3, 0), (4, None), (5, 7), (None, 1)], "doc_id long, quality int")
    for known in (labels, labels.where("quality = 1"), labels.where("false")):
        scores = [r[0] for r in docs.select(quality_score(train_quality(docs, known))).collect()]
        assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
    assert make_docs({}).select(quality_score(train_quality(docs, labels))).count() == 0
