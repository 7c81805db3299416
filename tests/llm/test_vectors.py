"""Embedding groups and code search against brute force over all pairs."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplens.llm.embedding_dedup import near_duplicate_vectors, passes_needed
from shoplens.llm.hamming_search import nearest_codes, segment_edges, sign_code

VECTORS = "vec_id long, embedding array<float>, label int"


def close_pairs(table, least=0.93):
    out = set()
    for _, rows in table.groupby("label"):
        x = np.stack(rows["embedding"]).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        i, j = np.nonzero(np.triu(x @ x.T >= least, 1))
        out |= set(zip(rows["vec_id"].to_numpy()[i].tolist(), rows["vec_id"].to_numpy()[j].tolist()))
    return out


def test_links_of_a_whole_table(spark):
    table = pd.read_parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    pairs = close_pairs(table)
    links = pd.Series([v for p in pairs for v in p]).value_counts()
    got = near_duplicate_vectors(spark.createDataFrame(table, VECTORS)).toPandas().set_index("vec_id")
    assert len(got) == len(table) and (got["kept"] == (got.index == got["component_id"])).all()
    expected = links.reindex(got.index, fill_value=0)
    assert (got["n_links"] <= expected).all()
    assert got["n_links"].sum() >= 0.98 * expected.sum()


def test_every_link_of_a_large_group_and_of_near_pairs(spark):
    rng = np.random.default_rng(3)
    centre, lone = rng.standard_normal(64), rng.standard_normal((600, 64))
    # Made-up vectors: one group of 5,000 around a centre, 300 near pairs and 600 others, all of one label.
    group = centre + 0.25 * rng.standard_normal((5000, 64))
    pairs = np.repeat(rng.standard_normal((300, 64)), 2, axis=0) + 0.15 * rng.standard_normal((600, 64))
    table = pd.DataFrame({"vec_id": range(6200), "embedding": list(np.concatenate([group, pairs, lone]).astype("float32")), "label": 1})
    x = np.stack(table["embedding"]).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    expected = (x @ x.T >= 0.93).sum(1) - 1
    assert expected[:5000].mean() > 3500 and (expected[5000:5600] == 1).mean() > 0.95
    got = near_duplicate_vectors(spark.createDataFrame(table, VECTORS)).toPandas().set_index("vec_id").sort_index()
    assert (got["n_links"].to_numpy() == expected).all()


def test_large_labels_get_enough_passes(spark):
    """Pairs at the least cosine still meet in some pass when a label has up to a billion vectors."""
    rng = np.random.default_rng(4)
    differs = rng.random((200_000, 48)) < np.arccos(0.93) / np.pi
    bits = rng.integers(0, 2, differs.shape)
    apart = np.abs((np.where(differs, 1 - 2 * bits, 0)) @ 0.5 ** np.arange(1, 49))
    sizes = [10 ** 6, 10 ** 7, 10 ** 8, 10 ** 9]
    table = spark.createDataFrame([(n,) for n in sizes], "n long").select("n", passes_needed("n", 0.93, 64, 0.01))
    passes = dict(map(tuple, table.collect()))
    assert 20 <= passes[10 ** 6] < passes[10 ** 7] < passes[10 ** 8] < passes[10 ** 9] < 150
    for n in sizes:
        assert 1 - (1 - (apart * n <= 64).mean()) ** passes[n] >= 0.97


def test_groups_do_not_depend_on_partitions(spark):
    rng = np.random.default_rng(5)
    # Made-up near pairs; few passes and a narrow window leave some of them out.
    near = np.repeat(rng.standard_normal((1000, 16)), 2, axis=0) + 0.2 * rng.standard_normal((2000, 16))
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(near)], VECTORS)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    found = []
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for partitions in (1, 40):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(sorted(map(tuple, near_duplicate_vectors(table, passes=2, window=8).collect())))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found[0] == found[1]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [2.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, [1.0, 0.0], None), (6, None, 1),
            (7, [0.0, 0.0], 1), (8, [nan, 1.0], 1), (9, [inf, 1.0], 1), (10, [None, 1.0], 1), (11, [], 1), (12, [1.0, 0.0, 0.0], 1)]
    docs = spark.createDataFrame(rows, VECTORS).withColumns({c: F.lit(1) for c in ("node", "digest", "size", "code")})
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(docs).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 3: (2, 1)} | {i: (0, i) for i in range(4, 13)}
    assert near_duplicate_vectors(docs.where("false")).count() == 0


def test_segments_widen_with_the_table():
    assert [len(segment_edges(n)) - 1 for n in (0, 1, 10 ** 5, 10 ** 6, 10 ** 7, 10 ** 10)] == [4, 4, 4, 3, 3, 2]
    assert segment_edges(10 ** 6) == [0, 21, 42, 64]


@pytest.mark.parametrize("edges", [None, [0, 21, 42, 64]])
def test_nearest_codes_match_brute_force(spark, monkeypatch, edges):
    if edges:
        monkeypatch.setattr("shoplens.llm.hamming_search.segment_edges", lambda codes: edges)
    rng = np.random.default_rng(8)
    codes = rng.integers(-2 ** 63, 2 ** 63 - 1, 1500)
    codes[700:900] = codes[5]
    codes[900:1200] = codes[:300] ^ (1 << rng.integers(0, 62, 300))
    table = spark.createDataFrame([(i, int(c), 0) for i, c in enumerate(codes)] + [(9999, None, 0)], "id long, code long, rank int")
    got = {}
    for r in nearest_codes(table, table.where("id % 50 = 0"), 10).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["distance"], r["id"])
    for q in range(0, 1500, 50):
        away = np.bitwise_count((codes ^ codes[q]).view(np.uint64))
        expected = sorted((int(d), i) for i, d in enumerate(away) if i != q)[:10]
        assert [got[q][n] for n in range(1, 11)] == expected
    assert nearest_codes(table.limit(3), table.limit(1), 10).count() == 2
    assert nearest_codes(table.where("false"), table.limit(1), 10).count() == 0


def test_sign_codes(spark):
    rows = spark.createDataFrame([([1.0, -1.0, 0.0, 2.0],), (None,), ([-1.0] * 63 + [1.0],)], "embedding array<float>")
    assert [r[0] for r in rows.select(sign_code()).collect()] == [9, None, -2 ** 63]
