"""Order history by month, statistics that are brought up to date, product versions and customers over time."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.functions.groups import linked_groups
from shoplens.operators import cohorts, stats
from shoplens.plans import jobs, queries, updates
from shoplens.session import new_run_dir
from shoplens.sources.history import kept_by_order, store_history, stored_months
from shoplens.sources.tables import read_log, read_shop
from tests.conftest import assert_same_rows, table_dir
from tests.test_written_jobs import last_run


@pytest.fixture(scope="module")
def small(spark):
    return read_shop(spark, table_dir("sf0.001"))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_orders_by_month(spark, small):
    odd = small.with_tables(returns=small.returns.withColumn("order_id", F.when(F.col("id") % 5 == 0, -1).otherwise(F.col("order_id"))))
    counts = store_history(odd, new_run_dir(spark, "history"), "test_history", buckets=3)
    assert counts.where("month is null").select("orders", "lines").first() == (0, 0)
    whole = stored_months(spark, small, "test_history")
    for table in ("orders", "order_items", "returns"):
        given, read = getattr(odd, table), getattr(whole, table)
        assert given.exceptAll(read).isEmpty() and read.exceptAll(given).isEmpty()
    # A year's sales read its months only and join orders to lines without a shuffle of either.
    year = stored_months(spark, small, "test_history", "2026-01-01 00:00:00", "2027-01-01 00:00:00")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sales = stats.sales_by_month(year, "2027-01-01 00:00:00")
        assert_same_rows(sales, stats.sales_by_month(small, "2027-01-01 00:00:00").collect())
        assert "PartitionFilters: [isnotnull(month" in plan(sales) and "hashpartitioning(order_id" not in plan(sales)
        assert "hashpartitioning" not in plan(stats.order_totals(year))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_buckets_grow_with_the_orders(spark, small, monkeypatch):
    monkeypatch.setattr("shoplens.sources.history.BUCKET_ROWS", small.order_items.count() // 9)
    store_history(small, new_run_dir(spark, "history"), "test_wide_history")
    buckets = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE EXTENDED test_wide_history_shop_order_items").collect()}
    assert buckets["Num Buckets"] == "10"


def test_updated_statistics_equal_those_counted_afresh(spark, small):
    base = table_dir("sf0.001")
    counts = {r["name"]: r for r in queries.statistics_update(spark, base).collect()}
    out = last_run(spark, "update_statistics")
    runs, folders = [os.path.join(out, n) for n in ("orders", "returns")], [os.path.join(out, n) for n in ("before", "after")]
    after = jobs.after_runs(small, runs)
    for name, (build, key) in updates.STATISTICS.items():
        afresh, updated = build(after), updates.current_statistics(spark, name, folders)
        assert updated.count() == afresh.count() == counts[name]["rows"]
        assert updates.changed_rows(afresh, updated, key).isEmpty(), name
        assert updates.changed_rows(build(small), afresh, key).count() == counts[name]["rows_changed"], name
    # The same logs again change nothing.
    again = os.path.join(out, "again")
    assert jobs.run_place_orders(small, read_log(spark, base, "order_requests"), again, earlier=runs).isEmpty()
    same = updates.update_statistics(after, jobs.after_runs(after, [again]), folders, os.path.join(out, "last"))
    assert {r["rows_changed"] for r in same.collect()} == {0}


def test_statistics_of_kept_orders_shuffle_no_table_by_order(spark, small):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    with kept_by_order(small) as kept:
        shop = small.with_tables(**kept.tables(later=False))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            for build in (stats.customer_stats, stats.category_stats, stats.sales_by_month):
                assert "hashpartitioning(order_id" not in plan(build(shop)) and "Expand" not in plan(build(shop)), build
            assert_same_rows(stats.customer_stats(shop), stats.customer_stats(small).collect())
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        kept.add({"orders": small.orders.limit(3)}, later=True)
        assert kept.tables(later=True)["orders"].count() == small.orders.count() + 3
        assert kept.tables(later=False)["orders"].count() == small.orders.count()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("by_order_")]


def test_returns_that_name_another_order_count_for_the_buyer_of_their_line(spark, small):
    astray = small.with_tables(returns=small.returns.withColumn("order_id", F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("order_id"))))
    assert_same_rows(stats.customer_stats(astray), stats.customer_stats(small).collect())


def test_cohorts(spark, sf_dir, duck):
    got = queries.customer_cohorts(spark, sf_dir)
    assert_same_rows(got, duck.execute(cohorts.CUSTOMER_COHORTS_SQL).fetchall(), key=(0, 1))
    assert got.where("active > customers or months_later = 0 and active <> customers").isEmpty()


def test_linked_groups_follow_long_chains(spark):
    rng = random.Random(2)
    order = rng.sample(range(1, 401), 400)
    chain = [(a, f"{i}") for i, a in enumerate(order)] + [(a, f"{i + 1}") for i, a in enumerate(order)]
    ordered = [(1000 + i, f"o{i}") for i in range(400)] + [(1000 + i, f"o{i + 1}") for i in range(400)]
    groups = linked_groups(spark.createDataFrame([*chain, *ordered, (5000, "alone"), (5000, "alone")], "id long, key string"))
    assert Counter(r["group_id"] for r in groups.collect()) == {1: 400, 1000: 400, 5000: 1}


def test_accounts_of_one_group_share_its_figures(spark, sf_dir, duck):
    rows = {r["id"]: r for r in queries.linked_accounts(spark, sf_dir).collect()}
    sizes = Counter(r["group_id"] for r in rows.values())
    for column in ("lower(trim(email))", "phone_number"):
        for ids, key in duck.execute(f"SELECT list(id), {column} FROM shop_customers WHERE CAST({column} AS VARCHAR) NOT IN ('', '0') GROUP BY 2").fetchall():
            assert len({rows[i][1:] for i in ids}) == 1, key
    assert all(r["accounts"] == sizes[r["group_id"]] and r["group_id"] <= r["id"] for r in rows.values())
    orders = duck.execute("SELECT count(*) FROM shop_orders").fetchone()[0]
    assert sum(r["group_orders"] for r in rows.values() if r["id"] == r["group_id"]) == orders


def test_forecasts(spark, sf_dir, duck):
    rows = {(r["product_id"], r["start"]): r for r in queries.demand_forecast(spark, sf_dir).collect()}
    starts = sorted({s for _, s in rows})
    assert len(starts) == 13 and all(r["units"] >= 0 and (r["sold"] is None) == (s == starts[-1]) for (_, s), r in rows.items())
    sold = sum(r["sold"] or 0 for r in rows.values())
    assert sold == duck.execute("SELECT sum(i.quantity) FROM shop_order_items i JOIN shop_orders o ON o.id = order_id "
                                f"WHERE creation_time >= DATE '{starts[0]}' AND creation_time < DATE '{starts[-1]}'").fetchone()[0]
    pairs = [(rows[p, s], rows[p, last]) for last, s in zip(starts, starts[1:-1]) for p in {p for p, _ in rows}]
    assert sum((r["units"] - r["sold"]) ** 2 for r, _ in pairs) < 0.7 * sum((b["sold"] - r["sold"]) ** 2 for r, b in pairs)
