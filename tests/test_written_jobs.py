"""Jobs on request logs with awkward input, and the tables they leave behind."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F
from shoplens.plans import jobs, queries
from shoplens.session import new_run_dir, output_root
from shoplens.sources.tables import LOG_SCHEMAS, TABLE_FILES, read_log, read_shop, struct_type
from tests.conftest import table_dir


def change_log(spark, requests, actor):
    """A made-up change log: (method, path, body) in order of arrival, all by one actor."""
    rows = [(i, datetime(2027, 1, 1, 0, 0, i % 60), actor, *r) for i, r in enumerate(requests, 1)]
    return spark.createDataFrame(rows, struct_type(LOG_SCHEMAS["change_requests"]))


def admin(shop):
    return shop.managers.where(F.col("permissions").bitwiseAND(1) != 0).agg(F.min("id")).first()[0]


def last_run(spark, job):
    root = os.path.join(output_root(spark), job)
    return max((os.path.join(root, run) for run in os.listdir(root)), key=os.path.getmtime)


def test_customers_are_resolved_whatever_else_is_wrong_with_a_request(spark, sf_dir, duck):
    got = {tuple(r) for r in queries.customer_resolution(spark, sf_dir).collect()}
    expected = duck.execute("""
        WITH named AS (SELECT DISTINCT seq, customer_info.first_name AS f, customer_info.last_name AS l,
                              customer_info.email AS e, customer_info.phone_number AS p FROM order_requests)
        SELECT f, l, e, p, c.id, c.id IS NULL, count(*) FROM named
        LEFT JOIN (SELECT first_name, last_name, email, phone_number, min(id) AS id FROM shop_customers GROUP BY ALL) c
          ON (first_name, last_name, email, phone_number) = (f, l, e, p)
        WHERE f IS NOT NULL AND l IS NOT NULL AND e IS NOT NULL AND p IS NOT NULL GROUP BY ALL""").fetchall()
    assert got == set(expected)
    shop, new = read_shop(spark, sf_dir), sum(r[5] for r in expected)
    after = jobs.after_runs(shop, [last_run(spark, "resolve_customers")]).customers
    assert after.count() == after.select("id").distinct().count() == shop.customers.count() + new


def test_a_log_taken_in_twice_adds_its_rows_once(spark):
    base = table_dir("sf0.001")
    shop = read_shop(spark, base)
    orders, returns = read_log(spark, base, "order_requests"), read_log(spark, base, "return_requests")
    runs = [new_run_dir(spark, "rerun") for _ in range(5)]
    # The log arrives in two parts, the second of which holds the first again.
    first = jobs.run_place_orders(shop, orders.where("seq % 3 = 0"), runs[0])
    second = jobs.run_place_orders(shop, orders, runs[1], earlier=runs[:1])
    assert first.select("seq").intersect(second.select("seq")).count() == 0
    assert jobs.run_place_orders(shop, orders, runs[2], earlier=runs[:2]).count() == 0
    accepted = jobs.run_record_returns(shop, returns, runs[3], earlier=runs[:3]).where("accepted").count()
    assert jobs.run_record_returns(shop, returns, runs[4], earlier=runs[3:4]).count() == 0
    after = jobs.after_runs(shop, runs)
    placed = first.unionByName(second).where("accepted")
    assert after.orders.count() == after.orders.select("id").distinct().count() == shop.orders.count() + placed.count()
    assert after.returns.count() == shop.returns.count() + accepted > shop.returns.count()
    left = [t.agg(F.sum("quantity")).first()[0] for t in (shop.products, after.products)]
    assert left[0] - left[1] == placed.agg(F.sum("units")).first()[0]
    # Only new rows were written.
    added = sum(spark.read.parquet(os.path.join(run, "added", TABLE_FILES["orders"])).count() for run in runs[:3])
    assert added == placed.count()
