"""Order placement and returns against the sequential model, plus laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import fulfilment
from shoplens.sources.tables import read_log, read_shop
from tests.sequential_model import replay_orders, replay_returns


def _distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return list(seen.values())


@pytest.fixture(scope="module")
def placed(spark, sf_dir):
    shop = read_shop(spark, sf_dir)
    log = read_log(spark, sf_dir, "order_requests")
    # A small bucket width makes the bucketed running sums and ranks cross buckets.
    return shop, log, fulfilment.place_orders(shop, log, bucket_width=64)


def test_place_orders_matches_sequential_replay(spark, sf_dir, duck, placed):
    shop, log, res = placed
    reqs = _distinct([r.asDict(recursive=True) for r in log.collect()])
    customers = duck.execute("SELECT id, first_name, last_name, email, phone_number FROM shop_customers").fetchall()
    products = duck.execute("SELECT id, quantity, per_order_limit FROM shop_products").fetchall()
    loads = duck.execute("SELECT m.id, count(o.id) FROM shop_managers m LEFT JOIN shop_orders o "
                         "ON o.manager_id = m.id GROUP BY m.id").fetchall()
    expected = replay_orders(reqs, customers, products, loads)
    got = {r.seq: (r.accepted, r.reason, r.customer_id, r.manager_id, r.lines, r.units)
           for r in res.result.collect()}
    assert got == expected


def test_stock_laws(spark, sf_dir, placed):
    shop, log, _ = placed
    valid = fulfilment.valid_order_requests(log)
    grants = fulfilment.allocate_stock(shop, valid, bucket_width=64)
    assert grants.where(F.col("granted") > F.col("want")).count() == 0
    per = (grants.groupBy("product_id").agg(F.sum("want").alias("w"), F.sum("granted").alias("g"))
           .join(shop.products.select(F.col("id").alias("product_id"), "quantity"), "product_id"))
    bad = per.where(F.col("g") != F.least(F.col("w"), F.greatest(F.col("quantity"), F.lit(0))))
    assert bad.count() == 0
    stock = fulfilment.decrement_stock(shop, grants)
    assert stock.where((F.col("quantity_before") >= 0) & (F.col("quantity_after") < 0)).count() == 0
    assert stock.count() == shop.products.count()


def test_manager_assignment_law(spark, sf_dir, placed):
    shop, log, _ = placed
    valid = fulfilment.valid_order_requests(log)
    got = fulfilment.assign_managers(shop, valid, bucket_width=16).join(valid.select("seq", "k"), "seq")
    loads = {r.manager_id: r.order_count for r in fulfilment.manager_load(shop).collect()}
    for r in got.orderBy("k").collect():
        assert loads[r.manager_id] == min(loads.values())
        assert r.manager_id == min(m for m, v in loads.items() if v == loads[r.manager_id])
        loads[r.manager_id] += 1


def test_snapshots_are_consistent(spark, sf_dir, placed):
    shop, log, res = placed
    accepted = res.result.where("accepted").count()
    assert res.orders.count() == shop.orders.count() + accepted
    lines = res.result.agg(F.sum("lines")).collect()[0][0]
    assert res.order_items.count() == shop.order_items.count() + lines
    assert res.orders.select("id").distinct().count() == res.orders.count()
    assert res.order_items.join(res.orders.select(F.col("id").alias("order_id")), "order_id", "left_anti").count() == 0
    assert res.orders.join(res.customers.select(F.col("id").alias("customer_id")), "customer_id",
                           "left_anti").count() == 0
    units = res.result.agg(F.sum("units")).collect()[0][0]
    before = shop.products.agg(F.sum("quantity")).collect()[0][0]
    assert res.products.agg(F.sum("quantity")).collect()[0][0] == before - units


def test_one_batch_equals_two(spark, sf_dir):
    shop = read_shop(spark, sf_dir)
    log = read_log(spark, sf_dir, "order_requests")
    whole = {r.seq: r for r in fulfilment.place_orders(shop, log).result.collect()}
    cut = 1200
    first = fulfilment.place_orders(shop, log.where(F.col("seq") <= cut))
    shop2 = shop.with_tables(orders=first.orders, order_items=first.order_items,
                             customers=first.customers, products=first.products)
    second = fulfilment.place_orders(shop2, log.where(F.col("seq") > cut))
    split = {r.seq: r for r in first.result.unionByName(second.result).collect()}
    assert whole == split


def test_record_returns_matches_sequential_replay(spark, sf_dir, duck):
    shop = read_shop(spark, sf_dir)
    log = read_log(spark, sf_dir, "return_requests")
    res = fulfilment.record_returns(shop, log, bucket_width=32)
    reqs = _distinct([r.asDict() for r in log.collect()])
    perms = dict(duck.execute("SELECT id, permissions FROM shop_managers").fetchall())
    orders = {r[0] for r in duck.execute("SELECT id FROM shop_orders").fetchall()}
    lines = duck.execute("SELECT id, order_id, product_id, quantity FROM shop_order_items").fetchall()
    stored = {r[0] for r in duck.execute("SELECT order_item_id FROM shop_returns").fetchall()}
    expected = replay_returns(reqs, perms, orders, lines, stored)
    got = {r.seq: (r.accepted, r.reason, r.order_item_id, r.quantity) for r in res.result.collect()}
    assert got == expected
    new = res.returns.count() - shop.returns.count()
    assert new == sum(1 for v in expected.values() if v[0])
    assert res.returns.select("order_item_id").distinct().count() == res.returns.count()


def test_merge_duplicate_customers(spark, sf_dir):
    shop = read_shop(spark, sf_dir)
    result, customers, orders = fulfilment.merge_duplicate_customers(shop)
    key = list(fulfilment.CUSTOMER_KEY)
    assert customers.groupBy(*key).count().where("count > 1").count() == 0
    assert orders.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_anti").count() == 0
    assert orders.count() == shop.orders.count()
    moved = result.agg(F.sum("orders_moved")).collect()[0][0]
    changed = orders.alias("n").join(shop.orders.alias("o"), "id").where("n.customer_id != o.customer_id").count()
    assert moved == changed
