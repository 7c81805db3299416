"""Table checks: counts add up, every rule fires on made-up dirty rows."""

from __future__ import annotations

import datetime as dt
import os

from shoplens.session import stored
from shoplens.sources.quality import _broken_ids, _rule_table, check_shop, load_checked_tables
from shoplens.sources.tables import TABLE_SCHEMAS, read_shop, struct_type


def test_clean_tables_keep_everything(spark, sf_dir):
    rows = check_shop(read_shop(spark, sf_dir)).summary.collect()
    assert len(rows) == 9
    for r in rows:
        assert r.rows_read == r.rows_kept + r.rows_quarantined


def test_rules_and_cascade(spark, sf_dir, tmp_path):
    shop = read_shop(spark, sf_dir)

    def frame(table, rows):
        return spark.createDataFrame(rows, struct_type(TABLE_SCHEMAS[table]))

    # Made-up rows: a duplicate id, a too-long name, a dangling category, and children of the bad rows.
    cats = frame("categories", [(1, "a", None), (2, "b" * 201, None), (3, "c", None), (3, "c2", None)])
    chars = frame("characteristics", [(1, "size", "cm"), (2, "size", None), (3, "colour", None)])
    products = frame("products", [(10, "m", "x", 1.0, 1, 0, None, 0, 1), (11, "m", "x", 1.0, 1, 0, None, 0, 2),
                                  (12, "m", "x", 1.0, 1, 0, None, 0, None), (13, None, "x", 1.0, 1, 0, None, 0, None)])
    values = frame("product_values", [(1, 10, 3, "v"), (2, 11, 3, "v"), (3, 10, 1, "v")])
    t = dt.datetime(2026, 1, 1)
    orders = frame("orders", [(1, "s", t, "a", "pickup", 5, 7)])
    customers = frame("customers", [(5, "a", "b", "c", 1)])
    managers = frame("managers", [(7, "a", "b", "c", 2)])
    items = frame("order_items", [(100, 1, 10, 1, 1.0), (101, 1, 11, 1, 1.0)])
    returns = frame("returns", [(1, "s", t, 1, None, 1, 100), (2, "s", t, 1, None, 1, 101)])
    dirty = shop.with_tables(categories=cats, characteristics=chars, products=products, product_values=values,
                             orders=orders, customers=customers, managers=managers, order_items=items,
                             returns=returns)
    checked = check_shop(dirty)
    rules = {r.id: r.rule for r in checked.quarantine["categories"].collect()}
    assert rules == {2: "too_long", 3: "duplicate_id"}
    assert {r.id: r.rule for r in checked.quarantine["characteristics"].collect()} == {1: "duplicate_name",
                                                                                      2: "duplicate_name"}
    assert {r.id: r.rule for r in checked.quarantine["products"].collect()} == {11: "orphan", 13: "null_value"}
    assert {r.id for r in checked.quarantine["product_values"].collect()} == {2, 3}
    assert {r.id for r in checked.quarantine["returns"].collect()} == {2}
    summary = {r.table_name: tuple(r[1:]) for r in
               load_checked_tables(dirty, os.path.join(str(tmp_path), "run")).collect()}
    assert summary["shop_products"] == (4, 2, 2)
    assert summary["shop_order_items"] == (2, 1, 1)


def test_whole_rows_are_not_shuffled(spark, sf_dir):
    shop = read_shop(spark, sf_dir)
    lines = shop.order_items
    broken = stored(_broken_ids(lines, "order_items", shop.tables()), "broken-lines")
    plan = _rule_table(lines, "order_items", broken)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
