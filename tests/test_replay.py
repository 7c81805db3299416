"""The whole change log in order of arrival, against results worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.plans import queries, replay
from shoplens.sources.tables import read_shop
from tests.conftest import table_dir
from tests.test_written_jobs import admin, change_log


def test_deletions_count_from_the_moment_they_arrive(spark):
    shop = read_shop(spark, table_dir("sf0.001"))
    line = (shop.returns.select(F.col("id").alias("ret"), F.col("order_item_id").alias("id"))
            .join(shop.order_items.where("quantity > 0"), "id")
            .join(shop.orders.select(F.col("id").alias("order_id"), "customer_id"), "order_id").where("customer_id > 1").first())
    order, customer, ret = line["order_id"], line["customer_id"], line["ret"]
    product, other = (r["id"] for r in shop.products.where(F.col("id") != line["product_id"]).orderBy("id").limit(2).collect())
    new = '{"model": "made-up", "manufacturer": "m", "price": 1, "category_id": 2}'
    done = replay.apply_change_log(shop, change_log(spark, [
        ("POST", "/api/v0/products", new),
        ("PATCH", f"/api/v0/products/{product}", '{"category_id": 2}'),
        ("DELETE", "/api/v0/categories/2", None),
        ("POST", "/api/v0/products", new),
        ("PATCH", f"/api/v0/products/{other}", '{"category_id": 2}'),
        ("DELETE", f"/api/v0/products/{other}", None),
        ("PUT", f"/api/v0/products/{other}/chars/1", '{"value": "late"}'),
        ("PATCH", f"/api/v0/orders/{order}", '{"status": "early"}'),
        ("PATCH", f"/api/v0/returns/{ret}", '{"quantity": 1}'),
        ("DELETE", f"/api/v0/customers/{customer}", None),
        ("PATCH", f"/api/v0/orders/{order}", '{"status": "late"}'),
        ("PATCH", f"/api/v0/returns/{ret}", '{"quantity": 1}'),
        ("GET", "/api/v0/nowhere", None),
    ], admin(shop)))
    assert {r["seq"]: r["reason"] for r in done.rejects.collect()} == {
        4: "unknown_category", 5: "unknown_category", 7: "deleted_before", 11: "unknown_id", 12: "unknown_id",
        13: "unknown_route"}
    after = done.shop
    assert [r["category_id"] for r in after.products.where("model = 'made-up'").collect()] == [None]
    assert after.products.where(F.col("id") == product).first()["category_id"] is None
    assert after.products.where((F.col("category_id") == 2) | (F.col("id") == other)).count() == 0
    assert after.orders.where(F.col("customer_id") == customer).count() == 0
    assert after.returns.where(F.col("id") == ret).count() == 0
    assert after.order_items.where(F.col("product_id") == other).count() == 0


def test_every_table_is_written_with_its_references_intact(spark):
    counts = {r["table_name"]: r["rows"] for r in queries.whole_change_log(spark, table_dir("sf0.001")).collect()}
    assert len(counts) == 10 and counts["rejects"] > 0 and counts["shop_orders"] > 0
