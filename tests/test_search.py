"""Search, filters, sorting and paging against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from shoplens.operators import search
from shoplens.operators.search import FilterItem, SortItem
from shoplens.plans import queries
from shoplens.sources.tables import read_shop
from tests.conftest import assert_same_rows

FILTER_CASES = [
    ("products", [FilterItem("category_id", "=", "5")], "SELECT id FROM shop_products WHERE category_id = 5"),
    ("products", [FilterItem("category_id", "equals", "5")], "SELECT id FROM shop_products WHERE category_id = 5"),
    ("products", [FilterItem("category_id", "!=", "5")],
     "SELECT id FROM shop_products WHERE category_id IS DISTINCT FROM 5"),
    ("products", [FilterItem("category_id", "not", "five")], "SELECT id FROM shop_products WHERE false"),
    ("products", [FilterItem("category_id", "=", "x5")], "SELECT id FROM shop_products WHERE false"),
    ("products", [FilterItem("price", ">=", "100")], "SELECT id FROM shop_products WHERE price >= 100"),
    ("products", [FilterItem("price", "<", "99.5")], "SELECT id FROM shop_products WHERE price < 99.5"),
    ("products", [FilterItem("price", ">", "abc")], "SELECT id FROM shop_products WHERE false"),
    ("orders", [FilterItem("creation_time", "after", "2026-06-01T00:00:00")],
     "SELECT id FROM shop_orders WHERE creation_time > TIMESTAMP '2026-06-01'"),
    ("orders", [FilterItem("creation_time", "before", "2023-02-01 00:00:00")],
     "SELECT id FROM shop_orders WHERE creation_time < TIMESTAMP '2023-02-01'"),
    ("customers", [FilterItem("last_name", "contains", "VAN")],
     "SELECT id FROM shop_customers WHERE contains(upper(last_name), 'VAN')"),
    ("customers", [FilterItem("last_name", "contains", "van")],
     "SELECT id FROM shop_customers WHERE contains(upper(last_name), 'VAN')"),
    ("customers", [FilterItem("email", "endsWith", ".EXAMPLE")],
     "SELECT id FROM shop_customers WHERE ends_with(upper(email), '.EXAMPLE')"),
    ("products", [FilterItem("image_url", "isEmpty", "ignored")], "SELECT id FROM shop_products WHERE image_url IS NULL"),
    ("products", [FilterItem("image_url", "isNotEmpty")], "SELECT id FROM shop_products WHERE image_url IS NOT NULL"),
    ("orders", [FilterItem("status", "isAnyOf", ["completed", "cancelled", "completed"])],
     "SELECT id FROM shop_orders WHERE status IN ('completed', 'cancelled')"),
    ("orders", [FilterItem("status", "isAnyOf", [])], "SELECT id FROM shop_orders WHERE false"),
    ("products", [FilterItem("price", "between", ["10", "20"])],
     "SELECT id FROM shop_products WHERE price BETWEEN 10 AND 20"),
    ("products", [FilterItem("nope", "=", "1"), FilterItem("price", "??", "1")], "SELECT id FROM shop_products"),
    ("products", [FilterItem("category__name", "startsWith", "k")],
     "SELECT p.id FROM shop_products p JOIN shop_categories c ON c.id = p.category_id "
     "WHERE starts_with(upper(c.name), 'K')"),
    ("returns", [FilterItem("order__customer__email", "startsWith", "ADA."), FilterItem("quantity", ">", "3")],
     search.FILTER_RELATED_SQL),
]


@pytest.mark.parametrize("entity,items,sql", FILTER_CASES)
def test_filters(spark, sf_dir, duck, entity, items, sql):
    shop = read_shop(spark, sf_dir)
    logic = "or" if entity == "returns" else "and"
    got = search.filter_rows(shop, entity, items, logic).select("id")
    assert_same_rows(got, duck.execute(sql).fetchall(), key=[0])


def test_equal_and_not_equal_partition_products(spark, sf_dir):
    shop = read_shop(spark, sf_dir)
    eq = {r.id for r in search.filter_rows(shop, "products", [FilterItem("category_id", "=", "5")]).collect()}
    ne = {r.id for r in search.filter_rows(shop, "products", [FilterItem("category_id", "!=", "5")]).collect()}
    every = {r.id for r in shop.products.select("id").collect()}
    assert eq.isdisjoint(ne) and eq | ne == every


@pytest.mark.parametrize("plan,sql", [
    (queries.quick_product_search, search.SEARCH_PRODUCTS_SQL),
    (queries.quick_customer_search, search.SEARCH_CUSTOMERS_SQL),
    (queries.quick_category_search, search.SEARCH_CATEGORIES_SQL),
    (queries.orders_page, search.PAGINATE_ORDERS_SQL),
])
def test_pages(spark, sf_dir, duck, plan, sql):
    assert_same_rows(plan(spark, sf_dir), duck.execute(sql).fetchall(), key=[0])


def test_sort_positions(spark, sf_dir, duck):
    got = queries.products_by_price_and_model(spark, sf_dir)
    assert_same_rows(got, duck.execute(search.SORT_BY_PRICE_MODEL_SQL).fetchall(), key=[0])


def test_lookups(spark, sf_dir, duck):
    assert_same_rows(queries.product_by_id(spark, sf_dir),
                     duck.execute("SELECT * FROM shop_products WHERE id = 17").fetchall())
    assert_same_rows(queries.categories_by_ids(spark, sf_dir),
                     duck.execute("SELECT * FROM shop_categories WHERE id IN (3, 5, 48, 999)").fetchall(), key=[0])
    assert_same_rows(queries.category_products_page(spark, sf_dir), duck.execute(
        "SELECT id, model, manufacturer, price FROM shop_products WHERE category_id = 5 "
        "ORDER BY id LIMIT 50 OFFSET 50").fetchall(), key=[0])


def test_search_page_and_count(spark, sf_dir, duck):
    shop = read_shop(spark, sf_dir)
    res = search.search(shop, "orders", [FilterItem("status", "=", "processing"), FilterItem("type", "=", "pickup")],
                        sort=[SortItem("creation_time", "desc")], page=1, page_size=10)
    exp = duck.execute("SELECT id FROM shop_orders WHERE status = 'processing' AND type = 'pickup' "
                       "ORDER BY creation_time DESC, id LIMIT 10 OFFSET 10").fetchall()
    assert [r.id for r in res.page.collect()] == [r[0] for r in exp]
    n = duck.execute("SELECT count(*) FROM shop_orders WHERE status = 'processing' AND type = 'pickup'").fetchone()[0]
    assert res.count.collect()[0][0] == n


def test_order_document_search(spark, sf_dir, duck):
    rows = queries.order_document_search(spark, sf_dir).orderBy("position").collect()
    exp = duck.execute("SELECT id FROM shop_orders WHERE status = 'processing' AND type = 'pickup' "
                       "ORDER BY creation_time DESC, id LIMIT 10").fetchall()
    assert [r.id for r in rows] == [e[0] for e in exp]
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        lines = duck.execute(f"SELECT product_id, price, quantity FROM shop_order_items WHERE order_id = {r.id} "
                             "ORDER BY id").fetchall()
        assert [(i.id, i.price, i.quantity) for i in r["items"]] == lines
