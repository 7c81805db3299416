"""Documents and reports against DuckDB over the same tables."""

from __future__ import annotations

from collections import defaultdict

from shoplens.operators import documents
from shoplens.sources.tables import read_shop
from tests.conftest import assert_same_rows

AS_OF = "2027-01-01 00:00:00"


def test_product_attributes(spark, sf_dir, duck):
    got = documents.product_attributes(read_shop(spark, sf_dir))
    assert_same_rows(got, duck.execute(documents.PRODUCT_ATTRIBUTES_SQL).fetchall())


def test_customer_returns(spark, sf_dir, duck):
    got = documents.customer_returns(read_shop(spark, sf_dir))
    assert_same_rows(got, duck.execute(documents.CUSTOMER_RETURNS_SQL).fetchall(), key=[0])


def test_order_documents_flatten_to_lines(spark, sf_dir, duck):
    docs = documents.order_documents(read_shop(spark, sf_dir)).collect()
    exp = defaultdict(list)
    heads = {}
    for r in duck.execute(documents.ORDER_DOCUMENT_LINES_SQL + " ORDER BY o.id, i.id").fetchall():
        heads[r[0]] = r[:6]
        if r[6] is not None:
            exp[r[0]].append(tuple(r[7:]))
    assert len(docs) == len(heads)
    for d in docs:
        assert (d.id, d.status, d.creation_time, d.address, d.type, d.customer.id) == heads[d.id]
        got = [(i.id, i.model, i.manufacturer, i.price, i.quantity, i.per_order_limit, i.image_url,
                i.warranty_days) for i in d["items"]]
        assert got == exp.get(d.id, [])


def test_return_documents(spark, sf_dir, duck):
    docs = documents.return_documents(read_shop(spark, sf_dir))
    flat = docs.selectExpr("id", "customer.id", "order_id", "item.id", "item.price", "item.quantity", "quantity")
    sql = """SELECT r.id, o.customer_id, r.order_id, i.product_id, i.price, i.quantity, r.quantity
             FROM shop_returns r LEFT JOIN shop_orders o ON o.id = r.order_id
             LEFT JOIN shop_order_items i ON i.id = r.order_item_id"""
    assert_same_rows(flat, duck.execute(sql).fetchall(), key=[0])
