"""Ad-hoc Spark SQL over the shop tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from shoplens.sources.tables import Shop


def run_sql(shop: Shop, query: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run a manager's query with the tables exposed as ``shop_<table>`` views.

    Named parameters (``:name``) are bound from ``args``, never pasted into
    the text.  The result keeps the schema the query implies.
    """
    shop.register_views()
    return shop.orders.sparkSession.sql(query, args or {})


# A manager's example query: sales per category of the catalogue.
SALES_PER_CATEGORY_SQL = """
SELECT c.id AS category_id, c.name, COUNT(i.id) AS lines, SUM(i.price * i.quantity) AS money
FROM shop_categories c
JOIN shop_products p ON p.category_id = c.id
JOIN shop_order_items i ON i.product_id = p.id
GROUP BY c.id, c.name
"""
