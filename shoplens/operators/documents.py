"""Nested documents: orders with their customer and lines, returns, attributes.

Nested columns are built with ``struct`` and ``collect_list``; lists are
sorted by a leading line id so the result does not depend on partitioning.
Lines are grouped per order before they meet the order table, so the join
is one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.tables import Shop

ITEM_FIELDS = ("id", "model", "manufacturer", "price", "quantity", "per_order_limit",
               "image_url", "warranty_days")
CUSTOMER_FIELDS = ("id", "first_name", "last_name", "email", "phone_number")


def customer_struct(prefix: str = "c_") -> Column:
    return F.struct(*[F.col(f"{prefix}{f}").alias(f) for f in CUSTOMER_FIELDS])


def _prefixed(df: DataFrame, prefix: str, cols) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in cols])


def line_items(shop: Shop, lines: DataFrame | None = None) -> DataFrame:
    """Lines shown as products: the product's fields with the line's price and quantity.

    Returns ``(line_id, order_id, item)``; ``item.id`` is the product id.
    """
    lines = shop.order_items if lines is None else lines
    products = _prefixed(shop.products, "p_", ("id", "model", "manufacturer", "per_order_limit",
                                               "image_url", "warranty_days"))
    item = F.struct(F.col("p_id").alias("id"), F.col("p_model").alias("model"),
                    F.col("p_manufacturer").alias("manufacturer"), F.col("price"), F.col("quantity"),
                    F.col("p_per_order_limit").alias("per_order_limit"),
                    F.col("p_image_url").alias("image_url"),
                    F.col("p_warranty_days").alias("warranty_days"))
    return (lines.select(F.col("id").alias("line_id"), "order_id", "product_id", "price", "quantity")
            .join(products, F.col("product_id") == F.col("p_id"), "left")
            .select("line_id", "order_id", item.alias("item")))


def items_per_order(shop: Shop, lines: DataFrame | None = None) -> DataFrame:
    """``(order_id, items)`` with items sorted by line id."""
    return (line_items(shop, lines)
            .groupBy("order_id")
            .agg(F.sort_array(F.collect_list(F.struct("line_id", "item"))).alias("entries"))
            .select("order_id", F.transform("entries", lambda e: e["item"]).alias("items")))


def order_documents(shop: Shop, orders: DataFrame | None = None) -> DataFrame:
    """Orders with a ``customer`` struct and an ``items`` array (``[]`` without lines).

    Pass ``orders`` (for example one page of a search) to build documents for
    those orders only; their lines are found with a semi join first.
    """
    base = shop.orders if orders is None else orders
    lines = shop.order_items
    if orders is not None:
        lines = lines.join(base.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    customers = _prefixed(shop.customers, "c_", CUSTOMER_FIELDS)
    items = items_per_order(shop, lines)
    return (base.join(customers, F.col("customer_id") == F.col("c_id"), "left")
            .join(items, F.col("id") == F.col("order_id"), "left")
            .select("id", "status", "creation_time", "address", "type",
                    F.when(F.col("c_id").isNotNull(), customer_struct()).alias("customer"),
                    F.coalesce("items", F.array().cast("array<struct<id:bigint,model:string,"
                                                       "manufacturer:string,price:double,quantity:int,"
                                                       "per_order_limit:int,image_url:string,"
                                                       "warranty_days:int>>")).alias("items")))


def return_documents(shop: Shop) -> DataFrame:
    """Returns with the customer of their order and their line shown as a product."""
    orders = shop.orders.select(F.col("id").alias("o_id"), F.col("customer_id").alias("o_customer_id"))
    customers = _prefixed(shop.customers, "c_", CUSTOMER_FIELDS)
    items = line_items(shop).select(F.col("line_id"), "item")
    return (shop.returns
            .join(orders, F.col("order_id") == F.col("o_id"), "left")
            .join(customers, F.col("o_customer_id") == F.col("c_id"), "left")
            .join(items, F.col("order_item_id") == F.col("line_id"), "left")
            .select("id", F.when(F.col("c_id").isNotNull(), customer_struct()).alias("customer"),
                    "order_id", "item", "status", "creation_time", "quantity", "reason"))


def customer_returns(shop: Shop, line_price: bool = False) -> DataFrame:
    """Returns listed under the customer of their order, as the customer report shows them.

    The shop shows the product's *current* catalogue price; ``line_price``
    shows the price the line was sold at instead.
    """
    orders = shop.orders.select(F.col("id").alias("o_id"), "customer_id")
    lines = shop.order_items.select(F.col("id").alias("line_id"), "product_id",
                                    F.col("price").alias("line_price"))
    products = shop.products.select(F.col("id").alias("p_id"), "model", "manufacturer",
                                    F.col("price").alias("catalogue_price"))
    price = F.col("line_price") if line_price else F.col("catalogue_price")
    return (shop.returns
            .join(orders, F.col("order_id") == F.col("o_id"), "left")
            .join(lines, F.col("order_item_id") == F.col("line_id"), "left")
            .join(products, F.col("product_id") == F.col("p_id"), "left")
            .select(F.col("id").alias("return_id"), "customer_id", "model", "manufacturer",
                    price.alias("price"), "quantity", F.col("creation_time").alias("time")))


def product_attributes(shop: Shop) -> DataFrame:
    """Every stored attribute value with its characteristic's name and unit.

    ``id`` is the characteristic's id; the value is the stored text.
    """
    chars = shop.characteristics.select(F.col("id").alias("char_id"), "name",
                                        F.col("measurement_unit").alias("unit"))
    return (shop.product_values
            .join(chars, F.col("characteristic_id") == F.col("char_id"), "left")
            .select("product_id", F.col("characteristic_id").alias("id"), "name", "value", "unit"))


PRODUCT_ATTRIBUTES_SQL = """
SELECT v.product_id, v.characteristic_id AS id, c.name, v.value, c.measurement_unit AS unit
FROM shop_product_values v LEFT JOIN shop_characteristics c ON c.id = v.characteristic_id
"""

CUSTOMER_RETURNS_SQL = """
SELECT r.id AS return_id, o.customer_id, p.model, p.manufacturer, p.price, r.quantity,
       r.creation_time AS time
FROM shop_returns r
LEFT JOIN shop_orders o ON o.id = r.order_id
LEFT JOIN shop_order_items i ON i.id = r.order_item_id
LEFT JOIN shop_products p ON p.id = i.product_id
"""

# Order documents flattened to one row per order and line slot, for comparison.
ORDER_DOCUMENT_LINES_SQL = """
SELECT o.id, o.status, o.creation_time, o.address, o.type, c.id AS customer_id,
       i.id AS line_id, p.id AS product_id, p.model, p.manufacturer, i.price, i.quantity,
       p.per_order_limit, p.image_url, p.warranty_days
FROM shop_orders o
LEFT JOIN shop_customers c ON c.id = o.customer_id
LEFT JOIN shop_order_items i ON i.order_id = o.id
LEFT JOIN shop_products p ON p.id = i.product_id
"""
