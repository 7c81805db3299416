"""Sales statistics: per customer, per category, per month and day, top customers.

Every statistic is computed for all entities at once.  Lines are
pre-aggregated per order before they meet the order table wherever the
statistic allows it, because Catalyst does not push aggregates below joins.

Functions named ``*_reference`` style arguments (``corrected=False``)
reproduce the shop's published figures, quirks included; ``corrected=True``
gives the figure the name suggests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import amount, in_window
from shoplens.sources.tables import Shop


def order_totals(shop: Shop) -> DataFrame:
    """Per stored order: money total and number of lines (0 and 0 without lines)."""
    per_order = (shop.order_items
                 .groupBy("order_id")
                 .agg(F.sum(amount()).alias("total"), F.count(F.lit(1)).alias("line_count")))
    return (shop.orders.select(F.col("id").alias("order_id"))
            .join(per_order, "order_id", "left")
            .select("order_id",
                    F.coalesce("total", F.lit(0.0)).alias("total"),
                    F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count")))


def _lines_per_order(shop: Shop) -> DataFrame:
    """Orders that have lines, with their line count and money; lines aggregated first."""
    return (shop.order_items.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(amount()).alias("money")))


def manager_load(shop: Shop) -> DataFrame:
    """Orders held by every manager, whatever their status; 0 for managers without any."""
    counts = shop.orders.groupBy("manager_id").agg(F.count(F.lit(1)).alias("order_count"))
    return (shop.managers.select(F.col("id").alias("manager_id"))
            .join(counts, "manager_id", "left")
            .select("manager_id", F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count")))


def top_customers(shop: Shop, count: int = 100, as_of: datetime | str | None = None) -> DataFrame:
    """Customers ranked by number of order lines, then money, then id.

    Without ``as_of`` all history counts (the shop's one-year filter keeps
    every order); with ``as_of`` only orders in the year up to it.  A
    ``count`` below 1 means 10.
    """
    k = count if count >= 1 else 10
    orders = shop.orders
    if as_of is not None:
        orders = orders.where(in_window("creation_time", as_of, "1 YEAR"))
    per_customer = (_lines_per_order(shop)
                    .join(orders.select(F.col("id").alias("order_id"), "customer_id"), "order_id")
                    .groupBy("customer_id")
                    .agg(F.sum("lines").alias("order_items"), F.sum("money").alias("total_money")))
    ranked = (shop.customers.join(per_customer, shop.customers["id"] == per_customer["customer_id"])
              .select("id", "first_name", "last_name", "email", "phone_number",
                      F.col("order_items").cast("long").alias("order_items"), "total_money")
              .orderBy(F.desc("order_items"), F.desc("total_money"), F.asc("id"))
              .limit(k))
    # At most k rows reach this window.
    position = Window.orderBy(F.desc("order_items"), F.desc("total_money"), F.asc("id"))
    return ranked.select(F.row_number().over(position).cast("int").alias("rank"), "*")


def _customer_lines(shop: Shop) -> DataFrame:
    return (shop.order_items.select(F.col("id").alias("line_id"), "order_id", "product_id",
                                    "quantity", "price")
            .join(shop.orders.select(F.col("id").alias("order_id"), "customer_id"), "order_id"))


def _returns_by_buyer(shop: Shop, lines: DataFrame) -> DataFrame:
    """``(customer_id, quantity)`` of every return whose line was bought by someone.

    Returns name the order of their line, as a rule, and meet it there.  For
    those that name another order, lines are looked up by their own id, but
    only between the lowest and the highest id wanted: none if all are met.
    """
    bought = lines.select("order_id", "line_id", "customer_id", F.lit(True).alias("met"))
    returns = (shop.returns.select("order_id", F.col("order_item_id").alias("line_id"), "quantity")
               .join(bought, ["order_id", "line_id"], "left"))
    others = returns.where(F.col("met").isNull()).select("line_id", "quantity")
    lowest, highest = (others.agg(f("line_id").alias("line_id")).select("line_id").scalar() for f in (F.min, F.max))
    elsewhere = lines.select("line_id", "customer_id").where(F.col("line_id").between(lowest, highest)).join(others, "line_id")
    return returns.where("met").select("customer_id", "quantity").unionByName(elsewhere.select("customer_id", "quantity"))


def customer_stats(shop: Shop, corrected: bool = False) -> DataFrame:
    """Per stored customer: order, return and product counts, units, money, average order.

    The shop's figures sum *distinct* quantities and amounts; ``corrected``
    sums every line and return once.
    """
    lines = _customer_lines(shop)
    # One line of each order is marked, so that counting orders needs no distinct aggregate of its own.
    in_order = F.row_number().over(Window.partitionBy("order_id").orderBy("order_id"))
    marked = lines.select("customer_id", "product_id", "quantity", amount().alias("money"), (in_order == 1).cast("int").alias("first_line"))
    if corrected:
        product_count, item_count, money = F.count_distinct("product_id"), F.sum("quantity"), F.sum("money")
    else:
        # Several distinct aggregates would shuffle a copy of every line for each.  A customer's
        # lines are brought together once instead, and the first line with each value is marked there.
        marked = marked.repartition("customer_id")
        for value in ("product_id", "quantity", "money"):
            nth = F.row_number().over(Window.partitionBy("customer_id", value).orderBy(value))
            marked = marked.withColumn(f"new_{value}", F.when(nth == 1, F.col(value)))
        product_count, item_count, money = F.count("new_product_id"), F.sum("new_quantity"), F.sum("new_money")
    line_stats = marked.groupBy("customer_id").agg(
        product_count.alias("ordered_product_count"),
        item_count.cast("long").alias("ordered_item_count"),
        money.alias("total_money"),
        (F.sum("money") / F.sum("first_line")).alias("avg_money"))
    returned = _returns_by_buyer(shop, lines)
    return_qty = F.sum("quantity") if corrected else F.sum_distinct("quantity")
    return_stats = returned.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("return_count"),
        return_qty.cast("long").alias("returned_items_count"))
    order_counts = shop.orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    return (shop.customers.select(F.col("id").alias("customer_id"))
            .join(order_counts, "customer_id", "left")
            .join(line_stats, "customer_id", "left")
            .join(return_stats, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
                    F.coalesce("return_count", F.lit(0)).cast("long").alias("return_count"),
                    F.coalesce("ordered_product_count", F.lit(0)).cast("long").alias("ordered_product_count"),
                    "ordered_item_count", "returned_items_count", "total_money", "avg_money"))


def customer_stats_approx(shop: Shop, lg_config_k: int = 14) -> DataFrame:
    """Per customer orders, returns and distinct products, for very large histories.

    Order and return counts are plain counts (exact, one partial
    aggregation each).  The distinct product count is a DataSketches HLL
    sketch merged map-side, which avoids the (customer, product) shuffle an
    exact distinct count needs.  Small sets stay in the sketch's exact
    coupon mode; with ``lg_config_k=14`` larger ones have a relative
    standard error of about 0.8%, so a 5% error is beyond six sigma.
    """
    lines = _customer_lines(shop)
    products = lines.groupBy("customer_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_config_k)).alias("products"))
    returns = (shop.returns.select(F.col("order_item_id").alias("line_id"))
               .join(lines.select("line_id", "customer_id"), "line_id")
               .groupBy("customer_id").agg(F.count(F.lit(1)).alias("returns")))
    orders = shop.orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return (shop.customers.select(F.col("id").alias("customer_id"))
            .join(orders, "customer_id", "left").join(returns, "customer_id", "left")
            .join(products, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("orders", F.lit(0)).cast("double").alias("orders"),
                    F.coalesce("returns", F.lit(0)).cast("double").alias("returns"),
                    F.coalesce("products", F.lit(0)).cast("double").alias("products")))


def category_stats(shop: Shop, corrected: bool = False) -> DataFrame:
    """Per stored category: orders, returns, units ordered and returned, money.

    The shop joins returns on the *order*, so each line counts once per
    return of its order (any category).  Instead of materialising that
    fan-out, returns are aggregated per order to a count ``k`` and quantity
    ``q`` and each line is weighted by ``w = max(k, 1)``.  ``corrected``
    joins returns to their own line and counts distinct orders.
    """
    lines = shop.order_items.select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity", "price")
    categories = (shop.products.where(F.col("category_id").isNotNull())
                  .select(F.col("id").alias("product_id"), "category_id"))
    if corrected:
        rets = shop.returns.groupBy("order_item_id").agg(
            F.count(F.lit(1)).alias("k"), F.sum("quantity").alias("q"))
        lines = lines.join(categories, "product_id")
        joined = lines.join(rets, lines["line_id"] == rets["order_item_id"], "left")
        stats = joined.groupBy("category_id").agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum(F.coalesce("k", F.lit(0))).alias("return_count"),
            F.sum("quantity").alias("ordered_item_count"),
            F.sum("q").alias("returned_items_count"),
            F.sum(amount()).alias("total_money"))
    else:
        rets = shop.returns.groupBy(F.col("order_id").alias("r_order_id")).agg(
            F.count(F.lit(1)).alias("k"), F.sum("quantity").alias("q"))
        # Orders first, then sums per product: lines stored by order are not shuffled, and products meet their sums only.
        weighted = (lines.join(rets, lines["order_id"] == rets["r_order_id"], "left")
                    .withColumn("w", F.greatest(F.coalesce("k", F.lit(0)), F.lit(1))))
        sums = weighted.groupBy("product_id").agg(
            F.sum("w").alias("order_count"),
            F.sum(F.coalesce("k", F.lit(0))).alias("return_count"),
            F.sum(F.col("w") * F.col("quantity")).alias("ordered_item_count"),
            F.sum("q").alias("returned_items_count"),
            F.sum(F.col("w") * amount()).alias("total_money"))
        stats = sums.join(categories, "product_id").groupBy("category_id").agg(
            *[F.sum(c).alias(c) for c in sums.columns if c != "product_id"])
    return (shop.categories.select(F.col("id").alias("category_id"))
            .join(stats, "category_id", "left")
            .select("category_id",
                    F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
                    F.coalesce("return_count", F.lit(0)).cast("long").alias("return_count"),
                    F.col("ordered_item_count").cast("long").alias("ordered_item_count"),
                    F.col("returned_items_count").cast("long").alias("returned_items_count"),
                    "total_money"))


def _sales(shop: Shop, bucket, name: str, where=None) -> DataFrame:
    orders = shop.orders if where is None else shop.orders.where(where)
    return (_lines_per_order(shop)
            .join(orders.select(F.col("id").alias("order_id"), "creation_time"), "order_id")
            .groupBy(bucket.alias(name))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("money").alias("total_money"))
            .select(name, F.col("order_count").cast("long").alias("order_count"), "total_money"))


def sales_by_month(shop: Shop, as_of: datetime | str | None = None) -> DataFrame:
    """Orders with lines and their money per month.

    Without ``as_of``: month numbers 1-12 over all history, years merged, as
    the shop reports.  With ``as_of``: calendar months ``yyyy-MM`` in the
    year up to ``as_of``.
    """
    if as_of is None:
        return _sales(shop, F.month("creation_time"), "month")
    return _sales(shop, F.date_format("creation_time", "yyyy-MM"), "month",
                  in_window("creation_time", as_of, "1 YEAR"))


def sales_by_day(shop: Shop, as_of: datetime | str | None = None) -> DataFrame:
    """Orders with lines and their money per day.

    Without ``as_of``: day of month 1-31 over all history, as the shop
    reports.  With ``as_of``: calendar dates in the month up to ``as_of``.
    """
    if as_of is None:
        return _sales(shop, F.dayofmonth("creation_time"), "day")
    return _sales(shop, F.to_date("creation_time"), "day",
                  in_window("creation_time", as_of, "1 MONTH"))


# Reference SQL (DuckDB, over the stored tables as views) for the statistics.
ORDER_TOTALS_SQL = """
SELECT o.id AS order_id, COALESCE(SUM(i.price * i.quantity), 0) AS total,
       CAST(COUNT(i.id) AS BIGINT) AS line_count
FROM shop_orders o LEFT JOIN shop_order_items i ON i.order_id = o.id
GROUP BY o.id
"""

MANAGER_LOAD_SQL = """
SELECT m.id AS manager_id, CAST(COUNT(o.id) AS BIGINT) AS order_count
FROM shop_managers m LEFT JOIN shop_orders o ON o.manager_id = m.id
GROUP BY m.id
"""

_TOP_CUSTOMERS_TEMPLATE = """
WITH agg AS (
  SELECT c.id, c.first_name, c.last_name, c.email, c.phone_number,
         CAST(COUNT(i.id) AS BIGINT) AS order_items, SUM(i.price * i.quantity) AS total_money
  FROM shop_customers c
  JOIN shop_orders o ON o.customer_id = c.id
  JOIN shop_order_items i ON i.order_id = o.id
  {where}
  GROUP BY c.id, c.first_name, c.last_name, c.email, c.phone_number)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY order_items DESC, total_money DESC, id) AS INTEGER) AS rank,
       id, first_name, last_name, email, phone_number, order_items, total_money
FROM agg ORDER BY order_items DESC, total_money DESC, id LIMIT 100
"""
TOP_CUSTOMERS_SQL = _TOP_CUSTOMERS_TEMPLATE.format(where="")
TOP_CUSTOMERS_LAST_YEAR_SQL = _TOP_CUSTOMERS_TEMPLATE.format(
    where="WHERE o.creation_time > TIMESTAMP '2026-01-01 00:00:00' "
          "AND o.creation_time <= TIMESTAMP '2027-01-01 00:00:00'")

CUSTOMER_STATS_SQL = """
SELECT c.id AS customer_id,
       CAST(COUNT(DISTINCT o.id) AS BIGINT) AS order_count,
       CAST(COUNT(DISTINCT r.id) AS BIGINT) AS return_count,
       CAST(COUNT(DISTINCT i.product_id) AS BIGINT) AS ordered_product_count,
       CAST(SUM(DISTINCT i.quantity) AS BIGINT) AS ordered_item_count,
       CAST(SUM(DISTINCT r.quantity) AS BIGINT) AS returned_items_count,
       SUM(DISTINCT i.price * i.quantity) AS total_money,
       (SELECT AVG(t) FROM (SELECT SUM(i2.price * i2.quantity) AS t
                            FROM shop_order_items i2 JOIN shop_orders o2 ON o2.id = i2.order_id
                            WHERE o2.customer_id = c.id GROUP BY i2.order_id)) AS avg_money
FROM shop_customers c
LEFT JOIN shop_orders o ON o.customer_id = c.id
LEFT JOIN shop_order_items i ON i.order_id = o.id
LEFT JOIN shop_returns r ON r.order_item_id = i.id
GROUP BY c.id
"""

CUSTOMER_STATS_PLAIN_SQL = """
WITH lines AS (
  SELECT o.customer_id, i.id, i.order_id, i.product_id, i.quantity, i.price * i.quantity AS money
  FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id),
l AS (SELECT customer_id, COUNT(DISTINCT product_id) AS pc, SUM(quantity) AS q, SUM(money) AS m,
             SUM(money) / COUNT(DISTINCT order_id) AS a FROM lines GROUP BY customer_id),
r AS (SELECT lines.customer_id, COUNT(*) AS rc, SUM(r.quantity) AS rq
      FROM shop_returns r JOIN lines ON lines.id = r.order_item_id GROUP BY lines.customer_id),
oc AS (SELECT customer_id, COUNT(*) AS n FROM shop_orders GROUP BY customer_id)
SELECT c.id AS customer_id, CAST(COALESCE(oc.n, 0) AS BIGINT) AS order_count,
       CAST(COALESCE(r.rc, 0) AS BIGINT) AS return_count,
       CAST(COALESCE(l.pc, 0) AS BIGINT) AS ordered_product_count,
       CAST(l.q AS BIGINT) AS ordered_item_count, CAST(r.rq AS BIGINT) AS returned_items_count,
       l.m AS total_money, l.a AS avg_money
FROM shop_customers c LEFT JOIN oc ON oc.customer_id = c.id
LEFT JOIN l ON l.customer_id = c.id LEFT JOIN r ON r.customer_id = c.id
"""

CATEGORY_STATS_SQL = """
SELECT c.id AS category_id, CAST(COUNT(o.id) AS BIGINT) AS order_count,
       CAST(COUNT(r.id) AS BIGINT) AS return_count,
       CAST(SUM(i.quantity) AS BIGINT) AS ordered_item_count,
       CAST(SUM(r.quantity) AS BIGINT) AS returned_items_count,
       SUM(i.price * i.quantity) AS total_money
FROM shop_categories c
LEFT JOIN shop_products p ON p.category_id = c.id
LEFT JOIN shop_order_items i ON i.product_id = p.id
LEFT JOIN shop_orders o ON o.id = i.order_id
LEFT JOIN shop_returns r ON r.order_id = o.id
GROUP BY c.id
"""

CATEGORY_STATS_PLAIN_SQL = """
SELECT c.id AS category_id, CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS order_count,
       CAST(COUNT(r.id) AS BIGINT) AS return_count,
       CAST(SUM(i.quantity) AS BIGINT) AS ordered_item_count,
       CAST(SUM(r.quantity) AS BIGINT) AS returned_items_count,
       SUM(i.price * i.quantity) AS total_money
FROM shop_categories c
LEFT JOIN shop_products p ON p.category_id = c.id
LEFT JOIN shop_order_items i ON i.product_id = p.id
LEFT JOIN shop_returns r ON r.order_item_id = i.id
GROUP BY c.id
"""

_SALES_TEMPLATE = """
SELECT {bucket} AS {name}, CAST(COUNT(DISTINCT o.id) AS BIGINT) AS order_count,
       SUM(i.price * i.quantity) AS total_money
FROM shop_orders o JOIN shop_order_items i ON i.order_id = o.id
{where}
GROUP BY 1
"""
SALES_BY_MONTH_SQL = _SALES_TEMPLATE.format(bucket="CAST(month(o.creation_time) AS INTEGER)",
                                            name="month", where="")
SALES_BY_CALENDAR_MONTH_SQL = _SALES_TEMPLATE.format(
    bucket="strftime(o.creation_time, '%Y-%m')", name="month",
    where="WHERE o.creation_time > TIMESTAMP '2026-01-01' AND o.creation_time <= TIMESTAMP '2027-01-01'")
SALES_BY_DAY_SQL = _SALES_TEMPLATE.format(bucket="CAST(day(o.creation_time) AS INTEGER)",
                                          name="day", where="")
SALES_BY_DATE_SQL = _SALES_TEMPLATE.format(
    bucket="CAST(o.creation_time AS DATE)", name="day",
    where="WHERE o.creation_time > TIMESTAMP '2026-12-01' AND o.creation_time <= TIMESTAMP '2027-01-01'")
