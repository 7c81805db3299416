"""Customers by the month that won them: how many come back, and what they spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.stats import order_totals
from shoplens.sources.tables import Shop


def customer_cohorts(shop: Shop) -> DataFrame:
    """Per month of first orders and month since: customers won, how many were active then, and their money.

    Orders in any status count, with or without lines.  Every cohort has a
    row for each month up to the latest order, zeros included.
    """
    totals = order_totals(shop).select(F.col("order_id").alias("id"), "total")
    # A customer with very many orders has one row a month from here on.
    monthly = (shop.orders.join(totals, "id").groupBy("customer_id", F.trunc("creation_time", "month").alias("month"))
               .agg(F.sum("total").alias("money")))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    later = F.months_between("month", "cohort").cast("int")
    seen = (monthly.join(first, "customer_id").groupBy("cohort", later.alias("months_later"))
            .agg(F.count("*").alias("active"), F.sum("money").alias("money")))
    last = shop.orders.agg(F.trunc(F.max("creation_time"), "month").alias("last")).select("last").scalar()
    months = F.sequence(F.lit(0), F.months_between(last, F.col("cohort")).cast("int"))
    every = (first.groupBy("cohort").agg(F.count("*").alias("customers"))
             .select("cohort", "customers", F.explode(months).alias("months_later")))
    return every.join(seen, ["cohort", "months_later"], "left").select(
        "cohort", "months_later", "customers", F.coalesce("active", F.lit(0)).alias("active"), F.coalesce("money", F.lit(0.0)).alias("money"))


CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT id, customer_id, CAST(date_trunc('month', creation_time) AS DATE) AS month FROM shop_orders),
f AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY 1),
t AS (SELECT order_id, sum(price * quantity) AS money FROM shop_order_items GROUP BY 1),
e AS (SELECT cohort, count(*) AS customers,
             unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM o)) + 1)) AS months_later FROM f GROUP BY 1)
SELECT e.cohort, CAST(e.months_later AS INTEGER) AS months_later, e.customers, count(DISTINCT o.customer_id) AS active,
       coalesce(sum(t.money), 0) AS money
FROM e LEFT JOIN (o JOIN f USING (customer_id)) ON f.cohort = e.cohort AND date_diff('month', f.cohort, o.month) = e.months_later
LEFT JOIN t ON t.order_id = o.id GROUP BY ALL
"""
