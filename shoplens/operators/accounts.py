"""Customer accounts that belong together, since every changed detail opens a new one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.groups import linked_groups
from shoplens.operators.stats import order_totals
from shoplens.session import stored
from shoplens.sources.tables import Shop


def account_groups(customers: DataFrame) -> DataFrame:
    """``(id, group_id)``: the lowest id that each account can be linked to.

    Accounts are linked by an equal email, without case and surrounding
    blanks, or by an equal phone number above 0.
    """
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    contacts = F.array(F.when(email != "", F.concat(F.lit("email "), email)),
                       F.when(F.col("phone_number") > 0, F.concat(F.lit("phone "), F.col("phone_number").cast("string"))))
    groups = linked_groups(customers.select("id", F.explode(F.array_compact(contacts)).alias("key")))
    return customers.select("id").join(groups, "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))


def link_customer_accounts(shop: Shop) -> DataFrame:
    """Per stored customer: its group, and the accounts, orders and money of the whole group."""
    groups = stored(account_groups(shop.customers), "account-groups")
    totals = order_totals(shop).select(F.col("order_id").alias("id"), "total")
    spent = (shop.orders.select("id", "customer_id").join(totals, "id").groupBy(F.col("customer_id").alias("id"))
             .agg(F.count("*").alias("orders"), F.sum("total").alias("money")))
    sums = groups.join(spent, "id", "left").groupBy("group_id").agg(
        F.count("*").alias("accounts"), F.coalesce(F.sum("orders"), F.lit(0)).alias("group_orders"),
        F.coalesce(F.sum("money"), F.lit(0.0)).alias("group_money"))
    return groups.join(sums, "group_id").select("id", "group_id", "accounts", "group_orders", "group_money")
