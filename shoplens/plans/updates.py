"""Managers' statistics kept up to date without recounting all history.

New orders and returns change what their own orders contribute to a figure and
nothing else.  So the orders they touch are evaluated as they were and as they
are now, and the difference goes into the stored tables.  Figures over
*distinct* values do not add up; they are worked out anew, but only for the
customers concerned.

Stored tables are not rewritten: each update writes the rows that changed, and
``current_statistics`` lets the latest version of a row win.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators import reports, stats
from shoplens.plans.jobs import write_tables
from shoplens.session import plain_unions, stored
from shoplens.sources.tables import Shop

#: Each statistic and its key.
STATISTICS: dict[str, tuple[Callable[[Shop], DataFrame], str]] = {
    "customer_stats": (stats.customer_stats, "customer_id"),
    "category_stats": (stats.category_stats, "category_id"),
    "sales_by_month": (stats.sales_by_month, "month"),
    "sales_by_day": (stats.sales_by_day, "day"),
    "product_report": (reports.product_report, "id"),
    "manager_load": (stats.manager_load, "manager_id"),
}
#: Figures that are sums over orders; all other columns of a row are taken as they are now.
SUMS = {
    "category_stats": ("order_count", "return_count", "ordered_item_count", "returned_items_count", "total_money"),
    "sales_by_month": ("order_count", "total_money"),
    "sales_by_day": ("order_count", "total_money"),
    "product_report": ("order_count", "order_item_count"),
    "manager_load": ("order_count",),
}


def write_statistics(shop: Shop, out_dir: str) -> None:
    """Write all statistics as they stand."""
    write_tables({name: build(shop) for name, (build, _) in STATISTICS.items()}, out_dir)


def current_statistics(spark, name: str, folders: Iterable[str]) -> DataFrame:
    """One statistic from the folder it was first written to and those of later updates, in order."""
    key = STATISTICS[name][1]
    tables = [spark.read.parquet(os.path.join(folder, name)) for folder in folders]
    return reduce(lambda old, new: old.join(new, key, "left_anti").unionByName(new), tables)


def _same(old: Column, new: Column, kind: str) -> Column:
    """Equal but for rounding noise; two nulls are equal."""
    if kind != "double":
        return old.eqNullSafe(new)
    near = F.abs(old - new) <= 1e-9 * F.greatest(F.abs(old), F.abs(new), F.lit(1.0))
    return old.eqNullSafe(new) | F.coalesce(near, F.lit(False))


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows of ``after`` that are new or differ from ``before`` in any value."""
    old = before.select(*[F.col(c).alias(f"old_{c}") for c in before.columns])
    same = reduce(Column.__and__, [_same(F.col(f"old_{c}"), F.col(c), t) for c, t in after.dtypes])
    return after.join(old, F.col(key) == F.col(f"old_{key}"), "left").where(F.col(f"old_{key}").isNull() | ~same).select(after.columns)


def _orders_only(shop: Shop, orders: DataFrame) -> Shop:
    """The shop as if only ``orders(order_id)`` had been placed."""
    kept = {"orders": shop.orders.join(orders.withColumnRenamed("order_id", "id"), "id", "left_semi")}
    kept |= {t: getattr(shop, t).join(orders, "order_id", "left_semi") for t in ("order_items", "returns")}
    return shop.with_tables(**kept)


def _kept(shop: Shop) -> Shop:
    """The shop with its orders, lines and returns stored, since every statistic reads them."""
    return shop.with_tables(**{t: stored(getattr(shop, t), t) for t in ("orders", "order_items", "returns")})


def _moved(before: DataFrame, old: DataFrame, new: DataFrame, key: str, sums: tuple[str, ...]) -> DataFrame:
    """``before`` with the sums of ``old`` taken out and those of ``new`` put in; null stays null where nothing counts."""
    def part(table: DataFrame, prefix: str) -> DataFrame:
        return table.select(F.col(key).alias(f"{prefix}key"), *[F.col(c).alias(f"{prefix}{c}") for c in table.columns if c != key])

    both = (new.select(key, *[F.col(c).alias(f"new_{c}") for c in new.columns if c != key])
            .join(part(before, "was_"), F.col(key) == F.col("was_key"), "left").join(part(old, "old_"), F.col(key) == F.col("old_key"), "left"))

    def moved(column: str) -> Column:
        was, gone, come = (F.col(f"{prefix}_{column}") for prefix in ("was", "old", "new"))
        total = F.coalesce(was, F.lit(0)) - F.coalesce(gone, F.lit(0)) + F.coalesce(come, F.lit(0))
        return F.when(was.isNotNull() | come.isNotNull(), total).cast(before.schema[column].dataType).alias(column)

    return both.select(*[F.col(key) if c == key else moved(c) if c in sums else F.col(f"new_{c}").alias(c) for c in before.columns])


def _write_changes(before: Shop, after: Shop, folders: list[str], out_dir: str) -> None:
    new_orders = after.orders.select(F.col("id").alias("order_id")).join(
        before.orders.select(F.col("id").alias("order_id")), "order_id", "left_anti")
    new_returns = after.returns.join(before.returns.select("id"), "id", "left_anti")
    touched = stored(new_orders.unionByName(new_returns.select("order_id")).distinct(), "touched-orders")
    old_part, new_part = _kept(_orders_only(before, touched)), _kept(_orders_only(after, touched))

    # Distinct values do not add up: customers of touched orders, and new ones, are counted anew.
    ids = stored(new_part.orders.select("customer_id").unionByName(
        after.customers.select(F.col("id").alias("customer_id")).join(before.customers.select(F.col("id").alias("customer_id")), "customer_id", "left_anti"))
        .distinct(), "touched-customers")
    theirs = after.orders.join(ids, "customer_id", "left_semi").select(F.col("id").alias("order_id"))
    theirs = stored(theirs, "orders-of-touched-customers")
    buyers = _orders_only(after, theirs)
    # A return counts for the buyer of its line, even if it names another order.
    lines = after.order_items.select("order_id", F.col("id").alias("order_item_id"))
    astray = after.returns.join(lines, ["order_id", "order_item_id"], "left_anti").join(theirs, "order_id", "left_anti")
    buyers = buyers.with_tables(returns=buyers.returns.unionByName(stored(astray, "returns").select(buyers.returns.columns)),
                                customers=after.customers.join(ids.withColumnRenamed("customer_id", "id"), "id", "left_semi"))
    for name, (build, key) in STATISTICS.items():
        stood = current_statistics(before.orders.sparkSession, name, folders)
        now = build(buyers) if name == "customer_stats" else _moved(stood, build(old_part), build(new_part), key, SUMS[name])
        changed_rows(stood, now, key).write.mode("errorifexists").parquet(os.path.join(out_dir, name))


def update_statistics(before: Shop, after: Shop, folders: list[str], out_dir: str) -> DataFrame:
    """Write to ``out_dir`` the rows of all statistics that differ between two states of the shop.

    ``after`` is ``before`` with new customers, orders, lines, returns and
    stock.  ``folders`` hold the statistics of ``before``.  Returns ``name``,
    ``rows`` of the updated table and ``rows_changed``.
    """
    with plain_unions(before.orders.sparkSession):
        _write_changes(before, after, folders, out_dir)
    spark, counts = before.orders.sparkSession, None
    for name in STATISTICS:
        one = (current_statistics(spark, name, [*folders, out_dir]).agg(F.count("*").alias("rows"))
               .join(spark.read.parquet(os.path.join(out_dir, name)).agg(F.count("*").alias("rows_changed")))
               .select(F.lit(name).alias("name"), "rows", "rows_changed"))
        counts = one if counts is None else counts.unionByName(one)
    return counts
