"""The whole change log, every route in order of arrival, applied to all tables at once.

Requests of one entity depend on others only through deletions: a product
cannot move to a category that is gone, an attribute cannot be set on a
product that is gone, an order cannot be patched once its customer is gone.
Whether a deletion takes effect depends on the actor's rights alone, and ids
given to new rows cannot be named in the same log.  So the moment each id
disappears is known from the log itself.  Every request is checked against
those moments, and the deletions cascade once, at the end.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import changes
from shoplens.session import materialize
from shoplens.sources.tables import TABLE_FILES, Shop


@dataclass(frozen=True)
class Replayed:
    shop: Shop
    rejects: DataFrame


def apply_change_log(shop: Shop, log: DataFrame) -> Replayed:
    """The shop after every request of the log, and the requests it refused with a reason."""
    parsed = materialize(changes.parse_changes(log, shop.managers))
    products = changes.apply_product_changes(shop, log, parsed, whole_log=True)
    attributes = changes.apply_attribute_changes(shop, log, parsed, whole_log=True)
    orders = changes.patch_orders(shop, log, parsed, whole_log=True)
    returns = changes.patch_returns(shop, log, parsed, whole_log=True)
    _, managers = changes.insert_managers(shop, log, parsed)

    patched = shop.with_tables(products=materialize(products.table), product_values=attributes.table,
                               orders=orders.table, returns=returns.table, managers=managers.table)
    categories, in_categories = changes.apply_category_changes(patched, log, parsed)
    characteristics, values = changes.apply_characteristic_changes(patched, log, parsed)
    customers, after = changes.apply_customer_changes(patched, log, parsed)
    after = changes.cascade_product_deletes(
        after.with_tables(categories=categories.table, characteristics=characteristics.table, product_values=values),
        in_categories)

    entities = [products, attributes, orders, returns, managers, categories, characteristics, customers]
    nowhere = parsed.where(~F.coalesce(F.col("entity").isin(*changes.FIELDS), F.lit(False))).select(
        "seq", "received_at", "method", "path", "body", F.lit("unknown_route").alias("reason"))
    return Replayed(after, reduce(DataFrame.unionByName, [e.rejects for e in entities], nowhere))


def tables_to_write(done: Replayed) -> dict[str, DataFrame]:
    return done.shop.tables() | {"rejects": done.rejects}


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rows)`` of every table."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(TABLE_FILES.get(name, name)).alias("table_name"), "rows")
        for name, df in tables.items()])
