"""Orders, lines and returns stored by month of the order, in buckets of order ids.

Statistics over a time window then read only the files of its months, and
joins on the order id need no shuffle: equal buckets of the three tables hold
the same orders.  A line or return belongs to the month of its order, however
late it came, and to no month if its order is not stored.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.expressions import ts_literal
from shoplens.session import checkpoint_dir
from shoplens.sources.tables import TABLE_FILES, TABLE_SCHEMAS, Shop

#: Each stored table and its column with the order's id.
ORDER_ID = {"orders": "id", "order_items": "order_id", "returns": "order_id"}


#: Rows of a table that one bucket holds at most, on average; one task sorts a bucket.
BUCKET_ROWS = 4_000_000


def _table_name(prefix: str, table: str) -> str:
    return f"{prefix}_{TABLE_FILES[table]}"


def store_history(shop: Shop, root: str, prefix: str, buckets: int | None = None) -> DataFrame:
    """Write the three tables under ``root`` and register them as ``<prefix>_shop_orders`` and so on.

    One task writes one bucket of all months, so every month has at most
    ``buckets`` files per table.  One bucket of a table has to fit a task, so
    by default there are as many as the largest table needs, and 4 or more.
    Returns the rows stored per ``month`` (null: without an order), counted
    from what was written.
    """
    spark = shop.orders.sparkSession
    if buckets is None:
        buckets = max(4, *[-(-getattr(shop, table).count() // BUCKET_ROWS) for table in ORDER_ID])
    month = F.trunc("creation_time", "month")
    months = shop.orders.select(F.col("id").alias("order_id"), month.alias("month"))
    dated = {"orders": shop.orders.withColumn("month", month),
             "order_items": shop.order_items.join(months, "order_id", "left"),
             "returns": shop.returns.join(months, "order_id", "left")}
    counts = None
    for table, rows in dated.items():
        key, name = ORDER_ID[table], _table_name(prefix, table)
        (rows.repartition(buckets, key).write.partitionBy("month").bucketBy(buckets, key).sortBy(key)
         .option("path", os.path.join(root, TABLE_FILES[table])).saveAsTable(name))
        one = spark.table(name).groupBy("month").agg(F.count("*").alias("n")).select(F.lit(table).alias("table"), "month", "n")
        counts = one if counts is None else counts.unionByName(one)
    return counts.groupBy("month").agg(*[
        F.coalesce(F.sum(F.when(F.col("table") == t, F.col("n"))), F.lit(0)).alias(name)
        for t, name in (("orders", "orders"), ("order_items", "lines"), ("returns", "returns"))])


def stored_months(spark: SparkSession, shop: Shop, prefix: str, since: datetime | str | None = None,
                  until: datetime | str | None = None) -> Shop:
    """``shop`` with the stored orders of the months from ``since`` to ``until``, and their lines and returns.

    Without bounds everything stored is there, rows without an order included.
    """
    def read(table: str) -> DataFrame:
        rows = spark.table(_table_name(prefix, table))
        if since is not None:
            rows = rows.where(F.col("month") >= F.trunc(ts_literal(since), "month"))
        if until is not None:
            rows = rows.where(F.col("month") <= F.trunc(ts_literal(until), "month"))
        return rows.select(*[name for name, _ in TABLE_SCHEMAS[table]])

    return shop.with_tables(**{table: read(table) for table in ORDER_ID})


class OrdersKept:
    """Orders, lines and returns stored in buckets of order ids, as they were and with rows that came later.

    Joins on the order id shuffle none of the three.  There are at least as
    many buckets as a shuffle has partitions, so that Spark brings other
    tables to the buckets and not the buckets to them.  Orders keep the
    columns that figures are made of.
    """

    COLUMNS = {table: [name for name, _ in TABLE_SCHEMAS[table]] for table in ORDER_ID} | {
        "orders": ["id", "creation_time", "customer_id", "manager_id"]}

    def __init__(self, shop: Shop) -> None:
        self.spark = shop.orders.sparkSession
        self.root = os.path.join(checkpoint_dir(self.spark), "tables", f"by-order-{uuid.uuid4().hex}")
        self.prefix = os.path.basename(self.root).replace("-", "_")
        self.buckets = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-shop.order_items.count() // BUCKET_ROWS))

    def add(self, tables: dict[str, DataFrame], later: bool) -> None:
        for table, rows in tables.items():
            key = ORDER_ID[table]
            (rows.select(*self.COLUMNS[table]).repartition(self.buckets, key).withColumn("later", F.lit(int(later)))
             .write.mode("append").partitionBy("later").bucketBy(self.buckets, key).sortBy(key).option("compression", "zstd")
             .option("path", os.path.join(self.root, TABLE_FILES[table])).saveAsTable(_table_name(self.prefix, table)))

    def tables(self, later: bool) -> dict[str, DataFrame]:
        """The three tables with or without later rows."""
        kept = {table: self.spark.table(_table_name(self.prefix, table)) for table in ORDER_ID}
        return {table: (rows if later else rows.where("later = 0")).select(self.COLUMNS[table]) for table, rows in kept.items()}


@contextmanager
def kept_by_order(shop: Shop) -> Iterator[OrdersKept]:
    """Store the shop's orders for a job that joins them many times; they are registered as tables while it lasts."""
    spark, key = shop.orders.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition"
    kept, before = OrdersKept(shop), shop.orders.sparkSession.conf.get(key)
    # Joins on the order id and another column can use the buckets, too.
    spark.conf.set(key, "false")
    try:
        kept.add({table: getattr(shop, table) for table in ORDER_ID}, later=False)
        yield kept
    finally:
        spark.conf.set(key, before)
        for table in ORDER_ID:
            spark.sql(f"DROP TABLE IF EXISTS {_table_name(kept.prefix, table)}")  # external: the files stay
