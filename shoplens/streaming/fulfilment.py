"""Order placement, returns and product changes from request logs read as streams.

Each micro-batch runs the same set-based job as the batch version against
the shop as it stands after all earlier batches.  What a batch has to know of
the past is carried along in small tables, one version per batch: the stock
of each product, the orders of each manager and the highest ids.  They are
worked out from the stored tables once, before the first batch, so no batch
reads the order history for them.

Copies of a seq already handled in any earlier batch are dropped first.
Batches write their output to ``batch_id`` folders with overwrite, so a batch
replayed after a restart starts from the version before it, replaces its own
output, and the final rows equal one uninterrupted run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators import changes, fulfilment
from shoplens.operators.stats import manager_load
from shoplens.session import stored
from shoplens.sources.tables import LOG_SCHEMAS, TABLE_SCHEMAS, read_shop, struct_type
from shoplens.streaming.common import file_stream, read_delta, read_deltas, read_written, run_available, write_delta

ORDER_RESULT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()), T.StructField("customer_id", T.LongType()),
    T.StructField("manager_id", T.LongType()), T.StructField("lines", T.IntegerType()),
    T.StructField("units", T.LongType())])
RETURN_RESULT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()), T.StructField("order_item_id", T.LongType()),
    T.StructField("quantity", T.IntegerType())])
IDS = T.StructType([T.StructField("id", T.LongType())])
SEQS = T.StructType([T.StructField("seq", T.LongType())])
STOCK = "id long, quantity int"
LOADS = "manager_id long, order_count long"
TOPS = "table string, top long"


def _table(name: str) -> T.StructType:
    return struct_type(TABLE_SCHEMAS[name])


def _fresh(batch: DataFrame, root: str, before: int) -> DataFrame:
    """Requests of a batch that no earlier one has dealt with, stored; only files of like seqs are searched."""
    batch = stored(batch, "batch")
    low, high = batch.agg(F.min("seq"), F.max("seq")).first()
    seen = read_deltas(batch.sparkSession, root, "seen", SEQS, before)
    return batch.join(seen.where(F.col("seq").between(low, high)), "seq", "left_anti")


def _version(spark: SparkSession, root: str, name: str, batch_id: int, schema: str) -> DataFrame | None:
    return read_written(spark, os.path.join(root, "state", name, f"batch_id={batch_id}"), schema)


def _keep(tables: dict[str, DataFrame], root: str, batch_id: int) -> None:
    """Write one version of the carried tables; the highest ids come last and mark it as complete."""
    for name, table in tables.items():
        write_delta(table, os.path.join(root, "state"), name, batch_id)


def _tops(spark: SparkSession, root: str, batch_id: int) -> dict[str, int]:
    return {r["table"]: r["top"] for r in _version(spark, root, "tops", batch_id, TOPS).collect()}


def _top_rows(spark: SparkSession, tables: dict[str, DataFrame], least: dict[str, int]) -> DataFrame:
    """The highest id of each table, or what it was before where nothing was added."""
    return spark.createDataFrame([(name, max(table.agg(F.max("id")).first()[0] or 0, least.get(name, 0))) for name, table in tables.items()], TOPS)


def run_place_orders(spark: SparkSession, shop_dir: str, log_dir: str, root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Place orders from the order-request stream; returns all per-seq results so far."""
    base = read_shop(spark, shop_dir)
    if _version(spark, root, "tops", -1, TOPS) is None:
        tables = {t: getattr(base, t) for t in ("orders", "order_items", "customers")}
        _keep({"loads": manager_load(base), "stock": base.products.select("id", "quantity"), "tops": _top_rows(spark, tables, {})}, root, -1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = batch_id - 1
        tops = _tops(spark, root, last)
        carried = fulfilment.Carried(_version(spark, root, "loads", last, LOADS), {t: F.lit(n) for t, n in tops.items()})
        products = base.products.drop("quantity").join(_version(spark, root, "stock", last, STOCK), "id").select(base.products.columns)
        customers = base.customers.unionByName(read_deltas(spark, root, "customers", _table("customers"), batch_id))
        fresh = _fresh(batch, root, batch_id)
        placed = fulfilment.place_orders(base.with_tables(products=products, customers=customers), fresh, carried=carried)
        added = {"orders": placed.new_orders, "order_items": placed.new_order_items, "customers": placed.new_customers}
        for name, rows in ({"results": placed.result, "rejects": placed.rejects, "seen": placed.result.select("seq")} | added).items():
            write_delta(rows, root, name, batch_id)
        written = {name: read_delta(spark, root, name, batch_id, _table(name)) for name in added}
        _keep({"loads": placed.loads, "stock": placed.products.select("id", "quantity"), "tops": _top_rows(spark, written, tops)}, root, batch_id)

    stream = file_stream(spark, log_dir, "order_requests", struct_type(LOG_SCHEMAS["order_requests"]),
                         max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(handle), os.path.join(root, "_checkpoint"))
    return read_deltas(spark, root, "results", ORDER_RESULT)


def run_record_returns(spark: SparkSession, shop_dir: str, log_dir: str, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Record returns from the return-request stream; returns all per-seq results so far."""
    base = read_shop(spark, shop_dir)
    if _version(spark, root, "tops", -1, TOPS) is None:
        _keep({"tops": _top_rows(spark, {"returns": base.returns}, {})}, root, -1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tops = _tops(spark, root, batch_id - 1)
        returns = base.returns.unionByName(read_deltas(spark, root, "returns", _table("returns"), batch_id))
        done = fulfilment.record_returns(base.with_tables(returns=returns), _fresh(batch, root, batch_id), top=F.lit(tops["returns"]))
        for name, rows in {"results": done.result, "returns": done.new_returns, "rejects": done.rejects, "seen": done.result.select("seq")}.items():
            write_delta(rows, root, name, batch_id)
        _keep({"tops": _top_rows(spark, {"returns": read_delta(spark, root, "returns", batch_id, _table("returns"))}, tops)}, root, batch_id)

    stream = file_stream(spark, log_dir, "return_requests", struct_type(LOG_SCHEMAS["return_requests"]),
                         max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(handle), os.path.join(root, "_checkpoint"))
    return read_deltas(spark, root, "results", RETURN_RESULT)


def run_product_changes(spark: SparkSession, shop_dir: str, log_dir: str, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the product table current from the change-log stream; returns the latest snapshot.

    Each batch merges its product requests into the previous batch's
    snapshot and writes the result as that batch's snapshot.  Ids of products
    that the stream created are remembered, as later requests cannot mean
    them; so the result does not depend on where batches are cut.
    """
    base = read_shop(spark, shop_dir)
    schema = _table("products")

    def current(before: int) -> DataFrame:
        versions = read_deltas(spark, root, "version", T.StructType([T.StructField("v", T.LongType())]), before)
        latest = versions.agg(F.max("v")).collect()[0][0]
        if latest is None:
            return base.products
        return spark.read.schema(schema).parquet(os.path.join(root, "products", f"batch_id={latest}"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = stored(_fresh(batch, root, batch_id), "fresh-requests")
        shop = base.with_tables(products=current(batch_id))
        created = read_deltas(spark, root, "created", IDS, batch_id)
        applied = changes.apply_product_changes(shop, fresh, created=created)
        write_delta(applied.table, root, "products", batch_id)
        products = spark.read.schema(schema).parquet(os.path.join(root, "products", f"batch_id={batch_id}"))
        write_delta(products.select("id").join(shop.products, "id", "left_anti"), root, "created", batch_id)
        write_delta(applied.rejects, root, "rejects", batch_id)
        write_delta(fresh.select("seq").distinct(), root, "seen", batch_id)
        write_delta(spark.createDataFrame([(batch_id,)], "v long"), root, "version", batch_id)

    stream = file_stream(spark, log_dir, "change_requests", struct_type(LOG_SCHEMAS["change_requests"]),
                         max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(handle), os.path.join(root, "_checkpoint"))
    return current(1 << 62)
