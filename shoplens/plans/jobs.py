"""Batch jobs that write new rows, snapshots, rejects and report tables.

A job never writes over its input.  Each run writes to a fresh folder.  Jobs
that only add rows write those alone, under ``added``; ``after_runs`` shows
the stored rows and the additions of finished runs as one shop.  A stopped run
is left out and its log run again; a finished run is named to the next one,
which skips the requests that it has dealt with.  So each takes effect once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import changes, fulfilment, pricing, reports, stats
from shoplens.session import materialize
from shoplens.sources.tables import TABLE_FILES, TABLE_SCHEMAS, Shop, struct_type
from shoplens.streaming.common import read_written


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each DataFrame as parquet under ``out_dir/<name>``; returns the paths."""
    paths = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, TABLE_FILES.get(name, name))
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def written(tables: dict[str, DataFrame], out_dir: str, result: str) -> DataFrame:
    """Write a job's tables into its run folder and return one of them, read back."""
    paths = write_tables(tables, out_dir)
    return tables[result].sparkSession.read.parquet(paths[result])


def write_added(rows: dict[str, DataFrame], out_dir: str) -> None:
    """Write rows that are new in stored tables."""
    write_tables(rows, os.path.join(out_dir, "added"))


def added_rows(spark: SparkSession, run: str) -> dict[str, DataFrame]:
    """The rows that a finished run added, by table."""
    found = {name: read_written(spark, os.path.join(run, "added", TABLE_FILES[name]), struct_type(columns))
             for name, columns in TABLE_SCHEMAS.items()}
    return {name: rows for name, rows in found.items() if rows is not None}


def after_runs(shop: Shop, runs: Iterable[str]) -> Shop:
    """The shop with the rows that finished runs added, and with the products as the last of them left these."""
    spark = shop.orders.sparkSession
    for run in runs:
        for name, added in added_rows(spark, run).items():
            table = getattr(shop, name)
            shop = shop.with_tables(**{name: table.unionByName(added.select(table.columns))})
        products = read_written(spark, os.path.join(run, TABLE_FILES["products"]), struct_type(TABLE_SCHEMAS["products"]))
        shop = shop if products is None else shop.with_tables(products=products)
    return shop


def _not_done(log: DataFrame, runs: Iterable[str], results: str) -> DataFrame:
    """Requests of a log that no finished run has dealt with."""
    for run in runs:
        done = read_written(log.sparkSession, os.path.join(run, results), "seq long")
        log = log if done is None else log.join(done, "seq", "left_anti")
    return log


def run_place_orders(shop: Shop, log: DataFrame, out_dir: str, earlier: Iterable[str] = ()) -> DataFrame:
    """Place the logged orders; write new orders, lines and customers, the products' stock and the rejects.

    ``earlier`` names finished runs on the same stored tables: their rows
    count, and their requests are skipped.  Returns the result per request,
    which is written last and so marks a finished run.
    """
    placed = fulfilment.place_orders(after_runs(shop, earlier), _not_done(log, earlier, "order_results"))
    write_added({"orders": placed.new_orders, "order_items": placed.new_order_items, "customers": placed.new_customers}, out_dir)
    return written({"products": placed.products, "order_rejects": placed.rejects, "order_results": placed.result}, out_dir, "order_results")


def run_record_returns(shop: Shop, log: DataFrame, out_dir: str, earlier: Iterable[str] = ()) -> DataFrame:
    """Record the logged returns; write new returns, rejects and the result per request, as ``run_place_orders`` does."""
    done = fulfilment.record_returns(after_runs(shop, earlier), _not_done(log, earlier, "return_results"))
    write_added({"returns": done.new_returns}, out_dir)
    return written({"return_rejects": done.rejects, "return_results": done.result}, out_dir, "return_results")


STATISTICS = ("customer_stats", "category_stats", "sales_by_month", "sales_by_day", "top_customers",
              "product_report", "price_recommendations")


def statistics_tables(shop: Shop) -> dict[str, DataFrame]:
    """The statistics managers read, in the shop's own (reference) form."""
    return {
        "customer_stats": stats.customer_stats(shop),
        "category_stats": stats.category_stats(shop),
        "sales_by_month": stats.sales_by_month(shop),
        "sales_by_day": stats.sales_by_day(shop),
        "top_customers": stats.top_customers(shop),
        "product_report": reports.product_report(shop),
        "price_recommendations": pricing.price_recommendations(shop),
    }


def refresh_statistics(shop: Shop, root: str, run_id: str) -> DataFrame:
    """Write every statistics table under ``root/runs/<run_id>``, then publish the run.

    Readers follow ``root/current`` (a one-line text table naming the run),
    which is replaced only after all tables are written, so they never see
    a half-refreshed set.  Returns ``(name, rows)`` counted from the
    written tables.
    """
    spark = shop.orders.sparkSession
    run_dir = os.path.join(root, "runs", run_id)
    paths = write_tables(statistics_tables(shop), run_dir)
    spark.createDataFrame([(run_dir,)], "path string").coalesce(1).write.mode("overwrite").text(
        os.path.join(root, "current"))
    out = None
    for name in STATISTICS:
        row = spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("name"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


def run_change_requests(shop: Shop, log: DataFrame, out_dir: str) -> DataFrame:
    """Validate the change log; write typed records per entity and the rejected requests."""
    validated = materialize(changes.validate_change_requests(log, shop.managers, shop.orders))
    path = os.path.join(out_dir, "validated")
    validated.drop("__body").write.mode("errorifexists").parquet(path)
    for entity in changes.FIELDS:
        changes.typed_change_records(validated, entity).write.mode("errorifexists").parquet(
            os.path.join(out_dir, "records", entity))
    (validated.where(~F.col("valid")).select("seq", "received_at", "reason", "body")
     .write.mode("errorifexists").parquet(os.path.join(out_dir, "rejects")))
    return shop.orders.sparkSession.read.parquet(path).select(
        "seq", "entity", "action", "target_id", "char_id", "valid", "reason")
