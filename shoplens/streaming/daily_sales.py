"""Sales per calendar date, kept current while orders and lines stream in.

Orders and lines arrive as two file streams in any relative order, and
back-dated orders may arrive long after their day.  Both streams are
unioned into one stream of per-order facts; a streaming aggregation keeps,
per order, its date (once the order is seen), money and line count in the
checkpointed state store.  No watermark is set, because no late order or
line may be dropped.  Each micro-batch then rewrites only the dates whose
orders changed:

* the changed orders' current totals are appended to ``orders_by_day``,
  partitioned by month and batch, since a folder for every date would mean
  a file per date from every task;
* for the changed dates, the latest row per order is aggregated and written
  to ``daily`` under the batch; of each date the latest batch counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.tables import TABLE_SCHEMAS, struct_type
from shoplens.streaming.common import file_stream, read_if_written, run_available, write_delta


def order_facts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One stream of per-order facts from the order and line streams."""
    o = orders.select(F.col("id").alias("order_id"), F.to_date("creation_time").alias("day"),
                      F.lit(None).cast("double").alias("money"), F.lit(0).alias("is_line"))
    li = lines.select("order_id", F.lit(None).cast("date").alias("day"),
                      (F.col("price") * F.col("quantity")).alias("money"), F.lit(1).alias("is_line"))
    return o.unionByName(li)


ORDERS_BY_DAY = "order_id long, day date, money double, lines long, month date, batch_id long"
#: Files that hold one month of one batch, at most.
MONTH_FILES = 4


def _update_days(root: str):
    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        # Written first and read back below, so the streaming state is evaluated once per batch.
        dated = changed.where(F.col("day").isNotNull()).withColumn("month", F.trunc("day", "month"))
        (dated.withColumn("batch_id", F.lit(batch_id)).repartition("month", F.col("order_id") % MONTH_FILES)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month", "batch_id").parquet(os.path.join(root, "orders_by_day")))
        seen = read_if_written(spark, os.path.join(root, "orders_by_day"), ORDERS_BY_DAY)
        days = seen.where(F.col("batch_id") == batch_id).select("month", "day").distinct()
        history = seen.join(days, ["month", "day"], "left_semi")
        latest = history.withColumn("rn", F.row_number().over(
            Window.partitionBy("order_id").orderBy(F.desc("batch_id")))).where("rn = 1")
        daily = (latest.where(F.col("lines") > 0).groupBy("day")
                 .agg(F.count(F.lit(1)).cast("long").alias("order_count"), F.sum("money").alias("total_money")))
        write_delta(daily.repartition(1), root, "daily", batch_id)  # one row per date
    return handle


def run_daily_sales(spark: SparkSession, orders_dir: str, lines_dir: str, root: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every order and line file available now; returns the current daily table."""
    orders = file_stream(spark, orders_dir, "shop_orders", struct_type(TABLE_SCHEMAS["orders"]),
                         max_files_per_trigger)
    lines = file_stream(spark, lines_dir, "shop_order_items", struct_type(TABLE_SCHEMAS["order_items"]),
                        max_files_per_trigger)
    per_order = (order_facts(orders, lines).groupBy("order_id")
                 .agg(F.max("day").alias("day"), F.sum("money").alias("money"),
                      F.sum("is_line").cast("long").alias("lines")))
    writer = per_order.writeStream.outputMode("update").foreachBatch(_update_days(root))
    run_available(writer, os.path.join(root, "_checkpoint"))
    return read_daily(spark, root)


DAILY_SCHEMA = "day date, order_count long, total_money double, batch_id long"


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    """The current daily table; empty until some order with lines has been seen."""
    df = read_if_written(spark, os.path.join(root, "daily"), DAILY_SCHEMA)
    latest = F.max_by(F.struct("order_count", "total_money"), "batch_id").alias("latest")
    return df.groupBy("day").agg(latest).select("day", "latest.order_count", "latest.total_money")
