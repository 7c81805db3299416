"""How many units of every product will sell next, so that stock can be reordered in time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.tables import Shop


def forecast_demand(shop: Shop, first_start: date, periods: int, days: int = 28, history: int = 26, weight: float = 0.25) -> DataFrame:
    """Forecast the units of every product for ``periods`` periods of ``days`` days from ``first_start`` on.

    A forecast is the mean of the ``history`` periods before, the last one
    weighing ``weight`` and each earlier one less by that share.  Steady
    sellers keep their level and new trends show within a few periods, while
    the chance sales of a single period hardly count.  Later orders never
    matter.  Returns ``start``, ``product_id``, ``units`` and what was
    ``sold``, null for the last period, which lies ahead.
    """
    earliest = first_start - timedelta(days=days * history)
    period = F.floor(F.datediff("creation_time", F.lit(first_start)) / days).cast("int")
    orders = (shop.orders.where((F.col("creation_time") >= F.lit(earliest)) & (F.col("creation_time") < F.lit(first_start + timedelta(days=days * (periods - 1)))))
              .select(F.col("id").alias("order_id"), period.alias("period")))
    sold = (shop.order_items.join(orders, "order_id").groupBy("product_id", "period").agg(F.sum("quantity").alias("sold")))
    whole = sum((1 - weight) ** age for age in range(history))
    # What is sold in a period counts in the forecasts of the periods after it.
    start = F.explode(F.sequence(F.greatest(F.col("period") + 1, F.lit(0)), F.least(F.col("period") + history, F.lit(periods - 1))))
    share = F.pow(F.lit(1 - weight), F.col("start") - F.col("period") - 1) / whole
    level = (sold.where(F.col("period") < periods - 1).select("product_id", "period", "sold", start.alias("start"))
             .groupBy("product_id", "start").agg(F.sum(F.col("sold") * share).alias("units")))
    every = shop.products.select(F.col("id").alias("product_id"), F.explode(F.sequence(F.lit(0), F.lit(periods - 1))).alias("start"))
    actual = sold.select("product_id", F.col("period").alias("start"), "sold")
    return (every.join(level, ["product_id", "start"], "left").join(actual, ["product_id", "start"], "left")
            .select(F.date_add(F.lit(first_start), F.col("start") * days).alias("start"), "product_id",
                    F.greatest(F.coalesce("units", F.lit(0.0)), F.lit(0.0)).alias("units"),
                    F.when(F.col("start") < periods - 1, F.coalesce("sold", F.lit(0))).alias("sold")))
