"""Demand-based price recommendations.

Per product a daily series ``(day, items, returns)`` is built with one
aggregation over lines, products with too few or constant days are set
aside, and the mean relative day-to-day change of sales and of returns
gives a score that moves the price up or down.

The shop's own figures bucket days by day of year over all history and
match a return to a line by comparing the *return's* id with the line's id;
``corrected=True`` uses calendar dates in the weeks before ``as_of`` and
matches returns through ``order_item_id``, and caps price cuts.

A product's series has at most one entry per bucket (366 days of the year,
or the dates of the window), so collecting it into one array per product is
bounded whatever the sales volume.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import in_window
from shoplens.sources.tables import Shop

BUY_WEIGHT = 1.2
RETURN_WEIGHT = 0.7
DEAD_BAND = 0.25
MAX_STEP = 0.5


def daily_demand(shop: Shop, corrected: bool = False, as_of: datetime | str | None = None,
                 weeks: int = 2) -> DataFrame:
    """``(product_id, day, items, returns)``: lines sold and units returned per product and day."""
    lines = shop.order_items.select(F.col("id").alias("line_id"), "order_id", "product_id")
    orders = shop.orders
    if corrected:
        if as_of is None:
            raise ValueError("corrected demand needs as_of")
        orders = orders.where(in_window("creation_time", as_of, f"{7 * weeks} DAYS"))
        day = F.to_date("creation_time")
        rets = shop.returns.groupBy(F.col("order_item_id").alias("r_key")).agg(F.sum("quantity").alias("rq"))
    else:
        day = F.dayofyear("creation_time")
        rets = shop.returns.select(F.col("id").alias("r_key"), F.col("quantity").alias("rq"))
    daily = (lines
             .join(orders.select(F.col("id").alias("order_id"), "creation_time"), "order_id")
             .join(rets, F.col("line_id") == F.col("r_key"), "left")
             .groupBy("product_id", day.alias("day"))
             .agg(F.count(F.lit(1)).alias("items"), F.sum(F.coalesce("rq", F.lit(0))).alias("returns")))
    # Aggregated first, so the product check touches one row per product and day.
    return (daily.join(shop.products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
            .select("product_id", "day", F.col("items").cast("long").alias("items"),
                    F.col("returns").cast("long").alias("returns")))


def positive(values: Column) -> Column:
    """The values above 0, in order, as doubles."""
    return F.filter(values, lambda x: x > 0).cast("array<double>")


def trend(pos: Column) -> Column:
    """Mean of ``(x[i] - x[i-1]) / x[i-1]`` over an array of positive values; 0 if fewer than two.

    Pass the array through :func:`positive` first and as a column reference,
    so it is built once per row.  The changes are formed pairwise with
    ``zip_with`` over two shifted slices (linear in the length) and summed
    left to right in day order, like a plain loop would.
    """
    n = F.size(pos)
    changes = F.zip_with(F.slice(pos, 2, n - 1), F.slice(pos, 1, n - 1), lambda cur, prev: (cur - prev) / prev)
    total = F.aggregate(changes, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n >= 2, total / (n - 1).cast("double")).otherwise(F.lit(0.0))


def demand_scores(daily: DataFrame, keys: tuple[str, ...] = ("product_id",), totals: tuple[str, ...] = ()) -> DataFrame:
    """Per product: ``days``, ``verdict`` (short, flat or eligible), ``buy``, ``ret``, ``coef``.

    ``totals`` are columns to sum per product as well; days without items then
    count for these sums alone.
    """
    entry = F.struct("day", "items", "returns")
    series = daily.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(F.col("items") > 0, entry) if totals else entry)).alias("s"),
        *[F.sum(c).alias(c) for c in totals])
    items = F.transform("s", lambda e: e["items"])
    rets = F.transform("s", lambda e: e["returns"])
    days = F.size("s").cast("long")
    flat = (F.size(F.array_distinct(items)) == 1) & (F.size(F.array_distinct(rets)) == 1)
    verdict = F.when(days < 3, "short").when(flat, "flat").otherwise("eligible")
    staged = series.select(*keys, *totals, days.alias("days"), verdict.alias("verdict"),
                           positive(items).alias("items_pos"), positive(rets).alias("rets_pos"))
    scored = staged.select(*keys, *totals, "days", "verdict", trend(F.col("items_pos")).alias("buy"),
                           (-trend(F.col("rets_pos"))).alias("ret"))
    return scored.withColumn("coef", F.col("buy") * F.lit(BUY_WEIGHT) + F.col("ret") * F.lit(RETURN_WEIGHT))


def demand_eligibility(daily: DataFrame) -> DataFrame:
    return demand_scores(daily).select("product_id", "days", "verdict")


def demand_trend(daily: DataFrame) -> DataFrame:
    return (demand_scores(daily).where(F.col("verdict") == "eligible")
            .select("product_id", "buy", "ret", "coef"))


def _decisions(daily: DataFrame, corrected: bool) -> DataFrame:
    scored = demand_scores(daily).withColumn("coef9", F.round("coef", 9))
    in_band = (F.col("coef9") > -DEAD_BAND) & (F.col("coef9") < DEAD_BAND)
    decision = (F.when(F.col("verdict") != "eligible", F.col("verdict"))
                .when(in_band, "dead_band")
                .when(F.col("coef9") < 0, "down").otherwise("up"))
    if corrected:
        step = F.least(F.abs("coef9") - F.lit(DEAD_BAND), F.lit(MAX_STEP)) / 10
    else:
        step = F.abs(F.least(F.col("coef9") - F.lit(DEAD_BAND), F.lit(MAX_STEP))) / 10
    return scored.select("product_id", decision.alias("decision"), step.alias("step"))


def price_recommendations(shop: Shop, corrected: bool = False, as_of: datetime | str | None = None,
                          weeks: int = 2) -> DataFrame:
    """``(id, model, manufacturer, price, action, recommended_price)`` per recommended product.

    ``price`` is the current catalogue price; the new price is rounded to
    cents half away from zero.  The shop's formula lets cuts exceed the
    price once the score is very negative; ``corrected`` caps them at 5%.
    """
    decided = _decisions(daily_demand(shop, corrected, as_of, weeks), corrected)
    moves = decided.where(F.col("decision").isin("up", "down"))
    sign = F.when(F.col("decision") == "down", F.lit(-1.0)).otherwise(F.lit(1.0))
    return (shop.products.join(moves, F.col("id") == F.col("product_id"))
            .select("id", "model", "manufacturer", "price", F.col("decision").alias("action"),
                    F.round(F.col("price") * (F.lit(1.0) + sign * F.col("step")), 2)
                    .alias("recommended_price")))


def price_summary(shop: Shop, corrected: bool = False, as_of: datetime | str | None = None,
                  weeks: int = 2) -> DataFrame:
    """One row: products analysed, ignored (short, flat or in the dead band), recommended."""
    decided = _decisions(daily_demand(shop, corrected, as_of, weeks), corrected)
    moved = F.col("decision").isin("up", "down")
    return decided.agg(F.count(F.lit(1)).cast("long").alias("total_analyzed"),
                       F.count_if(~moved).cast("long").alias("ignored"),
                       F.count_if(moved).cast("long").alias("recommended"))


def _days_after(first: str, moment: str) -> Column:
    """Days from midnight of ``first`` to ``moment``, rounded up."""
    day = F.to_date(moment)
    return F.datediff(day, F.lit(first).cast("date")) + (F.col(moment) > day.cast("timestamp_ntz")).cast("int")


def price_backtest(shop: Shop, first: str, last: str) -> DataFrame:
    """What the recommender would have advised each week, and what demand did next.

    Cut-offs are the midnights of every seventh day from ``first`` to
    ``last``.  At each one, a product's lines of the 14 days before decide
    the advice (``none``, ``up`` or ``down``); returns count once they have
    arrived.  Returns ``(cut_off, action, products, lines_before,
    lines_after)``, with a row for each action at each cut-off;
    ``lines_after`` are the lines of the same products in the 14 days after.

    A line made in the week before cut-off ``w`` lies before cut-offs ``w``
    and ``w + 1`` and after ``w - 1`` and ``w - 2``.  Lines are therefore
    summed per product, week and day first, and only the sums are repeated.
    """
    orders = shop.orders.select(F.col("id").alias("order_id"), F.to_date("creation_time").alias("day"),
                                F.ceil(_days_after(first, "creation_time") / 7).cast("int").alias("week"))
    returned = (shop.returns.select("order_item_id", "quantity", _days_after(first, "creation_time").alias("after"))
                .groupBy(F.col("order_item_id").alias("id")).agg(F.collect_list(F.struct("after", "quantity")).alias("r")))

    def units_by(week: Column) -> Column:
        return F.sum(F.aggregate(F.filter(F.coalesce("r", F.array()), lambda x: x["after"] <= week * 7),
                                 F.lit(0).cast("long"), lambda total, x: total + x["quantity"]))

    sold = (shop.order_items.select("id", "order_id", "product_id").join(orders, "order_id").join(returned, "id", "left")
            .groupBy("product_id", "week", "day")
            .agg(F.count(F.lit(1)).alias("items"), units_by(F.col("week")).alias("returns"),
                 units_by(F.col("week") + 1).alias("later_returns")))
    none = F.lit(0).cast("long")
    # From here on everything about a product stays in one place.  Rows become four right after the
    # shuffle, so its partitions are counted, which keeps Spark from merging them to full size.
    parts = int(shop.orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    day, any_day = F.col("day"), F.lit(None).cast("date")
    spread = sold.repartition(parts, "product_id").select("product_id", F.inline(F.array(*[
        F.struct((F.col("week") + shift).alias("week"), on.alias("day"), items.alias("items"), returns.alias("returns"), after.alias("after"))
        for shift, on, items, returns, after in (
            (0, day, F.col("items"), F.col("returns"), none), (1, day, F.col("items"), F.col("later_returns"), none),
            (-1, any_day, none, none, F.col("items")), (-2, any_day, none, none, F.col("items")))])))
    daily = (spread.groupBy("product_id", "week", "day")
             .agg(F.sum("items").alias("items"), F.sum("returns").alias("returns"), F.sum("after").alias("after")))
    scores = demand_scores(daily, ("product_id", "week"), totals=("items", "after")).where("days > 0")
    coef = F.round("coef", 9)
    action = (F.when((F.col("verdict") != "eligible") | ((coef > -DEAD_BAND) & (coef < DEAD_BAND)), "none")
              .when(coef < 0, "down").otherwise("up"))
    totals = (scores.groupBy("week", action.alias("action"))
              .agg(F.count(F.lit(1)).alias("products"), F.sum("items").alias("lines_before"),
                   F.sum("after").alias("lines_after")))
    weeks = (date.fromisoformat(last) - date.fromisoformat(first)).days // 7 + 1
    every = shop.orders.sparkSession.range(weeks).select(
        F.col("id").cast("int").alias("week"), F.explode(F.array(*map(F.lit, ("none", "up", "down")))).alias("action"))
    return every.join(totals, ["week", "action"], "left").select(
        F.date_add(F.lit(first).cast("date"), F.col("week") * 7).alias("cut_off"), "action",
        *[F.coalesce(c, none).alias(c) for c in ("products", "lines_before", "lines_after")])


DAILY_DEMAND_SQL = """
SELECT i.product_id, CAST(dayofyear(o.creation_time) AS INTEGER) AS day,
       CAST(COUNT(i.id) AS BIGINT) AS items, CAST(SUM(COALESCE(r.quantity, 0)) AS BIGINT) AS returns
FROM shop_products p
JOIN shop_order_items i ON i.product_id = p.id
JOIN shop_orders o ON o.id = i.order_id
LEFT JOIN shop_returns r ON r.id = i.id
GROUP BY 1, 2
"""

DAILY_DEMAND_LAST_TWO_WEEKS_SQL = """
SELECT i.product_id, CAST(o.creation_time AS DATE) AS day,
       CAST(COUNT(i.id) AS BIGINT) AS items, CAST(SUM(COALESCE(r.quantity, 0)) AS BIGINT) AS returns
FROM shop_products p
JOIN shop_order_items i ON i.product_id = p.id
JOIN shop_orders o ON o.id = i.order_id
LEFT JOIN shop_returns r ON r.order_item_id = i.id
WHERE o.creation_time > TIMESTAMP '2026-12-18 00:00:00' AND o.creation_time <= TIMESTAMP '2027-01-01 00:00:00'
GROUP BY 1, 2
"""

PRICE_BACKTEST_SQL = """
WITH cuts AS (SELECT unnest(generate_series(TIMESTAMP '2023-01-15', TIMESTAMP '2026-12-06', INTERVAL 7 DAY)) AS cut),
lines AS (SELECT i.id, product_id, creation_time AS t FROM shop_order_items i JOIN shop_orders o ON o.id = order_id),
daily AS (SELECT cut, product_id, CAST(t AS DATE) AS day, COUNT(DISTINCT l.id) AS items, COALESCE(SUM(r.quantity), 0) AS rets
          FROM cuts JOIN lines l ON t > cut - INTERVAL 14 DAY AND t <= cut
          LEFT JOIN shop_returns r ON r.order_item_id = l.id AND r.creation_time <= cut GROUP BY ALL),
buys AS (SELECT cut, product_id, AVG((items - p) / p) AS trend FROM (
           SELECT *, LAG(items) OVER (PARTITION BY cut, product_id ORDER BY day) AS p FROM daily WHERE items > 0)
         WHERE p IS NOT NULL GROUP BY ALL),
backs AS (SELECT cut, product_id, AVG((rets - p) / p) AS trend FROM (
            SELECT *, LAG(rets) OVER (PARTITION BY cut, product_id ORDER BY day) AS p FROM daily WHERE rets > 0)
          WHERE p IS NOT NULL GROUP BY ALL),
series AS (SELECT cut, product_id, SUM(items) AS n,
                  COUNT(*) >= 3 AND (MIN(items) < MAX(items) OR MIN(rets) < MAX(rets)) AS eligible
           FROM daily GROUP BY ALL),
later AS (SELECT cut, product_id, COUNT(*) AS n FROM cuts JOIN lines ON t > cut AND t <= cut + INTERVAL 14 DAY GROUP BY ALL),
scored AS (SELECT s.*, ROUND(1.2 * COALESCE(b.trend, 0) - 0.7 * COALESCE(k.trend, 0), 9) AS coef, COALESCE(a.n, 0) AS after
           FROM series s LEFT JOIN buys b USING (cut, product_id) LEFT JOIN backs k USING (cut, product_id)
           LEFT JOIN later a USING (cut, product_id)),
advised AS (SELECT *, CASE WHEN NOT eligible OR coef > -0.25 AND coef < 0.25 THEN 'none' WHEN coef < 0 THEN 'down' ELSE 'up' END
            AS action FROM scored)
SELECT CAST(c.cut AS DATE) AS cut_off, x.action, COUNT(a.product_id) AS products,
       CAST(COALESCE(SUM(a.n), 0) AS BIGINT) AS lines_before, CAST(COALESCE(SUM(a.after), 0) AS BIGINT) AS lines_after
FROM cuts c CROSS JOIN (VALUES ('none'), ('up'), ('down')) x(action)
LEFT JOIN advised a ON a.cut = c.cut AND a.action = x.action GROUP BY ALL
"""
