"""Price recommendations against a plain-Python model of the recommender."""

from __future__ import annotations

from collections import defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shoplens.operators import baskets, pricing
from shoplens.sources.tables import read_shop
from tests.conftest import assert_same_rows

AS_OF = "2027-01-01 00:00:00"


def _trend(values):
    kept = [v for v in values if v > 0]
    changes = [(kept[i] - kept[i - 1]) / kept[i - 1] for i in range(1, len(kept))]
    return sum(changes) / len(changes) if changes else 0


def _model(daily_rows, prices, corrected):
    series = defaultdict(list)
    for pid, day, items, rets in daily_rows:
        series[pid].append((day, items, rets))
    verdicts, recs = {}, {}
    for pid, days in series.items():
        days.sort()
        if len(days) < 3:
            verdicts[pid] = "short"
            continue
        if len({d[1] for d in days}) == 1 and len({d[2] for d in days}) == 1:
            verdicts[pid] = "flat"
            continue
        coef = round(_trend([d[1] for d in days]) * 1.2 + (-_trend([d[2] for d in days])) * 0.7, 9)
        if -0.25 < coef < 0.25:
            verdicts[pid] = "dead_band"
            continue
        step = (min(abs(coef) - 0.25, 0.5) if corrected else abs(min(coef - 0.25, 0.5))) / 10
        action = "down" if coef < 0 else "up"
        price = prices[pid]
        verdicts[pid] = action
        recs[pid] = (action, price * (1 - step) if action == "down" else price * (1 + step))
    return verdicts, recs


@pytest.mark.parametrize("corrected,sql", [(False, pricing.DAILY_DEMAND_SQL),
                                           (True, pricing.DAILY_DEMAND_LAST_TWO_WEEKS_SQL)])
def test_daily_demand_and_recommendations(spark, sf_dir, duck, corrected, sql):
    shop = read_shop(spark, sf_dir)
    daily = duck.execute(sql).fetchall()
    as_of = AS_OF if corrected else None
    assert_same_rows(pricing.daily_demand(shop, corrected, as_of), daily, key=[0, 1])
    prices = dict(duck.execute("SELECT id, price FROM shop_products").fetchall())
    verdicts, recs = _model(daily, prices, corrected)
    got = {r.id: (r.action, r.recommended_price)
           for r in pricing.price_recommendations(shop, corrected, as_of).collect()}
    assert set(got) == set(recs)
    for pid, (action, value) in recs.items():
        assert got[pid][0] == action
        assert abs(got[pid][1] - value) <= 0.005 + 1e-9
    summary = pricing.price_summary(shop, corrected, as_of).collect()[0]
    assert summary.total_analyzed == len(verdicts)
    assert summary.recommended == len(recs)
    assert summary.ignored == len(verdicts) - len(recs)


def test_hand_worked_series(spark):
    # Made-up daily series for one product priced 100 each, checked by hand.
    cases = {
        1: ([1, 2], [0, 0], None),
        2: ([2, 2, 2], [0, 0, 0], None),
        3: ([10, 11, 12], [0, 0, 0], None),
        4: ([4, 5, 6], [0, 0, 0], ("up", 100.20)),
        5: ([1, 2, 4], [0, 0, 0], ("up", 105.00)),
        6: ([4, 2, 1], [0, 0, 0], ("down", 91.50)),
        7: ([1, 1, 1], [1, 0, 3], ("down", 83.50)),
        8: ([1, 1, 1], [1, 0, 21], ("down", -42.50)),
    }
    rows = [(pid, day + 1, items[day], rets[day]) for pid, (items, rets, _) in cases.items()
            for day in range(len(items))]
    daily = spark.createDataFrame(rows, "product_id long, day int, items long, returns long")
    decided = {r.product_id: r for r in pricing._decisions(daily, corrected=False).collect()}
    for pid, (_, _, expect) in cases.items():
        if expect is None:
            assert decided[pid].decision in ("short", "flat", "dead_band")
        else:
            assert decided[pid].decision == expect[0]
            price = round(100 * (1 + (1 if expect[0] == "up" else -1) * decided[pid].step), 2)
            assert price == pytest.approx(expect[1])


def test_trend_is_zero_for_fewer_than_two_positive(spark):
    df = spark.createDataFrame([([0, 0, 5],), ([],), ([3, 6],)], "v array<long>")
    got = [r[0] for r in df.select(pricing.trend(pricing.positive(F.col("v")))).collect()]
    assert got == [0.0, 0.0, 1.0]


def test_backtest_matches_a_join_per_cut_off(spark, sf_dir, duck):
    got = pricing.price_backtest(read_shop(spark, sf_dir), "2023-01-15", "2026-12-06")
    assert_same_rows(got, duck.execute(pricing.PRICE_BACKTEST_SQL).fetchall(), key=[0, 1])


def test_backtest_edges(spark):
    # Made-up orders of one product on the edges of the windows around Sunday 2026-01-18.
    times = ["2026-01-04 00:00:00", "2026-01-04 00:00:01", "2026-01-18 00:00:00", "2026-01-18 00:00:01",
             "2026-02-01 00:00:00", "2026-02-01 00:00:01"]
    orders = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id long, t string").select(
        "id", F.col("t").cast("timestamp_ntz").alias("creation_time"))
    lines = orders.select("id", F.col("id").alias("order_id"), F.lit(7).cast("long").alias("product_id"))
    returns = orders.select(F.col("id").alias("order_item_id"), F.lit(1).alias("quantity"), "creation_time").limit(0)
    shop = SimpleNamespace(orders=orders, order_items=lines, returns=returns)
    rows = pricing.price_backtest(shop, "2026-01-18", "2026-01-18").collect()
    assert {r["action"]: tuple(r)[2:] for r in rows} == {"none": (1, 2, 2), "up": (0, 0, 0), "down": (0, 0, 0)}


def test_partners_match_a_count_of_all_pairs(spark, sf_dir, duck):
    assert_same_rows(baskets.bought_together(read_shop(spark, sf_dir)),
                     duck.execute(baskets.BOUGHT_TOGETHER_SQL).fetchall(), key=[0, 1])


def test_backtest_reads_the_lines_once(spark, sf_dir):
    plan = pricing.price_backtest(read_shop(spark, sf_dir), "2023-01-15", "2026-12-06")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("shop_order_items.parquet") == 1
