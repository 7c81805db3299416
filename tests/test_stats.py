"""Statistics against their DuckDB reference SQL, plus hand-worked cases."""

from __future__ import annotations

import pytest

from shoplens.operators import stats
from shoplens.sources.tables import read_shop
from tests.conftest import assert_same_rows

CASES = [
    (lambda s: stats.order_totals(s), stats.ORDER_TOTALS_SQL, [0]),
    (lambda s: stats.manager_load(s), stats.MANAGER_LOAD_SQL, [0]),
    (lambda s: stats.top_customers(s), stats.TOP_CUSTOMERS_SQL, [0]),
    (lambda s: stats.top_customers(s, as_of="2027-01-01 00:00:00"), stats.TOP_CUSTOMERS_LAST_YEAR_SQL, [0]),
    (lambda s: stats.customer_stats(s), stats.CUSTOMER_STATS_SQL, [0]),
    (lambda s: stats.customer_stats(s, corrected=True), stats.CUSTOMER_STATS_PLAIN_SQL, [0]),
    (lambda s: stats.category_stats(s), stats.CATEGORY_STATS_SQL, [0]),
    (lambda s: stats.category_stats(s, corrected=True), stats.CATEGORY_STATS_PLAIN_SQL, [0]),
    (lambda s: stats.sales_by_month(s), stats.SALES_BY_MONTH_SQL, [0]),
    (lambda s: stats.sales_by_month(s, as_of="2027-01-01 00:00:00"), stats.SALES_BY_CALENDAR_MONTH_SQL, [0]),
    (lambda s: stats.sales_by_day(s), stats.SALES_BY_DAY_SQL, [0]),
    (lambda s: stats.sales_by_day(s, as_of="2027-01-01 00:00:00"), stats.SALES_BY_DATE_SQL, [0]),
]


@pytest.mark.parametrize("build,sql,key", CASES)
def test_matches_reference_sql(spark, sf_dir, duck, build, sql, key):
    shop = read_shop(spark, sf_dir)
    assert_same_rows(build(shop), duck.execute(sql).fetchall(), key=key)


def test_approx_within_bound(spark, sf_dir):
    shop = read_shop(spark, sf_dir)
    exact = {r[0]: r for r in stats.customer_stats(shop, corrected=True).collect()}
    for cid, orders, returns, products in stats.customer_stats_approx(shop).collect():
        e = exact[cid]
        assert orders == e[1] and returns == e[2]
        if e[3] == 0:
            assert products == 0
        else:
            assert abs(products - e[3]) <= 0.05 * e[3]
