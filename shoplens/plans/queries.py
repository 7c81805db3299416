"""Named queries over a folder of shop tables.

Each function takes ``(spark, base_dir)``, reads the stored tables it needs
from ``base_dir`` and returns a lazy DataFrame with the query's parameters
fixed to the values a manager's dashboard uses.  The operators they call
take the parameters explicitly.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import (accounts, adhoc, baskets, cohorts, documents, forecast, fulfilment, pricing,
                                search, stats)
from shoplens.plans import jobs, replay, updates
from shoplens.session import materialize, new_run_dir, stored
from shoplens.sources import history, lookup, quality
from shoplens.streaming import daily_sales
from shoplens.streaming import fulfilment as streams
from shoplens.operators.search import FilterItem, SortItem
from shoplens.sources.tables import Shop, distinct_requests, read_log, read_shop

# Cut-off for the windowed ("last year", "last month", "last two weeks") figures.
AS_OF = "2027-01-01 00:00:00"


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.top_customers(read_shop(spark, base_dir), count=100)


def top_customers_last_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.top_customers(read_shop(spark, base_dir), count=100, as_of=AS_OF)


def customer_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.customer_stats(read_shop(spark, base_dir))


def customer_stats_plain(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.customer_stats(read_shop(spark, base_dir), corrected=True)


def customer_stats_estimated(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.customer_stats_approx(read_shop(spark, base_dir))


def category_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.category_stats(read_shop(spark, base_dir))


def category_stats_plain(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.category_stats(read_shop(spark, base_dir), corrected=True)


def sales_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.sales_by_month(read_shop(spark, base_dir))


def sales_by_calendar_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.sales_by_month(read_shop(spark, base_dir), as_of=AS_OF)


def sales_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.sales_by_day(read_shop(spark, base_dir))


def sales_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.sales_by_day(read_shop(spark, base_dir), as_of=AS_OF)


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.order_totals(read_shop(spark, base_dir))


def manager_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.manager_load(read_shop(spark, base_dir))


# --- search and lookups -------------------------------------------------------


def _ids(df: DataFrame) -> DataFrame:
    return df.select("id")


def products_in_category_equal(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = read_shop(spark, base_dir)
    return _ids(search.filter_rows(shop, "products", [FilterItem("category_id", "=", "5")]))


def products_not_in_category(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = read_shop(spark, base_dir)
    return _ids(search.filter_rows(shop, "products", [FilterItem("category_id", "!=", "5")]))


def products_priced_from(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = read_shop(spark, base_dir)
    return _ids(search.filter_rows(shop, "products", [FilterItem("price", ">=", "100")]))


def orders_created_after(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = read_shop(spark, base_dir)
    return _ids(search.filter_rows(shop, "orders",
                                   [FilterItem("creation_time", "after", "2026-06-01T00:00:00")]))


def customers_with_last_name_fragment(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = read_shop(spark, base_dir)
    return _ids(search.filter_rows(shop, "customers", [FilterItem("last_name", "contains", "VAN")]))


def products_without_image(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = read_shop(spark, base_dir)
    return _ids(search.filter_rows(shop, "products", [FilterItem("image_url", "isEmpty")]))


def orders_with_status_in(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = read_shop(spark, base_dir)
    return _ids(search.filter_rows(shop, "orders",
                                   [FilterItem("status", "isAnyOf", ["completed", "cancelled"])]))


def returns_by_customer_email_or_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = read_shop(spark, base_dir)
    items = [FilterItem("order__customer__email", "startsWith", "ADA."), FilterItem("quantity", ">", "3")]
    return _ids(search.filter_rows(shop, "returns", items, logic="or"))


def product_search_page(spark: SparkSession, base_dir: str) -> DataFrame:
    res = search.search(read_shop(spark, base_dir), "products",
                        [FilterItem("manufacturer", "startsWith", "nor"), FilterItem("price", ">", "50")],
                        logic="and", sort=[SortItem("price", "desc")], page=0, page_size=10)
    return res.page_with_count()


def quick_product_search(spark: SparkSession, base_dir: str) -> DataFrame:
    res = search.quick_search_products(read_shop(spark, base_dir), "Nor", page=0)
    return res.page_with_count().select("id", "model", "manufacturer", "matches")


def quick_customer_search(spark: SparkSession, base_dir: str) -> DataFrame:
    res = search.quick_search_customers(read_shop(spark, base_dir), "ada", page=0)
    return res.page_with_count().select("id", "first_name", "last_name", "email", "matches")


def quick_category_search(spark: SparkSession, base_dir: str) -> DataFrame:
    res = search.quick_search_categories(read_shop(spark, base_dir), name="kett", description="", page=0)
    return res.page_with_count().select("id", "name", "description", "matches")


def product_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.lookup_by_id(read_shop(spark, base_dir).products, 17)


def categories_by_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.lookup_by_ids(read_shop(spark, base_dir).categories, [3, 3, 5, 48, 999])


def category_products_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return (search.products_in_category(read_shop(spark, base_dir), 5, page=1, limit=50)
            .select("id", "model", "manufacturer", "price"))


def order_public_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.public_order_columns(read_shop(spark, base_dir).orders)


def products_by_price_and_model(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = read_shop(spark, base_dir)
    return search.sort_positions(shop.products.select("id", "price", "model"),
                                 [SortItem("price", "desc"), SortItem("model", "asc")]).select("id", "position")


def orders_page(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = read_shop(spark, base_dir)
    res = search.search(shop, "orders", page=3, page_size=50)
    return res.page.select("id", "status", "creation_time").withColumn(
        "total", res.count.select("count").scalar())


def last_orders_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last full page of orders by id, from a copy with a page directory."""
    orders, out = read_shop(spark, base_dir).orders, new_run_dir(spark, "deep_page")
    lookup.write_lookup(orders, out, filtered=("customer_id",))
    return lookup.read_page(spark, out, orders.count() // 50 - 1, 50).select("id", "status", "creation_time")


def customers_by_name_fragment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose last name contains a fragment, found through a fragment table."""
    customers, out = read_shop(spark, base_dir).customers, new_run_dir(spark, "fragment_search")
    lookup.write_fragments(customers, "last_name", out)
    return lookup.ids_containing(customers, "last_name", out, "VAN")


def order_document_search(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = read_shop(spark, base_dir)
    sort = [SortItem("creation_time", "desc")]
    res = search.search(shop, "orders", [FilterItem("status", "=", "processing"),
                                         FilterItem("type", "=", "pickup")],
                        logic="and", sort=sort, page=0, page_size=10)
    docs = documents.order_documents(shop, res.page)
    order = [F.col("creation_time").desc_nulls_last(), F.col("id").asc()]
    return (search.numbered_page(docs, order)
            .select("position", "id", "status", "creation_time", "address", "type", "customer", "items")
            .withColumn("matches", res.count.select("count").scalar()))


# --- documents and reports ----------------------------------------------------

def order_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.order_documents(read_shop(spark, base_dir))


def return_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.return_documents(read_shop(spark, base_dir))


def customer_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.customer_returns(read_shop(spark, base_dir))


def product_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.product_attributes(read_shop(spark, base_dir))


# --- pricing ------------------------------------------------------------------

def daily_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.daily_demand(read_shop(spark, base_dir))


def daily_demand_last_two_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.daily_demand(read_shop(spark, base_dir), corrected=True, as_of=AS_OF)


def demand_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.demand_eligibility(pricing.daily_demand(read_shop(spark, base_dir)))


def demand_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.demand_trend(pricing.daily_demand(read_shop(spark, base_dir)))


def price_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.price_recommendations(read_shop(spark, base_dir))


def price_recommendations_last_two_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.price_recommendations(read_shop(spark, base_dir), corrected=True, as_of=AS_OF)


def price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.price_summary(read_shop(spark, base_dir))


def weekly_price_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The recommender replayed at every week with two weeks of orders on either side."""
    return pricing.price_backtest(read_shop(spark, base_dir), "2023-01-15", "2026-12-06")


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.bought_together(read_shop(spark, base_dir))


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next four weeks, and the twelve periods of four weeks before them to judge the forecasts by."""
    return forecast.forecast_demand(read_shop(spark, base_dir), date(2026, 1, 22), periods=13)


# --- customers over time --------------------------------------------------------

def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.customer_cohorts(read_shop(spark, base_dir))


def linked_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounts.link_customer_accounts(read_shop(spark, base_dir))


# --- order placement and returns ---------------------------------------------

def _orders_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, "order_requests")


def customer_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers named on order requests; whatever else is wrong with a request does not matter here."""
    shop = read_shop(spark, base_dir)
    named = distinct_requests(_orders_log(spark, base_dir)).dropna(
        subset=[f"customer_info.{f}" for f in fulfilment.CUSTOMER_KEY])
    resolved = materialize(fulfilment.resolve_customers(shop, named))
    out = new_run_dir(spark, "resolve_customers")
    jobs.write_added({"customers": resolved.where("is_new").select(F.col("resolved_id").alias("id"), *fulfilment.CUSTOMER_KEY)}, out)
    return jobs.written({"resolved_customers": resolved.select(*fulfilment.CUSTOMER_KEY, "customer_id", "is_new", "requests")},
                        out, "resolved_customers")


def manager_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = read_shop(spark, base_dir)
    return fulfilment.assign_managers(shop, fulfilment.valid_order_requests(_orders_log(spark, base_dir)))


def stock_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = read_shop(spark, base_dir)
    return fulfilment.allocate_stock(shop, fulfilment.valid_order_requests(_orders_log(spark, base_dir)))


def stock_after_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = read_shop(spark, base_dir)
    grants = fulfilment.allocate_stock(shop, fulfilment.valid_order_requests(_orders_log(spark, base_dir)))
    return jobs.written({"product_stock": fulfilment.decrement_stock(shop, grants)},
                        new_run_dir(spark, "decrement_stock"), "product_stock")


def placed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_place_orders(read_shop(spark, base_dir), _orders_log(spark, base_dir), new_run_dir(spark, "place_orders"))


def recorded_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_record_returns(read_shop(spark, base_dir), read_log(spark, base_dir, "return_requests"),
                                   new_run_dir(spark, "record_returns"))


def duplicate_customer_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    result, customers, orders = fulfilment.merge_duplicate_customers(read_shop(spark, base_dir))
    return jobs.written({"merged_customers": result, "customers": customers, "orders": orders},
                        new_run_dir(spark, "merge_duplicate_customers"), "merged_customers")


# --- stored-table checks, change log, exports ----------------------------------

def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, "change_requests")


def checked_shop_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = read_shop(spark, base_dir)
    out = new_run_dir(spark, "load_shop_tables")
    return quality.load_checked_tables(shop, out)


def validated_change_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_change_requests(read_shop(spark, base_dir), _changes(spark, base_dir),
                                    new_run_dir(spark, "validate_change_requests"))


def order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, lines and returns stored by month; the tables are registered under the name of the run's folder."""
    out = new_run_dir(spark, "store_order_history")
    return history.store_history(read_shop(spark, base_dir), out, f"history_{os.path.basename(out)}")


def statistics_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics as they stood before the order and return logs, and what these change in them."""
    shop, out = read_shop(spark, base_dir), new_run_dir(spark, "update_statistics")
    runs = [os.path.join(out, name) for name in ("orders", "returns")]
    before, after = os.path.join(out, "before"), os.path.join(out, "after")
    with history.kept_by_order(shop) as kept:
        jobs.run_place_orders(shop, _orders_log(spark, base_dir), runs[0])
        stood = shop.with_tables(**kept.tables(later=False))
        jobs.run_record_returns(stood, read_log(spark, base_dir, "return_requests"), runs[1])
        updates.write_statistics(stood, before)
        for run in runs:
            kept.add({name: rows for name, rows in jobs.added_rows(spark, run).items() if name in history.ORDER_ID}, later=True)
        now = jobs.after_runs(shop, runs).with_tables(**kept.tables(later=True))
        return updates.update_statistics(shop.with_tables(**kept.tables(later=False)), now, [before], after)


def statistics_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = read_shop(spark, base_dir)
    out = new_run_dir(spark, "refresh_statistics")
    return jobs.refresh_statistics(shop, os.path.dirname(out), os.path.basename(out))


def sales_per_category_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    return adhoc.run_sql(read_shop(spark, base_dir), adhoc.SALES_PER_CATEGORY_SQL)


# --- whole-log replay and streams ---------------------------------------------

def whole_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of every table after the change log, and of its rejects; all are written."""
    done = replay.apply_change_log(read_shop(spark, base_dir), _changes(spark, base_dir))
    paths = jobs.write_tables(replay.tables_to_write(done), new_run_dir(spark, "apply_change_requests"))
    return replay.table_counts({name: spark.read.parquet(path) for name, path in paths.items()})


def streamed_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_daily_sales")
    return daily_sales.run_daily_sales(spark, base_dir, base_dir, out)


def streamed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_place_orders")
    return streams.run_place_orders(spark, base_dir, base_dir, out)


def streamed_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_record_returns")
    return streams.run_record_returns(spark, base_dir, base_dir, out)


def streamed_product_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_product_changes")
    return streams.run_product_changes(spark, base_dir, base_dir, out)
