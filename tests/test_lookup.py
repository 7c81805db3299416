"""Lookups through laid-out copies give what a search gives, and read little for it."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.operators import search
from shoplens.plans import queries
from shoplens.session import new_run_dir
from shoplens.sources import lookup
from shoplens.sources.tables import read_shop
from tests.conftest import assert_same_rows


def rows_read(df) -> tuple[list, int]:
    """A query's rows, and how many rows its one scan had to hand on."""
    found = df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return found, scan.metrics().get("numOutputRows").get().value()


def test_deep_pages(spark, sf_dir, duck):
    assert_same_rows(queries.last_orders_page(spark, sf_dir), duck.execute(search.LAST_ORDERS_PAGE_SQL).fetchall())
    orders, out = read_shop(spark, sf_dir).orders.where("id % 7 <> 3"), new_run_dir(spark, "pages")
    lookup.write_lookup(orders, out, id_range=100)
    ids = [r[0] for r in orders.select("id").orderBy("id").collect()]
    for page, size in ((0, 10), (1, 90), (123, 30), (len(ids) // 50, 50), (10 ** 6, 50), (-1, 5)):
        first = max(page, 0) * size
        assert [r["id"] for r in lookup.read_page(spark, out, page, size).collect()] == ids[first:first + size]


def test_bloom_filters_skip_row_groups(spark):
    # Ids in no order: the smallest and largest of a row group say nothing, and there are too many for a dictionary.
    table = spark.range(400_000).select("id", F.xxhash64("id").alias("customer_id"))
    missing = table.where("id = 77").select(F.col("customer_id") + 1).first()[0]
    read = {}
    for name, filtered in (("plain", ()), ("bloom", ("customer_id",))):
        out = new_run_dir(spark, name)
        lookup.write_lookup(table.coalesce(1), out, filtered)
        found, read[name] = rows_read(lookup.read_lookup(spark, out).where(F.col("customer_id") == missing))
        assert not found
    assert read["bloom"] < read["plain"] / 2


def test_fragments_find_what_a_search_finds(spark, sf_dir):
    customers, out = read_shop(spark, sf_dir).customers, new_run_dir(spark, "fragments")
    # Made-up names with wildcards, letters that change length in capitals, and too few letters.
    odd = [(-1, "100%_off"), (-2, "straße"), (-3, "ab"), (-4, ""), (-5, None), (-6, "aaaaaa")]
    named = customers.select("id", "last_name").unionByName(spark.createDataFrame(odd, "id long, last_name string"))
    lookup.write_fragments(named, "last_name", out)
    for term in ("van", "SON", "%_o", "strasse", "aaaa", "ab", "", "nobody at all", "ß"):
        exact = {r["id"] for r in named.where(search.contains_ci(F.col("last_name"), term)).collect()}
        assert {r["id"] for r in lookup.ids_containing(named, "last_name", out, term).collect()} == exact, term
