"""Shop tables from a catalogue read like those from files."""

from shoplens.operators.adhoc import SALES_PER_CATEGORY_SQL, run_sql
from shoplens.operators.search import public_order_columns
from shoplens.sources.tables import TABLE_FILES, read_shop, shop_from
from tests.conftest import assert_same_rows, table_dir


def test_tables_by_name(spark):
    files = read_shop(spark, table_dir("sf0.001"))
    for name, df in files.tables().items():
        df.createOrReplaceTempView(TABLE_FILES[name])
    named = shop_from(spark.table)
    for name, df in files.tables().items():
        assert named.tables()[name].schema == df.schema and named.tables()[name].count() == df.count()


def test_managers_own_sql(spark, sf_dir, duck):
    assert_same_rows(run_sql(read_shop(spark, sf_dir), SALES_PER_CATEGORY_SQL), duck.execute(SALES_PER_CATEGORY_SQL).fetchall())


def test_orders_are_shown_without_references(spark, sf_dir):
    shown = public_order_columns(read_shop(spark, sf_dir).orders)
    assert not {"customer_id", "manager_id"} & set(shown.columns) and "address" in shown.columns
