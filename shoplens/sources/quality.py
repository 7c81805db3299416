"""Schema checks on the stored tables: keep clean typed rows, quarantine the rest.

A row is quarantined for the first rule it breaks: a NULL in a required
column, a text longer than its limit, an id stored more than once (every
copy), a characteristic name stored more than once (every copy), or a
reference to a parent row that was not kept.  Tables are checked parents
first, so quarantine spreads down the foreign keys.  Values are kept as
read: no trimming, case folding or rounding.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import stored
from shoplens.sources.tables import TABLE_FILES, Shop

# Columns that may hold NULL; every other column is required.
NULLABLE = {
    "categories": {"description"},
    "characteristics": {"measurement_unit"},
    "products": {"image_url", "category_id"},
    "returns": {"reason"},
}

# Longest text per column, in characters.
TEXT_LIMITS = {
    "products": {"model": 128, "manufacturer": 128},
    "categories": {"name": 200},
    "characteristics": {"name": 255, "measurement_unit": 32},
    "customers": {"first_name": 128, "last_name": 128, "email": 256},
    "managers": {"first_name": 128, "last_name": 128, "email": 256},
    "orders": {"status": 64, "type": 64},
    "returns": {"status": 128},
}

# Foreign keys: table -> [(column, parent table)], parents listed before children.
REFERENCES = {
    "categories": [], "characteristics": [], "managers": [], "customers": [],
    "products": [("category_id", "categories")],
    "product_values": [("product_id", "products"), ("characteristic_id", "characteristics")],
    "orders": [("customer_id", "customers"), ("manager_id", "managers")],
    "order_items": [("order_id", "orders"), ("product_id", "products")],
    "returns": [("order_id", "orders"), ("order_item_id", "order_items")],
}

# Rules that other rows decide, in the order in which they are named.
BETWEEN_ROWS = ("duplicate_id", "duplicate_name", "orphan")


@dataclass(frozen=True)
class Checked:
    kept: Shop
    quarantine: dict[str, DataFrame]
    summary: DataFrame


def _first(rules: list[tuple[Column, str]]) -> Column:
    out = F.lit(None).cast("string")
    for cond, name in reversed(rules):
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


def _broken_ids(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``(__id, __broken)``: ids of rows that break a rule between rows, with the first such rule's place in ``BETWEEN_ROWS``.

    Only ids and references are shuffled for this, not whole rows.
    """
    broken = [df.groupBy("id").count().where("count > 1").select("id", F.lit(0).alias("rule"))]
    if table == "characteristics":
        dup_names = df.groupBy("name").count().where("count > 1").select("name")
        broken.append(df.select("id", "name").join(dup_names, "name", "left_semi").select("id", F.lit(1).alias("rule")))
    for col, parent in REFERENCES[table]:
        known = parents[parent].select(F.col("id").alias("__ref"))
        broken.append(df.select("id", col).where(F.col(col).isNotNull()).join(known, F.col(col) == F.col("__ref"), "left_anti")
                      .select("id", F.lit(2).alias("rule")))
    return reduce(DataFrame.unionByName, broken).groupBy(F.col("id").alias("__id")).agg(F.min("rule").alias("__broken"))


def _rule_table(df: DataFrame, table: str, broken: DataFrame) -> DataFrame:
    """``df`` with ``__rule``: the first rule the row breaks, NULL when it is kept."""
    base_cols = df.columns
    required = [c for c in base_cols if c not in NULLABLE.get(table, set())]
    rules: list[tuple[Column, str]] = [
        (F.greatest(*[F.col(c).isNull() for c in required]), "null_value")]
    limits = TEXT_LIMITS.get(table, {})
    if limits:
        too_long = F.lit(False)
        for c, n in limits.items():
            too_long = too_long | F.coalesce(F.length(c) > n, F.lit(False))
        rules.append((too_long, "too_long"))
    rules += [(F.col("__broken") == place, name) for place, name in enumerate(BETWEEN_ROWS)]
    return (df.join(broken, F.col("id") == F.col("__id"), "left")
            .withColumn("__rule", _first(rules)).select(*base_cols, "__rule"))


def _split(ruled: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    cols = [c for c in ruled.columns if c != "__rule"]
    kept = ruled.where(F.col("__rule").isNull()).select(*cols)
    quarantined = (ruled.where(F.col("__rule").isNotNull())
                   .select(F.lit(TABLE_FILES[table]).alias("table_name"), F.col("__rule").alias("rule"), *cols))
    return kept, quarantined


def check_shop(shop: Shop) -> Checked:
    """Lazy check of all nine tables; ``summary`` has one row per table."""
    kept: dict[str, DataFrame] = {}
    quarantine: dict[str, DataFrame] = {}
    summary = None
    for table in REFERENCES:
        rows = shop.tables()[table]
        ruled = _rule_table(rows, table, _broken_ids(rows, table, kept))
        kept[table], quarantine[table] = _split(ruled, table)
        row = ruled.agg(F.count(F.lit(1)).alias("r"), F.count_if(F.col("__rule").isNull()).alias("k")).select(
            F.lit(TABLE_FILES[table]).alias("table_name"), F.col("r").cast("long").alias("rows_read"),
            F.col("k").cast("long").alias("rows_kept"), (F.col("r") - F.col("k")).cast("long").alias("rows_quarantined"))
        summary = row if summary is None else summary.unionByName(row)
    return Checked(Shop(**kept), quarantine, summary)


def load_checked_tables(shop: Shop, out_dir: str) -> DataFrame:
    """Write kept rows of each table (typed parquet) and its quarantined rows; return the summary.

    Each kept table is written before its children are checked against the
    written copy, which cuts the lineage between tables.  Ids that break a rule
    are stored first; they are few, so both parts are then written without
    shuffling whole rows.
    """
    spark = shop.orders.sparkSession
    written: dict[str, DataFrame] = {}
    summary = None
    for table in REFERENCES:
        rows = shop.tables()[table]
        broken = stored(_broken_ids(rows, table, written), f"broken-{table}")
        kept, quarantined = _split(_rule_table(rows, table, broken), table)
        kept_path = os.path.join(out_dir, "kept", TABLE_FILES[table])
        bad_path = os.path.join(out_dir, "quarantine", TABLE_FILES[table])
        kept.write.mode("errorifexists").parquet(kept_path)
        quarantined.write.mode("errorifexists").parquet(bad_path)
        written[table] = spark.read.parquet(kept_path)
        bad_count = spark.read.parquet(bad_path).agg(F.count(F.lit(1))).scalar()
        row = written[table].agg(F.count(F.lit(1)).alias("k")).select(
            F.lit(TABLE_FILES[table]).alias("table_name"), (F.col("k") + bad_count).cast("long").alias("rows_read"),
            F.col("k").cast("long").alias("rows_kept"), bad_count.cast("long").alias("rows_quarantined"))
        summary = row if summary is None else summary.unionByName(row)
    return summary
