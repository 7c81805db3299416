"""Typed scans of the nine stored shop tables and the three request logs.

Every table is read with ``spark.read`` in any format Spark supports and
projected onto its declared schema, so that later operators see stable
types whatever the source wrote.  Column pruning and filter pushdown reach
the scan because the projection is a plain ``select`` of casts.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared columns of each stored table, in stored order.
TABLE_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "categories": [("id", T.LongType()), ("name", T.StringType()), ("description", T.StringType())],
    "characteristics": [("id", T.LongType()), ("name", T.StringType()),
                        ("measurement_unit", T.StringType())],
    "managers": [("id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
                 ("email", T.StringType()), ("permissions", T.IntegerType())],
    "products": [("id", T.LongType()), ("model", T.StringType()), ("manufacturer", T.StringType()),
                 ("price", T.DoubleType()), ("quantity", T.IntegerType()),
                 ("per_order_limit", T.IntegerType()), ("image_url", T.StringType()),
                 ("warranty_days", T.IntegerType()), ("category_id", T.LongType())],
    "product_values": [("id", T.LongType()), ("product_id", T.LongType()),
                       ("characteristic_id", T.LongType()), ("value", T.StringType())],
    "customers": [("id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
                  ("email", T.StringType()), ("phone_number", T.LongType())],
    "orders": [("id", T.LongType()), ("status", T.StringType()),
               ("creation_time", T.TimestampNTZType()), ("address", T.StringType()),
               ("type", T.StringType()), ("customer_id", T.LongType()), ("manager_id", T.LongType())],
    "order_items": [("id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
                    ("quantity", T.IntegerType()), ("price", T.DoubleType())],
    "returns": [("id", T.LongType()), ("status", T.StringType()),
                ("creation_time", T.TimestampNTZType()), ("quantity", T.IntegerType()),
                ("reason", T.StringType()), ("order_id", T.LongType()),
                ("order_item_id", T.LongType())],
}

# File stem of each stored table.
TABLE_FILES = {name: f"shop_{name}" for name in TABLE_SCHEMAS}

CUSTOMER_INFO = T.StructType([
    T.StructField("first_name", T.StringType()), T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()), T.StructField("phone_number", T.LongType())])
ORDER_PRODUCT = T.StructType([T.StructField("id", T.LongType()),
                              T.StructField("quantity", T.IntegerType())])

LOG_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "order_requests": [("seq", T.LongType()), ("received_at", T.TimestampNTZType()),
                       ("customer_info", CUSTOMER_INFO), ("products", T.ArrayType(ORDER_PRODUCT)),
                       ("address", T.StringType()), ("type", T.StringType())],
    "return_requests": [("seq", T.LongType()), ("received_at", T.TimestampNTZType()),
                        ("actor_id", T.LongType()), ("order_id", T.LongType()),
                        ("product_id", T.LongType()), ("quantity", T.IntegerType()),
                        ("reason", T.StringType())],
    "change_requests": [("seq", T.LongType()), ("received_at", T.TimestampNTZType()),
                        ("actor_id", T.LongType()), ("method", T.StringType()),
                        ("path", T.StringType()), ("body", T.StringType())],
}


def struct_type(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in columns])


def conform(df: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Project ``df`` onto declared columns, casting where the stored type differs."""
    present = dict((f.name, f.dataType) for f in df.schema.fields)
    out = []
    for name, dtype in columns:
        if name not in present:
            out.append(F.lit(None).cast(dtype).alias(name))
        elif present[name] == dtype:
            out.append(F.col(name))
        else:
            out.append(F.col(name).cast(dtype).alias(name))
    return df.select(*out)


def _read(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return spark.read.format(fmt).load(path)


@dataclass(frozen=True)
class Shop:
    """The nine stored tables of one shop snapshot, each a typed DataFrame."""

    categories: DataFrame
    characteristics: DataFrame
    managers: DataFrame
    products: DataFrame
    product_values: DataFrame
    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame
    returns: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **changes: DataFrame) -> "Shop":
        return replace(self, **changes)

    def register_views(self, prefix: str = "shop_") -> None:
        """Expose every table as a temporary view named ``{prefix}{table}``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(f"{prefix}{name}")


def read_table(spark: SparkSession, base_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    path = os.path.join(base_dir, f"{TABLE_FILES[table]}.{fmt}")
    return conform(_read(spark, path, fmt), TABLE_SCHEMAS[table])


def shop_from(load: Callable[[str], DataFrame]) -> Shop:
    """A shop whose nine tables ``load`` fetches by name (``shop_products``, ...), from wherever they are stored.

    For example ``spark.table`` for catalogue tables, or a function that reads
    each name over JDBC.
    """
    return Shop(**{name: conform(load(TABLE_FILES[name]), columns) for name, columns in TABLE_SCHEMAS.items()})


def read_shop(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> Shop:
    """Read all nine stored tables from ``base_dir`` (files ``shop_<table>.<fmt>``)."""
    return shop_from(lambda stem: _read(spark, os.path.join(base_dir, f"{stem}.{fmt}"), fmt))


def read_log(spark: SparkSession, base_dir: str, log: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw request log as delivered, copies included."""
    path = os.path.join(base_dir, f"{log}.{fmt}")
    return conform(_read(spark, path, fmt), LOG_SCHEMAS[log])


def distinct_requests(log: DataFrame) -> DataFrame:
    """Drop redelivered copies: rows equal in ``seq`` are copies, keep one.

    ``dropDuplicates`` on the key shuffles once by ``seq`` with a map-side
    partial aggregation, so copies never travel far.
    """
    return log.dropDuplicates(["seq"])
