"""Scalar column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount(price: str = "price", quantity: str = "quantity") -> Column:
    """Money of an order line: unit price times units."""
    return F.col(price) * F.col(quantity)


def ts_literal(value: datetime | str) -> Column:
    """A naive timestamp literal; strings use ``yyyy-MM-dd HH:mm:ss``."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def minus_interval(ts: Column | str, interval: str) -> Column:
    """``ts - INTERVAL <interval>`` with calendar arithmetic that keeps the time of day."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col - F.expr(f"INTERVAL {interval}")


def window_bounds(as_of: datetime | str, interval: str) -> tuple[Column, Column]:
    """(lower exclusive, upper inclusive) bounds of the interval ending at ``as_of``."""
    upper = ts_literal(as_of)
    return minus_interval(upper, interval), upper


def in_window(ts: str, as_of: datetime | str, interval: str, upper: bool = True) -> Column:
    """``ts`` strictly after ``as_of - interval`` and, if ``upper``, not after ``as_of``.

    Both bounds are constant-folded, so the predicate reaches the parquet scan.
    """
    lo, hi = window_bounds(as_of, interval)
    cond = F.col(ts) > lo
    return (cond & (F.col(ts) <= hi)) if upper else cond


def fold_upper(col: Column) -> Column:
    """Unicode upper-case form of a column read as text."""
    return F.upper(col.cast("string"))


def contains_ci(col: Column, fragment: str) -> Column:
    """Case-insensitive substring test; ``%`` and ``_`` are ordinary characters."""
    return fold_upper(col).contains(F.upper(F.lit(fragment)))


def startswith_ci(col: Column, prefix: str) -> Column:
    return fold_upper(col).startswith(F.upper(F.lit(prefix)))


def endswith_ci(col: Column, suffix: str) -> Column:
    return fold_upper(col).endswith(F.upper(F.lit(suffix)))


def double_text(col: Column) -> Column:
    """Shortest round-trip text of a double, written the way Python's ``repr`` does.

    Plain digits between 1e-4 and 1e16 (always with a decimal point, e.g.
    ``100.0``) and ``1e+16`` / ``1.5e-05`` style outside that range.
    """
    java = col.cast("string")  # shortest digits, Java layout (``1.0E7``)
    absval = F.abs(col)
    plain_range = (absval >= F.lit(1e-4)) & (absval < F.lit(1e16))
    # Re-layout a Java scientific string as plain digits.
    as_decimal = F.regexp_replace(
        F.regexp_replace(java.cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0")
    mantissa = F.regexp_replace(F.regexp_extract(java, r"^(-?[0-9.]+)E", 1), r"\.0$", "")
    exponent = F.regexp_extract(java, r"E(-?[0-9]+)$", 1).cast("int")
    sci = F.concat(mantissa, F.lit("e"), F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.lpad(F.abs(exponent).cast("string"), 2, "0"))
    return (F.when(col.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(col) | (absval == F.lit(float("inf"))), java)
            .when(~java.contains("E"), java)
            .when(plain_range, as_decimal)
            .otherwise(sci))
