"""Sharding rows along a Hilbert curve, so that files can be skipped on several columns at once.

Each dimension is quantised into cells that hold about equally many rows; the
cells' place on a Hilbert curve orders the rows; and the order is cut into
runs of equal length.  Neighbours on the curve are neighbours in every
dimension, so each file covers a narrow range of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.ranking import positions_by_sort
from shoplens.session import stored

#: Rows that one task sorts at most, about.
TASK_ROWS = 2_000_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (rows x dimensions, ``bits`` bits each).

    Skilling's transform: undo excess rotations from the highest bit down,
    Gray-encode, then interleave the bits.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        bit = 1 << level
        for i, axis in enumerate(axes):
            flip = (axis & bit) != 0
            swap = np.where(flip, 0, (axes[0] ^ axis) & (bit - 1))
            axes[0] = np.where(flip, axes[0] ^ (bit - 1), axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    out = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            out = out << 1 | ((axis ^ turned) >> level & 1)
    return out


def _number(column: str) -> Column:
    """A column as a number in the same order; null and NaN come first."""
    return F.coalesce(F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double")), F.lit(float("-inf")))


def _text_borders(texts: DataFrame, cells: int, total: int) -> list[str]:
    """Up to ``cells`` values that cut the only column of ``texts`` into parts of about equally many rows.

    Values are counted first and then ordered as a whole, however long their
    common beginnings are.  A value that fills several parts is listed for each.
    """
    counts = texts.toDF("value").groupBy("value").agg(F.count("*").alias("n"))
    ordered = stored(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "text-values")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = ordered.groupBy("part").agg(F.sum("n").alias("rows")).select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    upto = F.col("offset") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    crossed = ordered.join(parts, "part").select("value", "n", upto.alias("upto")).select(
        "value", F.expr(f"upto * {cells} div {total} - (upto - n) * {cells} div {total}").alias("times"))
    return [row["value"] for row in crossed.where("times > 0").orderBy("value").collect() for _ in range(row["times"])]


def hilbert_shards(rows: DataFrame, key: str, dimensions: Sequence[str], shards: int, bits: int = 6) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards differ by one row at most.  ``dimensions`` are string or numeric
    columns; nulls share their lowest cell.  ``key`` is unique and breaks ties,
    so equal rows are cut like any others.  All columns are kept, except that
    ones called ``shard`` or ``slot`` are replaced.  An empty table stays empty.
    """
    kinds, cells = dict(rows.dtypes), 2 ** bits
    values = {d: F.coalesce(d, F.lit("")) if kinds[d] == "string" else _number(d) for d in dimensions}
    numbers = [d for d in dimensions if kinds[d] != "string"]
    # A bounded number of borders per dimension, over all rows.
    found = rows.agg(F.count("*").alias("total"), *[
        F.percentile_approx(values[d], [i / cells for i in range(1, cells)], 10_000).alias(f"b{i}") for i, d in enumerate(numbers)]).first()
    total = found["total"]
    if not total:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    borders = [np.array(found[f"b{numbers.index(d)}"]) if d in numbers else
               np.array(_text_borders(rows.select(values[d]), cells, total)[:cells - 1], dtype=object) for d in dimensions]

    @F.pandas_udf("long")
    def place(columns: pd.DataFrame) -> pd.Series:
        found = [np.searchsorted(b, columns[c].to_numpy(), side="right") for b, c in zip(borders, columns)]
        return pd.Series(hilbert_index(np.stack(found, axis=1), bits))

    curve = rows.select(F.struct(*[F.col(c) for c in rows.columns if c not in ("shard", "slot")]).alias("row"), F.col(key).alias("key"),
                        place(F.struct(*[v.alias(f"d{i}") for i, v in enumerate(values.values())])).alias("curve"))
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // TASK_ROWS + 1)
    placed = positions_by_sort(curve, [F.col("curve"), F.col("key")], "position", tasks).withColumn(
        "shard", F.expr(f"int((position - 1) * {shards} div {total})"))
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.select("row.*", "shard", (F.col("position") - 1 - first).alias("slot"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write sharded ``rows`` as one folder per shard, in slot order, for readers that skip files."""
    (rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
