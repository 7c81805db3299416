"""Distributed row numbering and ordered running sums.

A plain ``row_number()`` over an unpartitioned window moves every row into
one task.  These helpers split the ordering key into buckets, number or sum
rows inside each bucket in parallel, and add per-bucket offsets computed
from one row per bucket.  Each window partition therefore holds at most one
bucket's rows of one key, whatever the skew of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def _bucket(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def number_rows(df: DataFrame, order_col: str, out: str = "rank", tie_cols: tuple[str, ...] = (),
                start: int = 1, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Number rows ``start, start+1, ...`` by ``order_col`` then ``tie_cols``.

    ``order_col`` must be numeric.  Rows are bucketed by ``order_col //
    bucket_width``; the offsets table has one row per non-empty bucket.
    """
    b = "__bucket"
    with_b = df.withColumn(b, _bucket(order_col, bucket_width))
    counts = with_b.groupBy(b).agg(F.count(F.lit(1)).alias("__n"))
    # One row per bucket, so this single-partition window stays small.
    offsets = counts.select(
        b, F.coalesce(F.sum("__n").over(Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0)).alias("__offset"))
    order = [F.col(order_col)] + [F.col(c) for c in tie_cols]
    inner = F.row_number().over(Window.partitionBy(b).orderBy(*order))
    return (with_b.join(offsets, b)
            .withColumn(out, (F.col("__offset") + inner + F.lit(start - 1)).cast("long"))
            .drop(b, "__offset"))


def running_sum_before(df: DataFrame, key: str, order_col: str, value: str, out: str,
                       bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per ``key``, the sum of ``value`` over rows with a smaller ``order_col``.

    ``order_col`` must be numeric and unique within a key.  A hot key is
    spread over buckets of ``order_col``: bucket totals are pre-aggregated,
    a window over one row per (key, bucket) gives the bucket offsets, and the
    exact running sum inside a bucket runs in its own window partition.
    """
    b = "__bucket"
    with_b = df.withColumn(b, _bucket(order_col, bucket_width))
    totals = with_b.groupBy(key, b).agg(F.sum(value).alias("__bsum"))
    offsets = totals.select(
        key, b,
        F.coalesce(F.sum("__bsum").over(Window.partitionBy(key).orderBy(b)
                                        .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__boff"))
    inner = F.coalesce(F.sum(value).over(Window.partitionBy(key, b).orderBy(order_col)
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (with_b.join(offsets, [key, b])
            .withColumn(out, F.col("__boff") + inner)
            .drop(b, "__boff"))


def positions_by_sort(df: DataFrame, order: list[Column], out: str = "position",
                      num_partitions: int | None = None) -> DataFrame:
    """Positions 1..n of every row under a multi-key sort, without a one-task window.

    The rows are range-partitioned on the sort keys and materialised
    (checkpointed to the shared folder when one is named), so partition ids
    are stable.  Per-partition
    counts give offsets; rows are numbered inside their partition.
    """
    from shoplens.session import materialize

    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn("__part", F.spark_partition_id()))
    counts = staged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"))
    inner = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    return (staged.join(offsets, "__part")
            .withColumn(out, (F.col("__offset") + inner).cast("long"))
            .drop("__part", "__offset"))
