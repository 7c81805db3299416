"""Joining rows back to a summary of their keys when some keys are very frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``summary``, which has one row per ``key`` (long or string).

    A summary fresh from a ``groupBy`` on the key is already partitioned by
    it, so Spark would join it in place and could not split a partition in
    which one key holds most of the rows.  Joining on another form of the key
    makes it shuffle both sides for the join, and adaptive execution can then
    spread the rows of a frequent key over many tasks.
    """
    turned = F.reverse(key) if dict(rows.dtypes)[key] == "string" else F.bitwise_not(key)
    return (rows.withColumn("_turned", turned)
            .join(summary.withColumn("_turned", turned).drop(key), "_turned").drop("_turned"))
