"""Groups of rows that share keys, directly or through other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import stored


def _followed(joins: DataFrame) -> DataFrame:
    """``(group_id, low)`` with every group pointing to the last one of its chain; each step doubles what is skipped."""
    while True:
        onward = joins.select(F.col("group_id").alias("low"), F.col("low").alias("lower"))
        if joins.join(onward, "low", "left_semi").isEmpty():
            return joins
        joins = stored(joins.join(onward, "low", "left").select("group_id", F.coalesce("lower", "low").alias("low")), "joined-groups")


def linked_groups(held: DataFrame) -> DataFrame:
    """``(id, group_id)`` for every id in ``held(id, key)``: the lowest id that can be reached over shared keys.

    Every group starts as one id.  In each round a group joins the lowest
    group with which it shares a key, and chains of groups that joined one
    another are followed to their end.  Keys are reduced to their lowest group
    before anything is joined to them, so a key that very many ids share is
    one row.  The number of rounds grows with the logarithm of the longest
    chain.
    """
    held = stored(held.select("id", "key").distinct(), "held-keys")
    groups = held.select("id", F.col("id").alias("group_id")).distinct()
    while True:
        now = held.join(groups, "id")
        lowest = now.groupBy("key").agg(F.min("group_id").alias("low"))
        joins = stored(now.join(lowest, "key").groupBy("group_id").agg(F.min("low").alias("low")).where("low < group_id"), "joined-groups")
        if joins.isEmpty():
            return groups
        groups = stored(groups.join(_followed(joins), "group_id", "left")
                        .select("id", F.coalesce("low", "group_id").alias("group_id")), "linked-groups")
