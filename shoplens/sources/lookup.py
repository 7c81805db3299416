"""Copies of tables laid out for looking things up: by id, by page and by a part of a name.

A search reads a table from end to end, which is right for most filters and
wasteful for the few lookups that a shop makes all day.  These copies let it
skip nearly everything:

* rows lie in order of id, with a directory that counts them by id range, so a
  deep page costs as much as the first;
* Bloom filters on other id columns tell which row groups cannot hold a value;
* a fragment table lists the names by every three letters in them, so a
  ``contains`` looks only at names that have the rarest three of its term.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import contains_ci, fold_upper

#: Ids counted as one range in a page directory.
RANGE = 1 << 16
LETTERS = 3


def write_lookup(table: DataFrame, root: str, filtered: tuple[str, ...] = (), id_range: int = RANGE) -> None:
    """Write ``table`` in order of ``id`` with its page directory and Bloom filters on the columns ``filtered``."""
    writer = table.repartitionByRange("id").sortWithinPartitions("id").write
    for column in filtered:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(os.path.join(root, "rows"))
    ranges = (table.groupBy(F.floor(F.col("id") / id_range).alias("range"))
              .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("rows")))
    # One row per id range, so a single window over all of them stays small.
    before = F.sum("rows").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges.withColumn("before", F.coalesce(before, F.lit(0))).write.parquet(os.path.join(root, "pages"))


def read_lookup(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "rows"))


def read_page(spark: SparkSession, root: str, page: int, page_size: int) -> DataFrame:
    """Rows ``page * page_size`` and following in order of id; only the id ranges that hold them are read."""
    start = max(page, 0) * page_size
    held = spark.read.parquet(os.path.join(root, "pages")).where((F.col("before") < start + page_size) & (F.col("before") + F.col("rows") > start))
    first, last, before = held.agg(F.min("first"), F.max("last"), F.min("before")).first()
    rows = read_lookup(spark, root)
    if first is None:
        return rows.limit(0)
    return rows.where(F.col("id").between(first, last)).orderBy("id").offset(start - before).limit(page_size)


def write_fragments(table: DataFrame, column: str, root: str) -> None:
    """Write the fragment table of a text column: every three letters, without case, with the texts that have them."""
    text = fold_upper(F.col(column))
    pieces = F.expr(f"array_distinct(transform(sequence(1, length(text) - {LETTERS - 1}), i -> substring(text, i, {LETTERS})))")
    listed = (table.select("id", text.alias("text")).where(F.length("text") >= LETTERS)
              .select("id", "text", F.explode(pieces).alias("fragment")))
    listed.repartitionByRange("fragment", "id").sortWithinPartitions("fragment", "id").write.parquet(os.path.join(root, "fragments"))
    written = table.sparkSession.read.parquet(os.path.join(root, "fragments"))
    (written.groupBy("fragment").agg(F.count("*").alias("texts"))
     .repartitionByRange("fragment").sortWithinPartitions("fragment").write.parquet(os.path.join(root, "counts")))


def ids_containing(table: DataFrame, column: str, root: str, term: str) -> DataFrame:
    """``id`` of the rows whose ``column`` contains ``term``, ignoring case, as a search for it finds them.

    ``root`` holds the column's fragment table.  Terms of fewer than three
    letters are in too many names to gain from it; the table itself is read.
    """
    spark = table.sparkSession
    folded = spark.range(1).select(F.upper(F.lit(term))).first()[0]
    pieces = sorted({folded[i:i + LETTERS] for i in range(len(folded) - LETTERS + 1)})
    if not pieces:
        return table.where(contains_ci(F.col(column), term)).select("id")
    counts = {r["fragment"]: r["texts"] for r in
              spark.read.parquet(os.path.join(root, "counts")).where(F.col("fragment").isin(pieces)).collect()}
    rarest = min(pieces, key=lambda p: counts.get(p, 0))
    return (spark.read.parquet(os.path.join(root, "fragments"))
            .where((F.col("fragment") == rarest) & F.col("text").contains(folded)).select("id"))
