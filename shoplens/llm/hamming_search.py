"""Exact nearest neighbours among 64-bit codes by incremental multi-index hashing.

Codes are indexed by each of their segments.  A query looks up all segment
values within a radius of its own, and the radius grows by one each round.
With m segments, every code within m * r + m - 1 bits has been met after radius
r, because at least one of its segments differs in r bits or fewer.  A query is
finished once its k-th neighbour is within that bound.

Segments are about as wide as the binary logarithm of the number of codes, so
that one segment value leads to a few codes in a table of any size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import stored


def segment_edges(codes: int) -> list[int]:
    """Where to cut 64 bits into two to four segments, for a table of so many codes."""
    segments = min(4, max(2, round(64 / math.log2(max(codes, 2)))))
    return [64 * i // segments for i in range(segments + 1)]


def sign_code(embedding: str | Column = "embedding", bits: int = 64) -> Column:
    """A vector as a code: bit i is set where component i is positive; null for a null vector."""
    vector = F.col(embedding) if isinstance(embedding, str) else embedding
    numbered = F.transform(F.slice(vector, 1, bits), lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(numbered, F.lit(0).cast("long"), lambda code, bit: code.bitwiseOR(bit))


def _segment(code: Column, start: int, end: int) -> Column:
    return F.shiftrightunsigned(code, start).bitwiseAND(F.lit(2 ** (end - start) - 1))


def _segments(code: str, edges: list[int]) -> Column:
    """One row per segment of a code: its number, width and value."""
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias("segment"), F.lit(b - a).alias("width"), _segment(F.col(code), a, b).alias("value"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))])).alias("p")


def flip_bits(rows: DataFrame, value: str, width: Column, flips: int) -> DataFrame:
    """Each row once for every way to flip exactly ``flips`` of the lowest ``width`` bits of ``value`` (long)."""
    rows = rows.withColumn("_flipped", F.lit(-1))
    for _ in range(flips):
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_flipped"))
        rows = (rows.where(F.col("_flipped") < width - 1)
                .withColumn("_flipped", F.explode(F.sequence(F.col("_flipped") + 1, width - 1)))
                .withColumn(value, F.col(value).bitwiseXOR(bit)))
    return rows.drop("_flipped")


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query, the ``k`` other rows whose codes differ in the fewest bits, smaller ids first.

    Both tables have ``id`` (unique) and ``code`` (long); further columns are
    ignored, and rows without an id or a code are left out.  Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``distance``.  A query gets
    fewer than ``k`` rows only if there are no more; a row with the query's
    own id is not its neighbour.
    """
    edges = segment_edges(rows.count())
    segments = len(edges) - 1
    by_id = Window.partitionBy("code").orderBy("id")
    # Of equal codes only the k + 1 smallest ids can ever be among the nearest.
    few = (rows.select("id", "code").dropna().withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
           .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    index = stored(few.select("code", "ids", _segments("code", edges)).select("p.segment", "p.value", "code", "ids"), "code-index")
    best = None
    active = stored(queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).dropna(), "code-queries")
    nearest = Window.partitionBy("query_id").orderBy("distance", "id")
    for radius in range(max(b - a for a, b in zip(edges, edges[1:])) + 1):
        probes = flip_bits(active.select("query_id", "query", _segments("query", edges)).select("query_id", "query", "p.*"),
                           "value", F.col("width"), radius)
        differing = F.col("query").bitwiseXOR(F.col("code"))
        # A code is taken where it is met first: at its closest segment, the lowest of these.
        met = F.array_min(F.array(*[F.struct(F.bit_count(_segment(differing, a, b)), F.lit(i)) for i, (a, b) in enumerate(zip(edges, edges[1:]))]))
        # Spark takes the probes for as few as the queries and would broadcast them, so the join is named.
        found = (probes.join(index.hint("merge"), ["segment", "value"])
                 .where(met == F.struct(F.lit(radius), F.col("segment")))
                 .select("query_id", F.explode("ids").alias("id"), F.bit_count(differing).alias("distance"))
                 .where("id <> query_id"))
        best = found if best is None else best.unionByName(found)
        best = stored(best.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).drop("rank"), "nearest")
        done = (best.groupBy("query_id").agg(F.count("*").alias("n"), F.max("distance").alias("furthest"))
                .where((F.col("n") == k) & (F.col("furthest") <= segments * radius + segments - 1)))
        active = stored(active.join(done, "query_id", "left_anti"), "code-queries")
        if active.isEmpty():
            break
    return best.withColumn("rank", F.row_number().over(nearest)).select("query_id", "rank", "id", "distance")
