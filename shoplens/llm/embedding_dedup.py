"""Near-duplicate embeddings: groups by sorted projection passes, links by exact counts.

Each pass draws random hyperplanes and writes down, vector by vector, on which
side of each it lies.  Vectors with a small angle between them mostly agree, so
in lexicographic order of these bits they tend to be neighbours.  A bounded
window of neighbours is compared exactly, and what hangs together in any pass
is a group.  Windows reach across the borders of partitions.  A pair missed in
one pass by an early differing bit has an independent chance in every other.
The more vectors a label has, the more of them lie between the two of a pair, so
large labels get more passes.

A window shows only some of a vector's links when its group is large.  So every
group is then cut into blocks, and each two blocks are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.joins import join_summary
from shoplens.session import stored

BITS = 48
#: Vectors compared in one matrix product.
BLOCK = 256
#: Vectors of a group that one task compares with as many others.
GROUP_BLOCK = 2048
#: Labels with more vectors than this may need more passes than the others.
LARGE = 1_000_000
PAIR = ["component", "low", "high"]


def passes_needed(vectors: str | Column, least: float, window: int, missed: float) -> Column:
    """Passes after which a pair with a cosine of ``least`` among so many vectors is missed with chance ``missed``.

    A pass puts the pair ``window`` places apart or less if the first
    ``log2(vectors / window)`` bits agree, where codes are spread evenly.
    """
    agree = 1 - math.acos(least) / math.pi
    met = F.pow(F.lit(agree), F.log2(vectors) - math.log2(window))
    return F.ceil(F.lit(math.log(missed)) / F.log(1 - met)).cast("int")


def _codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every vector once for each of its ``passes``, with its sides as one integer."""
    planes: dict[tuple[int, int], np.ndarray] = {}
    weights = 1 << np.arange(BITS, dtype=np.int64)[::-1]
    for batch in batches:
        for size, rows in batch.groupby("size"):
            vectors, passes = np.stack(rows["embedding"]).astype(float), rows.pop("passes").to_numpy()
            for number in range(passes.max()):
                if (size, number) not in planes:
                    planes[size, number] = np.random.default_rng([size, number]).standard_normal((size, BITS))
                taken = passes > number
                codes = (vectors[taken] @ planes[size, number] > 0) @ weights
                yield rows[taken].assign(**{"pass": number, "code": codes})


def _unit(embeddings: pd.Series) -> np.ndarray:
    """Vectors of equal size as rows of length one."""
    vectors = np.stack(embeddings).astype(float)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _first_reached(close: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links, the first row that it hangs together with."""
    first = np.arange(len(close))
    while True:
        lower = np.minimum(first, np.where(close, first, len(close)).min(1))
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _neighbours(batches: Iterator[pd.DataFrame], window: int, least: float) -> Iterator[pd.DataFrame]:
    """Ties between vectors of one pass and label that links within ``window`` places connect.

    A link is a cosine of at least ``least``.  Rows with a ``part`` are compared with those of other parts only.
    """
    before = None
    for batch in batches:
        rows = pd.concat([before, batch], ignore_index=True)
        before = rows.tail(window)
        for _, run in rows.groupby(["pass", "label", "size"], sort=False):
            vectors, nodes = _unit(run["embedding"]), run["node"].to_numpy()
            for start in range(0, len(run), BLOCK):
                strip = slice(max(0, start - window), start + BLOCK)
                close = vectors[strip] @ vectors[strip].T >= least
                at = np.arange(len(close))
                close &= (np.abs(at[:, None] - at) <= window) & (at[:, None] != at)
                if "part" in run:
                    part = run["part"].to_numpy()[strip]
                    close &= part[:, None] != part
                if close.any():
                    close |= close.T
                    first = _first_reached(close)
                    tied = first < at
                    yield pd.DataFrame({"a": nodes[strip][first[tied]], "b": nodes[strip][tied]})


def _neighbours_and_ends(batches: Iterator[pd.DataFrame], window: int, least: float) -> Iterator[pd.DataFrame]:
    """The ties inside a partition, and its first and last ``window`` rows for comparison across its borders."""
    first = last = None
    seen = 0

    def watched() -> Iterator[pd.DataFrame]:
        nonlocal first, last, seen
        for batch in batches:
            early = max(0, window - seen)
            first = pd.concat([first, batch.iloc[:early]])
            last = pd.concat([last, batch.iloc[early:]]).tail(window)
            seen += len(batch)
            yield batch

    blank = ["part", "pass", "label", "size", "code", "node", "embedding"]
    for ties in _neighbours(watched(), window, least):
        yield ties.assign(**dict.fromkeys(blank))
    if seen:
        yield pd.concat([first, last]).assign(a=None, b=None, part=TaskContext.get().partitionId())


def _whole_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each two blocks, which lie next to each other, in one piece."""
    rest = None
    for batch in batches:
        rows = pd.concat([rest, batch], ignore_index=True)
        keys = rows[PAIR].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
        for start, end in zip(starts[:-1], starts[1:]):
            yield rows.iloc[start:end]
        rest = rows.iloc[starts[-1]:]
    if rest is not None:
        yield rest


def _counts(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """How many vectors, copies included, each vector of two blocks links to in the other one."""
    for rows in _whole_pairs(batches):
        vectors, copies = _unit(rows["embedding"]), rows["copies"].to_numpy()
        same = rows["low"].iat[0] == rows["high"].iat[0]
        left = np.flatnonzero(rows["block"] == rows["low"])
        right = np.flatnonzero(rows["block"] == rows["high"])
        others = np.zeros(len(rows), dtype=np.int64)
        for start in range(0, len(left), BLOCK):
            some = left[start:start + BLOCK]
            close = (vectors[some] @ vectors[right].T >= least) & (some[:, None] != right)
            others[some] += close @ copies[right]
            if not same:
                others[right] += copies[some] @ close
        yield pd.DataFrame({"node": rows["node"].to_numpy(), "others": others})


def _links_in_groups(nodes: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """``(node, others)``: with how many vectors of its group each node has a cosine of at least ``least``.

    ``nodes`` has ``node``, ``copies`` and ``embedding``; ``groups`` has ``node`` and ``component``.
    """
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / GROUP_BLOCK).cast("int").alias("blocks"))
    placed = (join_summary(groups, blocks, "component")
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
              .join(nodes.select("node", "copies", "embedding"), "node")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "node", "copies", "embedding"))
    return (placed.repartition(*PAIR).sortWithinPartitions(*PAIR)
            .mapInPandas(lambda batches: _counts(batches, least), "node long, others long")
            .groupBy("node").agg(F.sum("others").alias("others")))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, passes: int = 24, window: int = 64,
                           missed: float = 0.01) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``, and group them.

    ``vectors`` needs ``vec_id`` (unique), ``embedding`` (array of numbers) and
    ``label``.  Returns ``vec_id``, ``n_links`` (other vectors linked to it
    directly), ``component_id`` (smallest id reachable) and ``kept`` (whether
    that is its own).  Equal vectors of a label are one node, however many
    there are.  Vectors without a label, null, zero, empty or with null or
    non-finite components link with nothing; so do vectors of different length.
    Every link is checked in double precision, and inside a group all are
    counted.  A close pair that no pass brings together, nor any chain of
    links, may be missed; fewer are with more ``passes`` or a wider ``window``.
    Labels of more than ``LARGE`` vectors get as many more passes as keep the
    chance of that near ``missed`` for vectors spread evenly.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    digest = F.md5(F.concat_ws(",", F.col("label").cast("string"), F.col("embedding").cast("array<string>")))
    rows = vectors.select("vec_id", "label", "embedding", F.when(sound, digest).alias("digest"))
    groups = rows.where("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    members = stored(rows.where("digest is not null").select("vec_id", "digest"), "vector-digests")
    nodes = stored(rows.join(groups, (F.col("vec_id") == F.col("node")) & (rows["digest"] == groups["digest"])).select(
        "node", "copies", "label", F.size("embedding").alias("size"), "embedding"), "vector-nodes")

    # At most one row for every million vectors, so this is small enough to broadcast.
    large = (nodes.groupBy("label", "size").agg(F.count("*").alias("n")).where(F.col("n") > LARGE)
             .select("label", "size", passes_needed("n", least, window, missed).alias("needed")))
    planned = (nodes.join(F.broadcast(large), ["label", "size"], "left")
               .select("node", "label", "size", "embedding", F.greatest(F.lit(passes), "needed").alias("passes")))
    codes = "node long, label {}, size int, embedding {}, pass int, code long".format(
        *(nodes.schema[c].dataType.simpleString() for c in ("label", "embedding")))
    order = ["pass", "label", "size", "code", "node"]
    compared = stored(
        planned.mapInPandas(_codes, codes)
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInPandas(lambda batches: _neighbours_and_ends(batches, window, least), f"a long, b long, part int, {codes}"), "vector-ties")
    across = (compared.where("part is not null").drop("a", "b")
              .repartition("pass", "label", "size").sortWithinPartitions(*order)
              .mapInPandas(lambda batches: _neighbours(batches, window, least), "a long, b long"))
    found = stored(connected_components(compared.where("part is null").select("a", "b").unionByName(across)), "vector-groups")

    linked = _links_in_groups(nodes, found, least).withColumnRenamed("node", "a")
    named = (groups.join(linked, groups["node"] == linked["a"], "left")
             .join(found.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
             .select("digest", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    alone = rows.where("digest is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (join_summary(members, named, "digest").select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
