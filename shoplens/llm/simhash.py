"""Near-duplicate documents by SimHash fingerprints and vantage-point shards.

Fingerprints are 64-bit, and two documents are linked when theirs differ in at
most ``max_bits`` bits.  Distances between unrelated fingerprints crowd around
32, so one vantage point over all 64 bits could rule out next to nothing.  The
bits are therefore cut into blocks, and every choice of blocks of which a
linked pair must agree in full makes one *view*.  Inside a view, fingerprints
are partitioned by their Hamming distance to a vantage point:  by the triangle
inequality, a partner's distance differs by ``max_bits`` at most, so each
fingerprint is looked up in its own ring and, near the boundary, in the next
one.  Inside a ring the same bound, from a vantage point of its own, rules out
blocks that are too far apart.

A ring grows very large only where one template has very many variants.  Its
fingerprints are sent to all values halfway to a possible partner instead, and
those that meet there are linked, which takes a fixed number of rows for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.hamming_search import flip_bits
from shoplens.llm.joins import join_summary
from shoplens.session import stored

SEED = 42
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_COLUMNS = np.arange(8, dtype=np.int32) * 256
#: Vantage point of the rings: any fixed code works, this one is balanced.
VANTAGE = 0x5A3C96E17B0FD248
#: Fingerprints compared with as many others at once.
BLOCK = 1024
#: Rings of more fingerprints than this are linked through the values between them.
DENSE = 1 << 16
RING = ["view", "bits", "ring"]


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: bit i is set where more than half of the shingles' hashes have it set."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:len(words) - size]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())),
                         np.uint64, len(starts))
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _COLUMNS).ravel(), minlength=2048)
    ones = (counts.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, code)``: each document's fingerprint as a signed 64-bit integer."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "code": codes.view(np.int64)})

    return docs.select("doc_id", "text").where("doc_id is not null").mapInPandas(run, "doc_id long, code long")


def view_masks(max_bits: int) -> list[int]:
    """Masks of the bits on which a linked pair agrees in at least one case.

    With ``max_bits + 2`` blocks, ``max_bits`` differing bits leave at least
    two blocks untouched, so some pair of blocks is equal.
    """
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _ring_links(codes: np.ndarray, home: np.ndarray, max_bits: int) -> np.ndarray:
    """Links within one ring, as rows (a, b) that connect whatever is within reach.

    Codes are put in order of their distance to the first one.  Two of them are
    at least as far apart as these distances differ, so each block is compared
    with the following ones up to ``max_bits`` further out.
    """
    far = np.bitwise_count(codes ^ codes[0]).astype(int)
    order = np.argsort(far, kind="stable")
    codes, home, far = codes[order], home[order], far[order]
    root = np.arange(len(codes))
    for low in range(0, len(codes), BLOCK):
        block = slice(low, low + BLOCK)
        reach = np.searchsorted(far, far[block][-1] + max_bits, "right")
        for start in range(low, reach, BLOCK):
            other = slice(start, min(start + BLOCK, reach))
            near = (np.bitwise_count(codes[block, None] ^ codes[other]) <= max_bits) & (home[block, None] | home[other])
            a, b = np.nonzero(near & (root[block, None] != root[other]))
            root = _joined(root, a + low, b + start)
    moved = np.flatnonzero(root != np.arange(len(codes)))
    return np.stack([codes[root[moved]], codes[moved]])


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first position that each one reaches, once the pairs (a, b) are tied as well."""
    while len(a):
        low, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all() and (root[a] == root[b]).all():
            break
    return root


def _links(batches: Iterator[pd.DataFrame], max_bits: int, dense: int) -> Iterator[pd.DataFrame]:
    """Links inside the rings of a partition, whose rows come sorted by ring.

    Rings of more than ``dense`` codes are not compared; their codes come out as ``a`` with no ``b``.
    """
    rest = crowded = None

    def out(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"a": a.view(np.int64), "b": pd.array(b.view(np.int64), "Int64")})

    def unlinked(codes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"a": codes.to_numpy(), "b": pd.array([None] * len(codes), "Int64")})

    def rings(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        key = rows[RING].to_numpy()
        codes, home = rows["code"].to_numpy().view(np.uint64), rows["home"].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1, [len(rows)]])
        sizes = np.diff(cuts)
        group = np.repeat(np.arange(len(sizes)), sizes)
        small = sizes[group] <= 32
        found = [np.empty((2, 0), np.uint64)]
        for step in range(1, min(32, sizes.max())):
            near = ((group[step:] == group[:-step]) & small[step:] & (home[step:] | home[:-step])
                    & (np.bitwise_count(codes[step:] ^ codes[:-step]) <= max_bits))
            found.append(np.stack([codes[:-step][near], codes[step:][near]]))
        yield out(*np.concatenate(found, axis=1))
        for at in np.flatnonzero(sizes > 32):
            ring = slice(cuts[at], cuts[at + 1])
            if sizes[at] > dense:
                yield unlinked(rows["code"].iloc[ring])
            else:
                yield out(*_ring_links(codes[ring], home[ring], max_bits))

    for batch in batches:
        if crowded is not None:
            more = (batch[RING] == crowded).all(axis=1)
            yield unlinked(batch["code"][more])
            batch = batch[~more]
            if not len(batch):
                continue
            crowded = None
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rows[RING].iloc[-1]
        open_ring = (rows[RING] == last).all(axis=1).to_numpy()
        rest = rows[open_ring].reset_index(drop=True)
        if not open_ring.all():
            yield from rings(rows[~open_ring])
        if len(rest) > dense:
            yield unlinked(rest["code"])
            rest, crowded = None, last
    if rest is not None:
        yield from rings(rest)


def _links_through_middles(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all close ``code`` values, however many are close to each other.

    Two codes are close exactly if some value lies within half of ``max_bits``
    of the one and within the rest of it of the other.  Every code goes to all
    such values, and those that meet are tied to the smallest of the nearer ones.
    """
    half = max_bits // 2
    start = codes.select("code", F.col("code").alias("middle"))
    sent = [flip_bits(start, "middle", F.lit(64), flips).withColumn("flips", F.lit(flips)) for flips in range(max_bits - half + 1)]
    nearest = F.min(F.when(F.col("flips") <= half, F.col("code"))).over(Window.partitionBy("middle"))
    return reduce(DataFrame.unionByName, sent).select(nearest.alias("a"), F.col("code").alias("b")).where("a <> b")


def link_fingerprints(codes: DataFrame, max_bits: int, dense: int = DENSE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``code`` values within ``max_bits`` of each other.

    Codes are linked through enough of these pairs to be connected whenever a
    chain of close pairs connects them; not every close pair is listed.  Rings
    of more than ``dense`` codes are linked through the values between them.
    """
    width = max_bits + 1
    views = F.array(*[F.struct(F.lit(i).alias("view"), F.lit(_signed(m)).alias("mask"))
                      for i, m in enumerate(view_masks(max_bits))])
    ringed = (codes.select("code", F.explode(views).alias("v"))
              .select("code", "v.view", F.col("code").bitwiseAND(F.col("v.mask")).alias("bits"),
                      F.bit_count(F.col("code").bitwiseXOR(F.lit(_signed(VANTAGE)))).alias("far")))
    ring = F.floor(F.col("far") / width).cast("int")
    # A partner further out lies in the next ring at most, and only if this one is near the border.
    rings = F.when(F.col("far") % width > 0, F.array(ring, ring + 1)).otherwise(F.array(ring))
    placed = ringed.select("view", "bits", "code", ring.alias("own"), F.explode(rings).alias("ring"))
    found = stored(placed.select(*RING, "code", (F.col("own") == F.col("ring")).alias("home"))
                   .repartition(*RING).sortWithinPartitions(*RING)
                   .mapInPandas(lambda batches: _links(batches, max_bits, dense), "a long, b long"), "fingerprint-links")
    crowded = found.where("b is null").select(F.col("a").alias("code")).distinct()
    return found.where("b is not null").unionByName(_links_through_middles(crowded, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are connected by steps of ``max_bits`` bits or fewer.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored
    and rows without an id are left out.  Words are runs of characters other
    than ASCII blanks, with A-Z in lower case.  Returns ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id in
    the group.  A null, empty or blank text has fingerprint zero and is linked
    like any other; a text of fewer words than a shingle is one shingle.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("code").agg(F.min("doc_id").alias("first_doc"))
    # Equal fingerprints are one node from here on, so copies cost nothing.
    groups = connected_components(link_fingerprints(distinct.select("code"), max_bits))
    lowest = (distinct.join(groups, distinct["code"] == groups["node"], "left")
              .select("code", "first_doc", F.coalesce("component", "code").alias("component")))
    names = lowest.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = join_summary(lowest, names, "component").select("code", "component_id")
    return prints.join(named, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
