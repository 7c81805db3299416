"""Removal of byte strings that an earlier document already holds, by blockwise suffix buckets.

Sorting all suffixes of a corpus at once takes many times its size.  Here a
*cover sample* of positions is drawn first: of the ``KEY``-byte strings inside
each ``length``-byte string, the one with the smallest hash.  Like a difference
cover, it gives any two equal strings a sampled position at the same distance
from their starts; unlike a periodic one, it needs a twentieth of the positions.
The hash at a sampled position is its name, or rank.

1. Names are counted over the corpus, packed to six bytes each.  A string whose
   name occurs in one document alone is not repeated.
2. Suffixes with a repeated name fall into one bucket per name.  Buckets are
   read one at a time in order of document, and only the distinct strings of
   the open one are kept in memory, each with the first document that holds it.

Documents are dealt into cells of a few megabytes, so that steps exchange
packed lists per cell instead of one row per position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.substring_dedup import first_holders
from shoplens.llm.words import sliding_min, window_hashes

KEY = 16
CELL_BYTES = 8 << 20
_LOW = np.uint64((1 << 48) - 1)
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _pack(names: np.ndarray) -> bytes:
    """The low six bytes of each name."""
    return np.ascontiguousarray(names).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def _runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, name) of each run of string starts that share a name."""
    names = sliding_min(window_hashes(np.frombuffer(text, np.uint8).astype(np.uint64), KEY), length - KEY + 1)
    if not len(names):
        return np.empty(0, np.int64), np.empty(0, np.int64), names
    starts = np.concatenate([[0], np.flatnonzero(names[1:] != names[:-1]) + 1])
    return starts, np.append(starts[1:], len(names)), names[starts]


def _name_lists(texts: pd.DataFrame, length: int, buckets: int) -> pd.DataFrame:
    """The names in a cell, each once per document, as a packed list per bucket."""
    names = np.concatenate([np.empty(0, np.uint64)] + [np.unique(_runs(t, length)[2]) for t in texts["text"]])
    # Smallest hashes crowd near zero; multiplied by an odd number they spread evenly.
    bucket = ((names * SPREAD >> np.uint64(24)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, cuts = np.unique(bucket[order], return_index=True)
    return pd.DataFrame({"bucket": used.astype(np.int32), "cell": np.int32(texts["cell"].iloc[0]),
                         "names": [_pack(part) for part in np.split(names[order], cuts[1:])] if len(used) else []})


def _repeated(lists: pd.DataFrame) -> pd.DataFrame:
    """Per cell, its names that occur in two documents or more."""
    parts = [_unpack(p) for p in lists["names"]]
    _, which, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    # One look-up for all cells: searching the whole bucket for each would take the square of the corpus.
    shared = np.split(counts[which] > 1, np.cumsum([len(p) for p in parts])[:-1])
    return pd.DataFrame({"cell": lists["cell"], "names": [_pack(np.unique(p[s])) for p, s in zip(parts, shared)]})


def _suffixes(texts: pd.DataFrame, marks: pd.DataFrame, length: int) -> pd.DataFrame:
    """Stretches of text whose strings share a repeated name; whole copies are left out."""
    # Six-byte names never reach the last entry, so every search ends on one.
    names = np.unique(np.concatenate([np.array([~np.uint64(0)])] + [_unpack(p) for p in marks["names"].dropna()]))
    copies, rows = set(marks["doc_id"].dropna().astype(int)), []
    for doc, text in zip(texts["doc_id"], texts["text"]):
        if doc not in copies:
            starts, ends, found = _runs(text, length)
            shared = names[np.searchsorted(names, found & _LOW)] == found & _LOW
            rows += [(name, doc, a, text[a:b + length - 1]) for a, b, name in zip(
                starts[shared].tolist(), ends[shared].tolist(), found[shared].view(np.int64).tolist())]
    return pd.DataFrame(rows, columns=["name", "doc_id", "at", "stretch"])


def _held_before(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Spans covered by strings that a smaller document holds; rows come by name and document."""
    seen, seen_docs, seen_name = np.empty(0, np.uint64), np.empty(0, np.int64), None
    for batch in batches:
        sizes = np.array([len(s) for s in batch["stretch"]])
        offsets = np.cumsum(sizes) - sizes
        symbols = np.frombuffer(b"".join(batch["stretch"]), np.uint8).astype(np.uint64)
        row = np.repeat(np.arange(len(batch)), sizes - length + 1)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
        strings = window_hashes(symbols, length)[offsets[row] + inner]
        docs, names = batch["doc_id"].to_numpy()[row], batch["name"].to_numpy()[row]
        if seen_name != batch["name"].iloc[0]:
            seen, seen_docs = seen[:0], seen_docs[:0]
        distinct, first, which = np.unique(strings, return_index=True, return_inverse=True)
        earliest, at = docs[first], np.searchsorted(seen, distinct)
        known = np.append(seen, np.uint64(0))[at] == distinct
        known &= at < len(seen)
        earliest[known] = seen_docs[at[known]]
        gone = np.flatnonzero(docs > earliest[which])
        seen_name = batch["name"].iloc[-1]
        if seen_name == batch["name"].iloc[0]:  # strings kept so far stay sorted, so only new ones are put in
            seen, seen_docs = np.insert(seen, at[~known], distinct[~known]), np.insert(seen_docs, at[~known], earliest[~known])
        else:
            still_open = names[first] == seen_name
            seen, seen_docs = distinct[still_open], earliest[still_open]
        if len(gone):
            breaks = np.flatnonzero((np.diff(gone) != 1) | (np.diff(row[gone]) != 0))
            low, high = gone[np.append(0, breaks + 1)], gone[np.append(breaks, len(gone) - 1)]
            place = batch["at"].to_numpy()[row] + inner
            yield pd.DataFrame({"doc_id": docs[low], "low": place[low], "high": place[high] + length})


def _cut(texts: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
    """Each document of a cell without its spans."""
    by_doc = {doc: rows[["low", "high"]].to_numpy() for doc, rows in spans.groupby("doc_id")} if len(spans) else {}
    rows = []
    for doc, text in zip(texts["doc_id"], texts["text"]):
        kept, at, runs, last = [], 0, 0, -1
        for low, high in sorted(map(tuple, by_doc.get(doc, ()))):
            if low > last:  # spans that touch are one
                runs += 1
                kept.append(text[at:low])
            last = max(last, min(high, len(text)))
            at = last
        kept = b"".join([*kept, text[at:]])
        rows.append((doc, len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
    return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Cut every byte that is covered by a ``length``-byte string which a smaller document holds.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored
    and rows without an id are left out.  Strings are judged on the texts as
    given, in UTF-8.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` and ``kept`` (binary,
    as a cut may fall inside a character).  A null text is empty; a text
    shorter than ``length`` loses nothing; repeats inside one document stay.
    ``length`` must be ``KEY`` or more.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = total // CELL_BYTES + 1
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(cells)).cast("int").alias("cell")
    dealt = texts.select("doc_id", "text", cell).groupBy("cell")

    digests = texts.where(F.octet_length("text") >= length).select("doc_id", F.md5("text").alias("digest"))
    copies = first_holders(digests, "digest").where("doc_id > first_doc").select("doc_id")
    lists = dealt.applyInPandas(lambda t: _name_lists(t, length, cells), "bucket int, cell int, names binary")
    marks = (lists.groupBy("bucket").applyInPandas(_repeated, "cell int, names binary")
             .withColumn("doc_id", F.lit(None).cast("long"))
             .unionByName(copies.select(cell, F.lit(None).cast("binary").alias("names"), "doc_id")))
    suffixes = dealt.cogroup(marks.groupBy("cell")).applyInPandas(
        lambda t, m: _suffixes(t, m, length), "name long, doc_id long, at int, stretch binary")
    spans = (suffixes.repartition("name").sortWithinPartitions("name", "doc_id")
             .mapInPandas(lambda batches: _held_before(batches, length), "doc_id long, low int, high int")
             .unionByName(copies.select("doc_id", F.lit(0).alias("low"), F.lit(2 ** 31 - 1).alias("high"))))
    return dealt.cogroup(spans.select("doc_id", "low", "high", cell).groupBy("cell")).applyInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
