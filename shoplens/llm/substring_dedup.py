"""Removal of word passages that an earlier document already holds.

A passage is removed where ``min_words`` consecutive words also stand in a
document with a smaller id.  Whole copies of a text are recognised by digest
first.  For the rest, repeats are found level by level, doubling the length:

1. Half-length windows.  Of the half-length windows inside each full window,
   the one with the smallest hash stands for it, so about one word in
   fourteen is looked at, and equal full windows always choose equal halves.
   A half that occurs in one document alone rules out every window it stands
   for.
2. Full windows, only where the half was repeated.  Those that an earlier
   document holds as well are removed.

No longer level is needed: a passage that is longer is covered by its full
windows already.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.joins import join_summary
from shoplens.llm.words import WordHashes, covered, sliding_min, window_hashes

DEFAULT_WORDS = 50


def _half_windows(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[pd.DataFrame]:
    """One row per document and half-length window that stands for a full window."""
    hashes, half = WordHashes(), (min_words + 1) // 2
    for batch in batches:
        found, ids = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for doc, text in zip(batch["doc_id"], batch["text"]):
            halves = window_hashes(hashes.of(text.encode().split()), half)
            chosen = np.unique(sliding_min(halves, min_words - half + 1))
            found.append(chosen)
            ids.append(np.full(len(chosen), doc))
        yield pd.DataFrame({"half": np.concatenate(found).view(np.int64), "doc_id": np.concatenate(ids)})


def _full_windows(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[pd.DataFrame]:
    """One row per full window whose half-length window is repeated."""
    hashes, half = WordHashes(), (min_words + 1) // 2
    for batch in batches:
        out = [np.empty((3, 0), np.int64)]
        for doc, text, halves in zip(batch["doc_id"], batch["text"], batch["halves"]):
            words = hashes.of(text.encode().split())
            chosen = sliding_min(window_hashes(words, half), min_words - half + 1)
            starts = np.flatnonzero(np.isin(chosen, np.asarray(halves, np.int64).view(np.uint64)))
            out.append(np.stack([window_hashes(words, min_words)[starts].view(np.int64),
                                 np.full(len(starts), doc), starts]))
        window, ids, starts = np.concatenate(out, axis=1)
        yield pd.DataFrame({"window": window, "doc_id": ids, "start": starts.astype(np.int32)})


def _cut(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Each document without the words that its repeated windows cover; carried columns pass through."""
    for batch in batches:
        counts, removed_counts, digests, texts = [], [], [], []
        for text, copy, starts in zip(*(batch[c].to_pylist() for c in ("text", "copy", "starts"))):
            words = (text or "").encode().split()
            total = len(words)
            if copy and total >= min_words:
                words = []
            elif starts is not None:
                gone = covered(np.asarray(starts, np.int64), min_words, total)
                words = [w for w, out in zip(words, gone) if not out]
            kept = b" ".join(words)
            counts.append(total)
            removed_counts.append(total - len(words))
            digests.append(hashlib.sha256(kept).hexdigest())
            texts.append(text if total == len(words) else kept.decode())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed_counts, pa.int64()),
             pa.array(digests, pa.string()), pa.array(texts, pa.string()), batch["carried"]],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text", "carried"])


def first_holders(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` (key, doc_id, ...) whose key also occurs in a document with another id.

    Adds ``first_doc``, the smallest id that holds the key.  The smallest and
    largest id are combined before the shuffle, so a key that very many
    documents share costs one row per task.
    """
    ends = (rows.groupBy(key).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
            .where("first_doc < last_doc").drop("last_doc"))
    return join_summary(rows, ends, key)


def remove_repeated_passages(docs: DataFrame, min_words: int = DEFAULT_WORDS,
                             carry: Sequence[str] = ()) -> DataFrame:
    """Cut passages of ``min_words`` words or more that an earlier document holds.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored
    and rows without an id are left out.  Returns one row per document: ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` (of the kept words joined by one space) and
    ``kept_text`` (the text as it was where nothing is removed, else the kept
    words joined by one space).  Columns named in ``carry`` come back as they
    are, in a struct called ``carried``, which is left out when there are none.

    A null or empty text has no words and keeps
    its text; a text shorter than ``min_words`` loses nothing; an empty table
    gives an empty result.  Repeats inside one document stay.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    digests = texts.where("text is not null").select("doc_id", F.md5("text").alias("digest"))
    copies = first_holders(digests, "digest").where("doc_id > first_doc").select("doc_id")

    halves = texts.where("text is not null").mapInPandas(
        lambda batches: _half_windows(batches, min_words), "half long, doc_id long")
    repeated = first_holders(halves, "half").groupBy("doc_id").agg(F.collect_list("half").alias("halves"))
    windows = (texts.join(repeated.join(copies, "doc_id", "left_anti"), "doc_id")
               .mapInPandas(lambda batches: _full_windows(batches, min_words),
                            "window long, doc_id long, start int"))
    starts = (first_holders(windows, "window").where("doc_id > first_doc")
              .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))

    marks = (copies.select("doc_id", F.lit(True).alias("copy"), F.lit(None).cast("array<int>").alias("starts"))
             .unionByName(starts.select("doc_id", F.lit(False).alias("copy"), "starts"))
             .withColumn("carried", F.lit(None).cast("string")))
    if carry:
        carried = docs.select("doc_id", F.struct(*carry).alias("carried"))
        marks = carried.join(marks.drop("carried"), "doc_id", "left")
    marked = texts.join(marks, "doc_id", "left").select("doc_id", "text", "copy", "starts", "carried")
    cut = marked.mapInArrow(
        lambda batches: _cut(batches, min_words),
        "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string, carried "
        + marked.schema["carried"].dataType.simpleString())
    return cut if carry else cut.drop("carried")
