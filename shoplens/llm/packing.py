"""Packing documents into training sequences of a fixed number of tokens.

Every task keeps a fixed number of windows open.  A document fills whole
windows first; what is left goes to the open window that it fills best.  When
it fits in none, the fullest window is topped up, if the gap is worth a cut,
and closed.  Windows still open at the end of a task are taken apart, and the
pieces of many tasks are packed again in the same way.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import stored

#: How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Windows open in a merge; whatever they lack at its end is padding.
MERGE_WINDOWS = 4
#: Documents whose tokens are held in memory at once.
SLICE = 500
END_OF_TEXT = "<|endoftext|>"
#: Runs of blanks this long are cut by hand: the split pattern steps back through a run and gives up at about a million.
LONG_RUN = 100_000
_LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG_RUN)  # white space as the split pattern has it

_encoders: dict[int, tiktoken.Encoding] = {}


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once per Python process."""
    key = zlib.crc32(ranks)
    if key not in _encoders:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encoders[key] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table,
                                           special_tokens={END_OF_TEXT: len(table)})
    return _encoders[key]


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text, end-of-text marks read as such, however long its runs of blanks are.

    The split pattern makes one piece of a run of blanks but for its last one,
    which goes with the next word; a run that ends the text is one piece.
    """
    ids, at = [], 0
    for run in _LONG_BLANKS.finditer(text) if len(text) >= LONG_RUN else ():
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode(text[at:run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


class OpenWindows:
    """At most ``limit`` open windows of ``size`` tokens, with best-fit placement."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self.free: list[tuple[int, int]] = []  # (tokens free, window), ascending
        self.count = 0

    def open(self) -> int:
        self.count += 1
        return self.count - 1

    def place(self, length: int) -> tuple[int, int] | None:
        """(window, offset) for a piece, or None when a window must be closed first."""
        at = bisect_left(self.free, (length, -1))
        if at < len(self.free):
            free, window = self.free.pop(at)
        elif len(self.free) < self.limit:
            free, window = self.size, self.open()
        else:
            return None
        if free > length:
            insort(self.free, (free - length, window))
        return window, self.size - free

    def lay(self, length: int, min_cut: int) -> list[tuple[int, int, int, int]]:
        """Places ``length`` tokens; (start, length, window, offset) of each piece they are cut into."""
        out, at = [], 0
        while length - at >= self.size:
            out.append((at, self.size, self.open(), 0))
            at += self.size
        while at < length:
            spot = self.place(length - at)
            if spot:
                return [*out, (at, length - at, *spot)]
            gap, window = self.free.pop(0)
            if gap >= min_cut:
                out.append((at, gap, window, self.size - gap))
                at += gap
        return out


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _first_pass(ranks, end_id: int, size: int, limit: int, min_cut: int, with_ids: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = encoder(ranks.value)
        windows, part = OpenWindows(size, limit), TaskContext.get().partitionId()
        waiting: list[tuple] = []  # pieces of windows that are still open

        def frame(rows: list[tuple], is_open: bool) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "window", "offset", "ids"])
            out["ids_crc32"] = [_crc(ids) for ids in out["ids"]]
            if not (with_ids or is_open):
                out["ids"] = None
            out["part"], out["open"] = part, is_open
            return out

        for batch in (whole[at:at + SLICE] for whole in batches for at in range(0, len(whole), SLICE)):
            rows = waiting
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array(token_ids(encoding, text or "") + [end_id], np.int32)
                rows += [(doc, start, length, len(ids), window, offset, ids[start:start + length])
                         for start, length, window, offset in windows.lay(len(ids), min_cut)]
            still = {window for _, window in windows.free}
            waiting = [row for row in rows if row[4] in still]
            yield frame([row for row in rows if row[4] not in still], False)
        yield frame(waiting, True)

    return run


def _merge(size: int, limit: int, min_cut: int, with_ids: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows, part = OpenWindows(size, limit), TaskContext.get().partitionId()
        for batch in batches:
            rows = [(doc, first + start, length, _crc(ids[start:start + length]), total, window, offset,
                     ids[start:start + length] if with_ids else None)
                    for doc, first, total, ids in zip(batch["doc_id"], batch["start"], batch["doc_tokens"], batch["ids"])
                    for start, length, window, offset in windows.lay(len(ids), min_cut)]
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "window",
                                              "offset", "ids"])
            out["part"], out["open"] = part, True
            yield out

    return run


def pack_documents(docs: DataFrame, ranks_path: str, end_id: int, size: int = 2048, open_windows: int = 64,
                   min_cut: int = 64, tasks_merged: int = 16, with_ids: bool = True) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and rows
    without an id are left out.  A document is its tokens under the byte-level
    BPE ranks in ``ranks_path`` and then ``end_id``; a null or empty text is
    ``end_id`` alone.  Returns one row per piece: ``doc_id``, ``start`` (of
    its tokens in the document), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence and, unless ``with_ids`` is false, ``ids``.
    Pieces of a sequence lie side by side from offset 0; the rest is padding.

    A gap of ``min_cut`` tokens or more is filled by cutting the next
    document.  ``tasks_merged`` tasks share one merge of leftover pieces.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    pieces = stored(texts.mapInPandas(
        _first_pass(ranks, end_id, size, open_windows, min_cut, with_ids),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, window long, offset long, "
        "ids array<int>, part long, open boolean"), "pieces")
    left = (pieces.where("open").repartition(F.floor(F.col("part") / tasks_merged))
            .sortWithinPartitions(F.desc("length"), "doc_id", "start")
            .mapInPandas(_merge(size, MERGE_WINDOWS, min_cut, with_ids), pieces.schema))
    # Both passes number their own windows: even ids are the first pass's, odd ones the merge's.
    packed = pieces.where("not open").unionByName(left).withColumn(
        "sequence_id", F.shiftleft("part", 33) + F.col("window") * 2 + F.col("open").cast("int"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
                         *(["ids"] if with_ids else []))
