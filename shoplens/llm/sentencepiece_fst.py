"""SentencePiece encoding and decoding as a shortest path through a transducer.

The transducer reads a normalised text and writes pieces.  Its arcs are the
model's pieces, and for characters that no piece covers, their bytes.  Its
states remember the last piece, and two pieces may follow each other only if
merging their joint text gives the same two back.  That condition carries the
model's merge order, which sums of piece scores cannot express.  Every piece
weighs 0 and a forbidden step weighs infinity, so under the tropical semiring
(add along a path, take the least of several) the shortest path is the one
segmentation that the merges produce.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import DataFrame

SPACE = "▁"
#: Documents whose pieces are held in memory at once, and entries remembered per Python process.
SLICE, REMEMBERED = 500, 1_000_000


class PieceTransducer:
    """A byte-pair model with byte fallback, compiled from the bytes of its model file."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        ordinary = [i for i in range(size) if not (self.processor.is_byte(i) or self.processor.is_control(i)
                                                   or self.processor.is_unknown(i) or self.processor.is_unused(i))]
        self.ids = {self.processor.id_to_piece(i): i for i in ordinary}
        self.scores = {piece: self.processor.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.heads = {piece[:size]: False for piece in self.ids for size in range(1, len(piece))} | dict.fromkeys(self.ids, True)
        self.surface = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.surface |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.parts = self.cutter().findall
        self.follows: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def cutter(self) -> re.Pattern:
        """Matches the parts into which any text falls because no piece spans two of them.

        A part ends before a blank, around a line feed, and after a letter or
        digit that a sign follows.  Signs that some piece joins to the
        character before them are told by looking at all pieces.
        """
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            return re.compile("(?s).+")
        joined = {a for p in self.ids for a, b in zip(p, p[1:]) if re.match(r"\w\W", a + b)}
        last = rf"[^\W{re.escape(''.join(sorted(joined)))}](?!\w)"
        return re.compile(rf"{SPACE}*[^{SPACE}\n]*?{last}|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scored pair, leftmost first, while there is one."""
        pieces = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(pieces, pieces[1:])) if a + b in self.ids),
                       default=None)
            if best is None:
                return pieces
            at = -best[1]
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]

    def may_follow(self, left: str, right: str) -> bool:
        allowed = self.follows.get((left, right))
        if allowed is None:
            allowed = self.merge(left + right) == [left, right]
            if len(self.follows) < REMEMBERED:
                self.follows[left, right] = allowed
        return allowed

    def longest_at(self, text: str, at: int) -> str:
        """The longest piece that starts at a position; a character in no piece stands for its bytes."""
        best, stop = text[at], at + 1
        while stop <= len(text) and (whole := self.heads.get(text[at:stop])) is not None:
            if whole:
                best = text[at:stop]
            stop += 1
        return best

    def shorter(self, piece: str) -> str:
        """The next shorter piece that starts likewise; empty when there is none."""
        for size in range(len(piece) - 1, 0, -1):
            if piece[:size] in self.ids:
                return piece[:size]
        return piece[0] if len(piece) > 1 else ""

    def shortest_path(self, text: str) -> tuple[int, ...]:
        """Ids of the pieces of a normalised text.

        Arcs weigh nothing or infinitely much, so the first path to reach the
        end is the shortest.  Positions from which none does are remembered.
        """
        ids, path, at, dead = self.ids, [], 0, set()
        piece = self.longest_at(text, 0)
        while at < len(text):
            if not piece:
                dead.add(at)
                piece = path.pop()
                at -= len(piece)
                piece = self.shorter(piece)
            elif at + len(piece) in dead or path and path[-1] in ids and not self.may_follow(path[-1], piece):
                piece = self.shorter(piece)
            else:
                path.append(piece)
                at += len(piece)
                piece = self.longest_at(text, at) if at < len(text) else ""
        return tuple(chain.from_iterable((ids[p],) if p in ids else [self.byte_ids[b] for b in p.encode()] for p in path))

    def encode(self, text: str | None) -> np.ndarray:
        found, known = [], self.known
        for part in self.parts(self.processor.normalize(text or "")):
            path = known.get(part)
            if path is None:
                path = self.shortest_path(part)
                if len(known) < REMEMBERED and len(part) < 64:
                    known[part] = path
            found.append(path)
        return np.fromiter(chain.from_iterable(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the blank that normalising puts in front; broken bytes become U+FFFD."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


_compiled: dict[int, PieceTransducer] = {}


def compiled(model: bytes) -> PieceTransducer:
    """The transducer of a model, compiled once per Python process."""
    key = xxhash.xxh64_intdigest(model)
    if key not in _compiled:
        _compiled[key] = PieceTransducer(model)
    return _compiled[key]


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``ids`` and ``restored`` (whether decoding gives the text back) of each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text has no pieces.  The model must be a byte-pair one with byte
    fallback; its file is read here and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = compiled(model.value)
        for batch in (whole[at:at + SLICE] for whole in batches for at in range(0, len(whole), SLICE)):
            ids = [pieces.encode(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_pieces": [len(i) for i in ids], "ids": ids,
                "restored": [pieces.decode(i) == (t or "") for i, t in zip(ids, batch["text"])]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_pieces long, ids array<int>, restored boolean")
