"""Words of a text as 64-bit hashes, and hashes of every window of words.

A word is a run of characters other than the six ASCII blanks (space, tab,
line feed, vertical tab, form feed, carriage return), which is how
``bytes.split()`` cuts UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class WordHashes(dict):
    """Word -> XXH64, remembering up to ``limit`` words so that common ones are hashed once."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _HALF)) * _SCRAMBLE
    return values ^ (values >> _HALF)


def window_hashes(symbols: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``length`` symbols, by start; empty when there are fewer.

    Built by doubling: runs of 1, 2, 4, ... symbols are joined pairwise, and
    those whose sizes add up to ``length`` are joined in turn.
    """
    count = len(symbols) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    run = _scramble(symbols + np.uint64(seed)) if seed else symbols
    size, done, out = 1, 0, None
    while True:
        if length & size:
            part = run[done:done + count]
            out = part if out is None else _scramble(out * _STEP + part)
            done += size
        if size * 2 > length:
            return out[:count]
        run = _scramble(run[:-size] * _STEP + run[size:])
        size *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values, by start."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:count], values[width - size:width - size + count])


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Mask of the ``total`` positions that a run of ``length`` from one of ``starts`` covers."""
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + length, total), -1)
    return np.cumsum(edges[:-1]) > 0
