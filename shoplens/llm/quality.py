"""A text-quality classifier: naive Bayes weights under a linear support vector machine.

A text is the set of its n-grams, each counted as there or not there:

* words and pairs of words;
* shapes of words (capital, small letter, digit, punctuation), up to three in
  a row, which carry over to words never seen in training;
* how much of the text repeats itself, in steps.

Each n-gram is scaled by the log-count ratio of the two classes, as naive Bayes
would weigh it, and a linear model with hinge loss is fitted on the scaled
indicators by dual coordinate descent.  A logistic curve, fitted on labelled
rows that the model was not trained on, turns margins into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import WordHashes, window_hashes

#: Indicators are hashed to this many columns.
COLUMNS = 1 << 18
_SHAPES = (("0", re.compile(r"\d+")), ("A", re.compile(r"[^\W\d_a-z]*[A-Z][A-Z]+[^\W\d_a-z]*")), ("a", re.compile(r"[^\W\d_]+")))
_RUN = re.compile(r"(.)\1+")


class ShapeHashes(WordHashes):
    """Word -> hash of its shape, e.g. ``a.`` for a word with a full stop and ``A!`` for a shouted one."""

    def __missing__(self, word: bytes) -> int:
        shape = word.decode(errors="replace")
        for letter, pattern in _SHAPES:
            shape = pattern.sub(letter, shape)
        value = xxhash.xxh64_intdigest(_RUN.sub(r"\1", shape)[:16], 1)
        if len(self) < self.limit:
            self[word] = value
        return value


def indicators(text: str | None, words: WordHashes, shapes: ShapeHashes) -> np.ndarray:
    """Columns of the n-grams in a text, ascending and distinct."""
    split = (text or "").encode().split()
    hashes, shaped = words.of(split), shapes.of(split)
    grams = [hashes, window_hashes(hashes, 2), *(window_hashes(shaped, n, seed=n) for n in (1, 2, 3))]
    triples = window_hashes(hashes, 3)
    repeated = 1 - len(np.unique(triples)) / max(1, len(triples))
    distinct = len(np.unique(hashes)) / max(1, len(hashes)) ** 0.8
    steps = [("repeated", int(np.ceil(repeated * 20))), ("distinct", int(distinct * 8)), ("words", len(split).bit_length())]
    told = np.array([xxhash.xxh64_intdigest(f"{name} {step}", 2) for name, step in steps], np.uint64)
    return np.unique(np.concatenate([*grams, told]) % np.uint64(COLUMNS)).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """Weights per column; ``slope`` and ``shift`` turn a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, columns: np.ndarray) -> float:
        return float(self.weights[columns].sum() / np.sqrt(max(1, len(columns))) + self.bias)

    def score(self, columns: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(columns) + self.shift, -30, 30))))


def _fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float, passes: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for a linear model with squared hinge loss; weights apply to plain indicators."""
    weights, bias, rng = np.zeros(COLUMNS), 0.0, np.random.default_rng(0)
    signs = np.where(labels == 1, 1.0, -1.0)
    scales = np.array([1 / np.sqrt(max(1, len(r))) for r in rows])
    share = np.array([(signs == s).mean() for s in (-1.0, 1.0)])
    slack = np.array([1 / (2 * cost * 0.5 / share[int(s > 0)]) for s in signs])  # the rarer class weighs more
    curve = np.array([(ratios[r] ** 2).sum() * k * k + 1 for r, k in zip(rows, scales)]) + slack
    duals = np.zeros(len(rows))
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            values = ratios[rows[i]] * scales[i]
            gap = signs[i] * (weights[rows[i]] @ values + bias) - 1 + slack[i] * duals[i]
            new = max(0.0, duals[i] - gap / curve[i])
            if new != duals[i]:
                step = (new - duals[i]) * signs[i]
                weights[rows[i]] += step * values
                bias += step
                duals[i] = new
    return weights * ratios, bias


def _fit_logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of Platt's curve, with his smoothed targets."""
    good, bad = (labels == 1).sum(), (labels == 0).sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    design, beta = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta -= np.linalg.solve(hessian, design.T @ (p - target) + 1e-3 * (beta - [1.0, 0.0]))
    return float(beta[0]), float(beta[1])


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12) -> QualityModel:
    """Fit on indicator columns and 0/1 labels; every fifth row only calibrates the probabilities.

    With one class alone, or too few rows to hold some back, every text gets
    the (smoothed) share of good rows.
    """
    held = np.arange(len(rows)) % 5 == 4
    if min(len(set(labels[held])), len(set(labels[~held]))) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(COLUMNS), 0.0, 0.0, float(np.log(share / (1 - share))))
    train = [r for r, h in zip(rows, held) if not h]
    counts = np.ones((2, COLUMNS))
    for row, label in zip(train, labels[~held]):
        counts[label, row] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias = _fit_hinge(train, labels[~held], ratios, cost, passes)
    raw = QualityModel(weights, bias, 1.0, 0.0)
    margins = np.array([raw.margin(r) for r, h in zip(rows, held) if h])
    return QualityModel(weights, bias, *_fit_logistic(margins, labels[held]))


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> QualityModel:
    """Fit the classifier on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` needs ``doc_id`` and ``quality``; rows where that is neither 0
    nor 1 are ignored.  The chosen ids are few enough to send to every task,
    so no text is shuffled; only indicator columns come back.
    """
    chosen = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, shapes = WordHashes(), ShapeHashes()
        for batch in batches:
            batch["columns"] = [indicators(t, words, shapes).tobytes() for t in batch["text"]]
            yield batch[["doc_id", "quality", "columns"]]

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(run, "doc_id long, quality int, columns binary").collect())
    rows.sort(key=lambda r: (xxhash.xxh64_intdigest(str(r["doc_id"])), r["doc_id"]))
    return fit([np.frombuffer(r["columns"], np.int32) for r in rows], np.array([r["quality"] for r in rows], np.int64))


def quality_score(model: QualityModel, text: str | Column = "text") -> Column:
    """A column with the probability, 0 to 1, that a text is good; null and empty texts get one too."""
    sent = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words, shapes = WordHashes(), ShapeHashes()
        for batch in batches:
            yield pd.Series([sent.score(indicators(t, words, shapes)) for t in batch], dtype="float64")

    return score(text)
