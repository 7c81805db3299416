"""Toxic texts: a lexicon learned from labels, matched through spelling mistakes and read in context.

The lexicon holds words, and beginnings of words, that toxic texts use far more
often than others.  It is kept as a trie.  A Levenshtein automaton for one
mistake runs along the trie, so that each word of a text is looked up with all
its misspellings in one walk over its letters; the states that occur are worked
out once and remembered.

Every match has a weight, learned apart for exact and for misspelled ones, and
is read in its context: quoted or reported words count less, words thrown at a
reader count more.  A text's score is a logistic function of its weighted
matches, in all and for its length.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import WordHashes, window_hashes
from shoplens.session import stored

#: Words, with the signs that may stand for letters inside them, and quotation marks.
_TOKENS = re.compile(r'\w+(?:[@$!*]+\w+)*|["“”„«»]')
_QUOTES = frozenset('"“”„«»')
#: Signs written for letters.
_SIGNS = str.maketrans("013457@$!", "oieastasi")
#: Words that announce somebody else's words, and words that address the reader.
REPORTING = frozenset("said says wrote called calls quote quoted word term sagte nannte wort dit écrit mot dijo llamó palabra".split())
ADDRESSING = frozenset("you your youre du dich dein ihr tu toi vous tú eres usted".split())
#: Words looked at on either side of a match, and what a match counts there.
WINDOW = 8
QUOTED, REPORTED, ADDRESSED = 0.2, 0.5, 1.5
#: Entries shorter than this are only matched exactly.
MISSPELLED_FROM = 5


class Lexicon:
    """A trie of entries, each a whole word or, ending in ``*``, a beginning of words."""

    def __init__(self, entries: list[str]):
        self.entries = entries
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[dict[bool, int]] = [{}]  # node -> {is a beginning: entry}
        for number, entry in enumerate(entries):
            node = 0
            for letter in entry.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append({})
                node = self.children[node][letter]
            self.ends[node][entry.endswith("*")] = number


class Matcher:
    """Finds the entry nearest to a word, at most one mistake away.

    A mistake is a letter too many, missing or wrong, or two neighbours in the
    wrong order.  A state is a set of (node, mistakes, letter still due) and
    the best entry whose beginning has been read.
    """

    def __init__(self, lexicon: Lexicon, limit: int = 200_000):
        self.lexicon, self.limit = lexicon, limit
        self.states: dict[tuple, int] = {}
        self.sets: list[tuple] = []
        self.steps: list[dict[str, int]] = []
        self.found: list[tuple[int, int] | None] = []
        self.known: dict[str, tuple[int, int] | None] = {}
        self.start = self._state({(0, 0, "")}, None)

    def _entry(self, node: int, mistakes: int, beginning: bool) -> tuple[int, int] | None:
        number = self.lexicon.ends[node].get(beginning)
        if number is None or mistakes and len(self.lexicon.entries[number].rstrip("*")) < MISSPELLED_FROM:
            return None
        return mistakes, number

    def _state(self, places: set, begun: tuple[int, int] | None) -> int:
        children = self.lexicon.children
        for node, mistakes, due in list(places):  # a letter of the entry is missing
            if not (mistakes or due):
                places.update((child, 1, "") for child in children[node].values())
        read = [(node, mistakes) for node, mistakes, due in places if not due]
        begun = min(filter(None, [begun, *(self._entry(n, m, True) for n, m in read)]), default=None)
        key = (frozenset(places), begun)
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            self.found.append(min(filter(None, [begun, *(self._entry(n, m, False) for n, m in read)]), default=None))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        places, begun = self.sets[state]
        out, children = set(), self.lexicon.children
        for node, mistakes, due in places:
            if due:
                if due == letter:
                    out.add((node, mistakes, ""))
                continue
            if letter in children[node]:
                out.add((children[node][letter], mistakes, ""))
            if not mistakes:
                out.add((node, 1, ""))
                for first, child in children[node].items():
                    out.add((child, 1, ""))
                    if letter in children[child] and first != letter:
                        out.add((children[child][letter], 1, first))
        self.steps[state][letter] = to = self._state(out, begun)
        return to

    def nearest(self, word: str) -> tuple[int, int] | None:
        """(mistakes, entry) of the best match of a lower-case word, or None."""
        if word in self.known:
            return self.known[word]
        if len(self.sets) > self.limit:
            self.__init__(self.lexicon, self.limit)
        state = self.start
        for letter in word.translate(_SIGNS):
            to = self.steps[state].get(letter)
            state = self._step(state, letter) if to is None else to
            if not self.sets[state][0]:
                break
        found = self.found[state]
        if len(self.known) < self.limit:
            self.known[word] = found
        return found


def context(words: list[str], at: int) -> float:
    """What a match counts between its neighbours: less when quoted or reported, more when it addresses the reader."""
    before, after = words[max(0, at - WINDOW):at], words[at + 1:at + 1 + WINDOW]
    if sum(w in _QUOTES for w in before) % 2 and not _QUOTES.isdisjoint(after):
        return QUOTED
    if not REPORTING.isdisjoint(before):
        return REPORTED
    return ADDRESSED if not (ADDRESSING.isdisjoint(before) and ADDRESSING.isdisjoint(after)) else 1.0


def words_of(text: str | None) -> list[str]:
    return _TOKENS.findall((text or "").lower())


@dataclass
class ToxicityModel:
    """``weights`` of each entry, exact and misspelled; ``curve`` turns a text's features into a probability."""

    entries: list[str]
    weights: np.ndarray
    curve: np.ndarray
    _matcher: Matcher | None = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_matcher": None}

    def matches(self, text: str | None) -> tuple[np.ndarray, int]:
        """What the matches of each entry, exact and misspelled, count in their contexts, and the number of words."""
        if self._matcher is None:
            self._matcher = Matcher(Lexicon(self.entries))
        words, counts = words_of(text), np.zeros((len(self.entries), 2))
        for at, found in enumerate(map(self._matcher.nearest, words)):
            if found:
                counts[found[1], found[0]] += context(words, at)
        return counts, len(words)

    def features(self, counts: np.ndarray, words: int) -> np.ndarray:
        total = float((counts * self.weights).sum())
        return np.array([1.0, log1p(total), log1p(100 * total / (words + 20))])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(*self.matches(text)) @ self.curve, -30, 30))))


def _sampled(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Labelled texts, at most half of ``max_rows`` of either class, and one of each group of near copies.

    Copies would make every word of a toxic text look toxic.  Near copies are
    told by the smallest hash among their runs of five words.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("toxic").cast("int").alias("toxic"))
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2) for c in (0, 1)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [hashes.of((t or "").encode().split()) for t in batch["text"]]
            batch["mark"] = [int(window_hashes(h, min(5, len(h))).min().astype(np.int64)) if len(h) else 0 for h in found]
            yield batch

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    return stored(texts.mapInPandas(run, "doc_id long, text string, toxic int, mark long")
                  .groupBy("mark", "toxic").agg(F.min_by("text", "doc_id").alias("text")), "toxicity-sample")


def _usage(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often other and toxic texts use each word and each beginning of a word."""
    counts: defaultdict[str, list[int]] = defaultdict(lambda: [0, 0])
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            for word, n in Counter(words_of(text)).items():
                for term in (word, *(word[:k] + "*" for k in range(3, min(len(word), 12) + 1))):
                    counts[term][toxic] += min(n, 3)  # a text that repeats a word is no stronger proof
    yield pd.DataFrame([(t, *c) for t, c in counts.items()], columns=["term", "other", "toxic"])


def choose_entries(terms: Iterable[str], most: int) -> list[str]:
    """The first ``most`` of the ranked terms, leaving out those that begin like one chosen before or cover it."""
    chosen, begun = [], set()
    for term in terms:
        stem = term.rstrip("*")
        if stem in begun or any(stem[:k] + "*" in begun for k in range(1, len(stem) + 1)):
            continue
        chosen.append(term)
        begun.update(stem[:k] for k in range(1, len(stem) + 1))
        begun.add(term)
        if len(chosen) == most:
            break
    return chosen


def _log_ratio(toxic, other, all_toxic, all_other):
    return np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((other + 0.5) / (all_other + 1))


def _fit_curve(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, held near zero by a small penalty."""
    beta = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        hessian = (features * (p * (1 - p))[:, None]).T @ features + 0.05 * np.eye(len(beta))
        beta -= np.linalg.solve(hessian, features.T @ (p - labels) + 0.05 * beta)
    return beta


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, entries: int = 400) -> ToxicityModel:
    """Learn a lexicon of at most ``entries`` terms and their weights from labelled documents.

    ``labels`` needs ``doc_id`` and ``toxic``; rows where that is neither 0
    nor 1 are ignored.  At most ``max_rows`` documents are used, chosen by a
    hash of their id.  Only terms and each text's matches come to the driver.
    """
    sample = _sampled(docs, labels, max_rows)
    usage = stored(sample.mapInPandas(_usage, "term string, other long, toxic long").groupBy("term")
                   .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")), "word-usage")
    words = usage.where("not endswith(term, '*')").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("toxic", "other")]).first()
    ratio = F.log((F.col("toxic") + 0.5) / (words[0] + 1)) - F.log((F.col("other") + 0.5) / (words[1] + 1))
    sure = ratio / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    # Of terms used in the same places the longest is taken, a whole word before a beginning.
    ranked = (usage.where((ratio > log(8)) & (sure > 2.5))
              .orderBy(F.desc(F.round(sure, 6)), F.desc(F.length(F.rtrim("term", F.lit("*")))), "term").limit(50 * entries))
    model = ToxicityModel(choose_entries((r["term"] for r in ranked.select("term").collect()), entries), np.ones(0), np.zeros(3))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.matches(t) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [w for _, w in found], "places": [np.flatnonzero(c) for c, _ in found],
                                "counts": [c[c > 0] for c, _ in found]})

    rows = sample.mapInPandas(run, "toxic int, words long, places array<int>, counts array<double>").collect()
    counts = np.zeros((len(rows), 2 * len(model.entries)))
    for row, filled in zip(rows, counts):
        filled[row["places"]] = row["counts"]
    truth = np.array([r["toxic"] for r in rows], int)
    used = [np.minimum(counts[truth == c], 3).sum(0).reshape(-1, 2) for c in (0, 1)]
    seen = _log_ratio(used[1], used[0], words[0], words[1])
    exact = np.maximum(seen[:, 0], 0)
    # Misspellings are rare: until enough are seen, they count nearly as much as the word itself.
    often = used[0][:, 1] + used[1][:, 1]
    misspelled = np.maximum((often * seen[:, 1] + 2 * 0.8 * exact) / (often + 2), 0)
    model.weights = np.stack([exact, misspelled], 1)
    if len(set(truth)) < 2:
        share = (truth.sum() + 1) / (len(truth) + 2)
        model.curve = np.array([log(share / (1 - share)), 0.0, 0.0])
    else:
        model.curve = _fit_curve(np.array([model.features(c.reshape(-1, 2), r["words"]) for c, r in zip(counts, rows)]), truth)
    return model


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """A column with the probability, 0 to 1, that a text is toxic; null and empty texts get one too."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([model.score(t) for t in batch], dtype="float64")

    return score(text)
