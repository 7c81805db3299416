"""The toxicity lexicon: misspellings against edit distances, contexts, and accuracy on texts that were not learned from."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm.queries import toxicity_scores
from shoplens.llm.toxicity import Lexicon, Matcher, context, toxicity_score, train_toxicity, words_of


def distance(a: str, b: str) -> int:
    """Edits between two words; swapping neighbours is one."""
    d = [[i + j if i * j == 0 else 0 for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[-1][-1]


def test_matches_are_those_within_one_edit():
    rng = random.Random(3)
    entries = sorted({"".join(rng.choices("abc", k=rng.randrange(3, 8))) + rng.choice(["", "", "*"]) for _ in range(25)})
    matcher = Matcher(Lexicon(entries), limit=300)
    for _ in range(4000):
        word = "".join(rng.choices("abcd", k=rng.randrange(1, 10)))
        best = []
        for i, entry in enumerate(entries):
            stem = entry.rstrip("*")
            tried = [word[:k] for k in range(len(word) + 1)] if entry.endswith("*") else [word]
            near = min(distance(t, stem) for t in tried)
            if near <= (len(stem) >= 5):
                best.append((near, i))
        assert matcher.nearest(word) == min(best, default=None), word


def test_signs_for_letters_and_contexts():
    matcher = Matcher(Lexicon(["idiot", "stupid"]))
    assert [matcher.nearest(w) for w in words_of("1d!ot idoit stup1d** idiotic")] == [(0, 0), (1, 0), (0, 1), None]
    for text, expected in [("You idiot", 1.5), ("what an idiot that was", 1.0), ('the "idiot" of the novel', 0.2), ("they wrote idiot there", 0.5)]:
        words = words_of(text)
        assert context(words, words.index("idiot")) == expected


@pytest.fixture(scope="module")
def learned(make_docs, prose, spark):
    """Made-up texts of which a third carry invented insults."""
    texts = {i: " ".join(prose(i, 60) + (["grobnik", "flarzig"] * 2 if i % 3 == 0 else [])) for i in range(300)}
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in texts] + [(3, 1), (4, None), (5, 9), (None, 1)], "doc_id long, toxic int")
    return make_docs(texts).withColumns({c: F.lit(1) for c in ("toxic", "mark", "words")}), labels


def test_misspelled_and_quoted(make_docs, prose, learned):
    words = prose(999, 40)
    new = {1: words, 2: [*words, "grobnik", "flarzig", "grobnik"], 3: [*words, "grobnlk", "flarzg", "gorbnik"],
           4: [*words[:20], '"grobnik"', *words[20:]]}
    model = train_toxicity(*learned)
    scores = dict(make_docs({i: " ".join(t) for i, t in new.items()}).select("doc_id", toxicity_score(model)).collect())
    assert max(scores[1], scores[4]) < 0.5 < min(scores[2], scores[3]) and scores[2] > scores[3]


def test_odd_rows(make_docs, learned):
    docs, labels = learned
    odd = make_docs({1: None, 2: "", 3: "grobnik " * 200_000, 4: " \n", 5: "x" * 1_000_000})
    for known in (labels, labels.where("toxic = 1"), labels.where("false")):
        scores = [r[0] for r in odd.select(toxicity_score(train_toxicity(docs, known))).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert make_docs({}).select(toxicity_score(train_toxicity(make_docs({}), labels))).count() == 0


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = toxicity_scores(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out")
    counts = {(r[0], r[1]): r[2] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.9 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts[0, 0] > 0.98 * (counts[0, 0] + counts.get((0, 1), 0))
