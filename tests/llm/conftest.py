"""Small made-up documents for the corpus jobs."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, schema=DOCUMENTS):
        rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
        return spark.createDataFrame([(i, t, "en", f"src{i % 3}", None if t is None else len(t)) for i, t in rows], schema)
    return make


@pytest.fixture(scope="session")
def prose():
    """Invented prose: ``prose(seed, n)`` gives n words from a small vocabulary."""
    def words(seed, count, vocabulary=400):
        rng = random.Random(seed)
        return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]
    return words
