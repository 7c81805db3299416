"""Packed pieces put the documents' tokens back together and waste little room."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.packing import pack_documents


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def expected_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}


def check(pieces, ids, size):
    documents, sequences = {}, {}
    for r in pieces:
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        assert r["length"] == len(r["ids"]) and r["doc_tokens"] == len(ids[r["doc_id"]])
        documents.setdefault(r["doc_id"], []).append((r["start"], r["ids"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert {i: [t for _, p in sorted(parts) for t in p] for i, parts in documents.items()} == ids
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    return sequences


def test_round_trip_and_padding(make_docs, prose, vocabulary):
    rng = random.Random(1)
    texts = {i: " ".join(prose(i, rng.choice([0, 3, 40, 200, 900]))) for i in range(400)}
    texts |= {1000: None, 1001: "", 1002: "long words " * 20_000, 1003: "é  <|endoftext|> ü" * 9, 1004: texts[5]}
    ids = expected_ids(texts)
    docs = make_docs(texts).withColumns({c: F.lit(1) for c in ("window", "part", "open", "ids")})
    sequences = check(pack_documents(docs.repartition(8), vocabulary, 1, 512).collect(), ids, 512)
    assert sum(map(len, ids.values())) > 0.97 * 512 * len(sequences)


def test_few_open_windows_and_empty_table(make_docs, prose, vocabulary):
    texts = {i: " ".join(prose(i, 5 + i % 37)) for i in range(300)}
    check(pack_documents(make_docs(texts), vocabulary, 1, 64, open_windows=2, min_cut=8, tasks_merged=1).collect(),
          expected_ids(texts), 64)
    assert pack_documents(make_docs({}), vocabulary, 1).count() == 0


def test_very_long_runs(make_docs, vocabulary):
    runs = [(" ", 2_000_000), ("\n", 2_000_000), ("x", 2_000_000), ("\u2003", 120_000)]
    texts = {i: f"one{c * n}two" for i, (c, n) in enumerate(runs)}
    texts |= {10: " " * 150_000, 11: "\t" * 150_000 + " <|endoftext|>" + " \n" * 100_000 + "end" + "\x1c" * 150_000 + "\r" * 100_000}
    check(pack_documents(make_docs(texts).repartition(4), vocabulary, 1, 2048).collect(), expected_ids(texts), 2048)
