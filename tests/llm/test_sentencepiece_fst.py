"""Pieces equal the SentencePiece library's own, and decode to the text."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from shoplens.llm.sentencepiece_fst import encode_pieces


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_equals_the_library_on_documents(spark, model_path):
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    got = encode_pieces(docs, model_path).collect()
    assert len(got) == len(texts) and all(r["restored"] for r in got)
    assert all(r["ids"] == processor.encode(texts[r["doc_id"]]) for r in got)


def test_odd_texts(make_docs, model_path):
    rng = random.Random(6)
    sorts = ["ab the ing tion  ", "  \n\t\r", "é𝒳日本​\x00", "0123.,;!<s></s>", "▁a▁ ", "(){}[]==//**"]
    texts = {i: "".join(rng.choice(rng.choice(sorts)) for _ in range(rng.randint(1, 60))) for i in range(1500)}
    texts |= {5000: "", 5001: "a" * 100_000, 5002: " " * 5000, 5003: "\n" * 99, 5004: texts[1], 5005: None}
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    docs = make_docs(texts).withColumns({c: F.lit(1) for c in ("ids", "restored")})
    for r in encode_pieces(docs, model_path).collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == processor.encode(text), repr(text[:80])
        assert r["restored"] == (processor.decode(r["ids"]) == text)
    assert encode_pieces(make_docs({}), model_path).count() == 0
