"""Byte-string removal against a brute-force search over all starts."""

import hashlib
import random
import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shoplens.llm.suffix_dedup import _held_before, _pack, _repeated, _unpack, remove_repeated_bytes


def brute_force(texts, size):
    data, first = {i: (t or "").encode() for i, t in texts.items()}, {}
    for i in sorted(data):
        for s in range(len(data[i]) - size + 1):
            first.setdefault(data[i][s:s + size], i)
    out = {}
    for i, text in data.items():
        gone = bytearray(len(text))
        for s in range(len(text) - size + 1):
            if first[text[s:s + size]] < i:
                gone[s:s + size] = b"\1" * size
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_matches_brute_force(make_docs, prose):
    rng, texts = random.Random(9), {}
    shared = [" ".join(prose(f"s{k}", rng.randint(5, 60))) for k in range(12)]
    for i in range(120):
        text = " ".join(prose(i, rng.randint(0, 120)))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(shared) + text[at:]
        texts[3000 - 13 * i] = text
    texts |= {1: None, 2: "", 3: "short", 4: "short", 5: "é𝒳" * 40, 6: "x" + "é𝒳" * 30, 7: "a" * 3000, 8: "b" + "a" * 900,
              9: texts[3000], 4000: texts[3000], 4001: texts[3000] + "!"}
    docs = make_docs(texts).withColumns({c: F.lit(1) for c in ("cell", "names", "low", "kept")})
    for size in (50, 31):
        got = {r[0]: tuple(r)[1:5] for r in remove_repeated_bytes(docs, size).collect()}
        assert got == brute_force(texts, size)
    assert remove_repeated_bytes(make_docs({})).count() == 0


def test_several_cells_and_a_long_text(make_docs, prose, monkeypatch):
    monkeypatch.setattr("shoplens.llm.suffix_dedup.CELL_BYTES", 20_000)
    texts = {i: " ".join(prose(i // 3, 100) + prose(i, 20)) for i in range(90)} | {500: " ".join(prose("long", 20_000, 9000))}
    got = {r[0]: tuple(r)[1:5] for r in remove_repeated_bytes(make_docs(texts)).collect()}
    assert got == brute_force(texts, 50)


def test_counting_names_does_not_slow_down_with_the_number_of_cells():
    names, took = np.random.default_rng(4).integers(0, 300_000, 400_000).astype(np.uint64), {}
    for cells in (40, 1000):
        parts = np.split(names, cells)
        lists = pd.DataFrame({"cell": np.arange(cells, dtype=np.int32), "names": [_pack(p) for p in parts]})
        start = time.perf_counter()
        found = _repeated(lists)
        took[cells] = time.perf_counter() - start
        once = np.bincount(names.astype(np.int64)) == 1
        assert all((_unpack(f) == np.unique(p[~once[p.astype(np.int64)]])).all() for f, p in zip(found["names"], parts))
    assert took[1000] < 5 * took[40] + 1


def test_a_name_that_spans_batches_keeps_the_first_document_of_each_string():
    rng, held = random.Random(2), {}
    strings = {(name, s): rng.randbytes(50) for name in (1, 2, 3) for s in range(40)}
    rows = sorted((rng.choice((1, 1, 1, 2, 3)), doc, rng.randrange(40)) for doc in range(300))
    expected = [doc for name, doc, s in rows if held.setdefault((name, s), doc) < doc]
    table = pd.DataFrame([(name, doc, 7, strings[name, s]) for name, doc, s in rows], columns=["name", "doc_id", "at", "stretch"])
    spans = pd.concat(_held_before((table[i:i + 23] for i in range(0, 300, 23)), 50))
    assert spans["doc_id"].tolist() == expected
    assert set(spans["low"]) == {7} and set(spans["high"]) == {57}
