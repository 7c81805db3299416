"""Passage removal against a brute-force search over all windows."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from shoplens.llm.substring_dedup import remove_repeated_passages


def brute_force(texts, size):
    seen, out = {}, {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    for i, w in words.items():
        for s in range(len(w) - size + 1):
            seen.setdefault(tuple(w[s:s + size]), set()).add(i)
    for i, w in words.items():
        gone = set()
        for s in range(len(w) - size + 1):
            if min(seen[tuple(w[s:s + size])]) < i:
                gone |= set(range(s, s + size))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def check(make_docs, texts, size):
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"])
           for r in remove_repeated_passages(make_docs(texts), size).collect()}
    assert got == brute_force(texts, size)


def test_matches_brute_force_on_shared_and_edited_passages(make_docs, prose):
    rng, texts = random.Random(3), {}
    passages = [prose(f"p{k}", rng.randint(4, 60)) for k in range(12)]
    for i in range(80):
        words = prose(i, rng.randint(0, 90))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(passages)
        texts[1000 - 7 * i] = rng.choice([" ", "\n", " \t "]).join(words)
    for size in (9, 10, 50):
        check(make_docs, texts, size)


def test_odd_rows(make_docs, prose):
    long = " ".join(prose("long", 30_000, 10_000))
    texts = {0: None, 1: "", 2: " \n ", 3: "one two", 4: "one two", 5: long, 6: "é x " + long, 7: long,
             8: "same " * 500, 9: "same " * 300, 10: "\x1c\x85 " * 70, 11: "\x1c\x85 " * 70}
    check(make_docs, texts, 50)
    clash = make_docs(texts).withColumns({c: F.lit(1) for c in ("copy", "starts", "half", "window", "digest")})
    assert remove_repeated_passages(clash).count() == len(texts)
    assert remove_repeated_passages(make_docs({})).count() == 0
    kept = {r["doc_id"]: r["kept_text"] for r in remove_repeated_passages(make_docs(texts)).collect()}
    assert kept[0] is None and kept[2] == " \n " and kept[5] == long and kept[7] == ""
