"""Fingerprints and groups against a bit-by-bit, all-pairs version."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.simhash import DENSE, link_fingerprints, near_duplicates


def plain_fingerprint(text, size):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, bits):
    """Smallest id reachable from each id, by comparing all pairs."""
    group = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i in codes:
            for j in codes:
                if (codes[i] ^ codes[j]).bit_count() <= bits and group[i] < group[j]:
                    group[j], changed = group[i], True
    return group


def test_matches_all_pairs(make_docs, prose):
    rng, texts = random.Random(5), {0: None, 1: "", 2: " \n", 3: "one two", 4: "ONE TWO", 5: "É a b c d", 6: "é a b c d"}
    for i in range(10, 90):
        words = prose(i // 4, 300)
        for _ in range(i % 4):
            words[rng.randrange(300)] = "edit"
        texts[i] = " ".join(words)
    codes = {i: plain_fingerprint(t, 4) for i, t in texts.items()}
    groups = plain_groups(codes, 4)
    docs = make_docs(texts).withColumns({c: F.lit(1) for c in ("code", "component", "fingerprint")})
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{codes[i]:016x}", groups[i]) for i in texts}
    assert len(set(groups.values())) < len(texts)
    assert near_duplicates(make_docs({})).count() == 0


@pytest.mark.parametrize("clustered, bits, dense", [(False, 4, DENSE), (True, 4, DENSE), (True, 4, 300), (True, 3, 300)])
def test_links_connect_every_close_pair(spark, clustered, bits, dense):
    rng = random.Random(11)
    codes = {rng.getrandbits(64) for _ in range(300)}
    for c in list(codes)[:2 if clustered else 200]:
        for _ in range(1600 if clustered else 3):
            codes.add(c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 7))))
    array = np.array(sorted(codes), np.uint64)
    close = np.bitwise_count(array[:, None] ^ array[None, :]) <= bits
    expected, label = None, np.arange(len(array))
    while expected is None or (label != expected).any():
        expected = label
        label = np.where(close, label[None, :], len(array)).min(1)
    signed = array.view(np.int64).tolist()
    links = link_fingerprints(spark.createDataFrame([(c,) for c in signed], "code long"), bits, dense)
    assert links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 64).count() == 0
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    names = {}
    for code, group in zip(signed, expected.tolist()):
        assert names.setdefault(found.get(code, code), group) == group
    assert len(names) == len(set(expected.tolist()))


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, j) for j in range(501, 900)] + [(3, 3), (None, 4), (8, 7)]
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(201)} | {j: 500 for j in range(500, 900)}
