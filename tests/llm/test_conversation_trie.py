"""The trie of conversations against one built from plain tuples."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from shoplens.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(talks):
    """Nodes as tuples and the node where each conversation ends; ``talks`` maps ids to lists of (role, text)."""
    members, children, below = defaultdict(list), defaultdict(int), {}
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]] += 1
    sums = defaultdict(lambda: [0, 0])
    for path in sorted(members, key=len, reverse=True):
        sums[path][0] += children[path] == 0
        if path:
            sums[path][1] += (len(members[path]) - 1) * len(path[-1][1] or "")
            sums[path[:-1]][0] += sums[path][0]
            sums[path[:-1]][1] += sums[path][1]
        below[path] = sums[path]
    nodes = {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], *below[p]) for p, m in members.items()}
    ends = {(conv, min(members[tuple(talk)]), len(talk)) for conv, talk in talks.items()}
    return nodes, ends


def built(turns):
    trie = conversation_trie(turns)
    return {tuple(r) for r in trie.nodes.collect()}, {tuple(r) for r in trie.ends.collect()}


def test_against_plain_tuples(spark):
    rng = random.Random(4)
    # Made-up chats over few sentences, so that many begin alike; one is long, and three hundred are equal.
    talks = {i: [(rng.choice(["user", None]), rng.choice(["a", "bb", "", None, "é€"])) for _ in range(rng.choice([0, 1, 2, 3, 6]))]
             for i in range(200)}
    talks |= {500: [("user", "a")] * 700, 501: [("user", "a")] * 699 + [("user", "bb")]}
    talks |= {i: [("user", "same"), ("assistant", "answer")] for i in range(1000, 1300)}
    rows = [(c, i if i else None, *turn) for c, talk in talks.items() for i, turn in enumerate(talk)]
    # Without a turn number, an unnamed and silent first turn would mean that the conversation has none.
    rows = [(c, -1 if i is None else i, r, t) for c, i, r, t in rows] + [(c, None, None, None) for c, talk in talks.items() if not talk]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost")], TURNS).withColumns({c: F.lit("x") for c in ("depth", "node", "a", "half")})
    assert built(turns) == plain_trie(talks)


def test_ties_and_empty_table(spark):
    rows = [(1, None, "user", "first"), (1, 3, "user", "x"), (1, 3, "user", "y"), (2, 3, "user", "y"), (2, 3, "user", "x"), (2, None, "user", "first")]
    nodes, ends = built(spark.createDataFrame(rows, TURNS))
    assert ends == {(1, 1, 3), (2, 1, 3)} and {n[3] for n in nodes} == {2}
    assert built(spark.createDataFrame([], TURNS)) == (set(), set())
