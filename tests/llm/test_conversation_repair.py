"""Repaired conversations against a search through all edits."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

from pyspark.sql import functions as F

from shoplens.llm.conversation_repair import repair_conversations

TURNS = "conv_id long, turn long, role string, text string"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_repair(rows):
    """Faults, cost, audit and repaired turns, by Dijkstra's search over (turns read, last role) in order of (cost, audit)."""
    seen, faults = set(), []
    for role, text in rows:
        ink = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not ink else "duplicate" if (role, text) in seen else "" if ink[-1] in ".!?" else "truncated")
        seen.add((role, text))
    starts = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:]))
    queue, done = [(0, "", 0, "", ())], defaultdict(int)
    while True:
        cost, audit, at, last, kept = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return [faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, list(kept)
        if done[at, last, len(audit)]:
            continue
        done[at, last, len(audit)] = 1
        edits = [("I", 5, at, r[0], (r, "")) for r in ("user", "assistant")]
        if at < len(rows):
            role, text = rows[at]
            edits.append(("D", 2, at + 1, None, None))
            if faults[at] not in ("blank", "duplicate"):
                more = 5 * (faults[at] == "truncated")
                edits += [("K", more, at + 1, role[:1], (role, text))]
                edits += [("R", 1 + more, at + 1, r[0], (r, text)) for r in ("user", "assistant")]
        for letter, more, to, role, turn in edits:
            new = last if role is None else NEXT.get((last, role))
            if new is not None:
                heapq.heappush(queue, (cost + more, audit + letter, to, new, kept + ((turn,) if turn else ())))


def repaired(turns):
    done = repair_conversations(turns)
    kept = defaultdict(list)
    for r in done.turns.orderBy("conv_id", "place", "step").collect():
        kept[r["conv_id"]].append((r["role"], r["text"]))
    return {r["conv_id"]: (r["gaps"], [r["blank"], r["duplicate"], r["truncated"]], r["illegal"], r["cost"], r["audit"], kept[r["conv_id"]])
            for r in done.report.collect()}


def test_against_a_search_through_all_edits(spark):
    rng = random.Random(7)
    # Made-up chats with every kind of fault; equal turns are frequent.
    talks = {i: [(rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]),
                  rng.choice(["Yes.", "No!", "cut", " \n", "Why? ", "and", f"{rng.random()}."])) for _ in range(rng.randrange(1, 9))]
             for i in range(600)}
    talks[900] = [(("user", "assistant")[(i + i // 50) % 2], f"{i}" + "." * (i % 7 > 0)) for i in range(1100)]
    rows = [(c, i * (1 + c % 2), *turn) for c, talk in talks.items() for i, turn in enumerate(talk)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost")], TURNS).withColumns({c: F.lit("x") for c in ("place", "edit", "spans")})
    got = repaired(turns)
    assert got.keys() == talks.keys()
    for c, talk in talks.items():
        assert got[c] == ((c % 2) * (len(talk) - 1), *plain_repair(talk)), c


def test_nulls_ties_and_empty_table(spark):
    rows = [(1, None, None, "Hi."), (1, 4, "user", "b."), (1, 4, "assistant", "a."), (2, None, "user", None), (3, 1, "user", "x. " + " " * 300_000)]
    got = repaired(spark.createDataFrame(rows, TURNS))
    assert got[1] == (0, [0, 0, 0], 1, 3, "RKD", [("user", "Hi."), ("assistant", "a.")])
    assert got[2] == (0, [1, 0, 0], 0, 2, "D", []) and got[3][3:] == (2, "D", [])
    assert repaired(spark.createDataFrame([], TURNS)) == {}
