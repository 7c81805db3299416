"""Mending the structure of conversations at the least cost.

A well-formed conversation may open with a system turn and is otherwise user
and assistant in turn, ending with the assistant.  What is given may have
blank, repeated, cut-off or missing turns and wrong roles.  Repairing it is
parsing it with a weighted grammar, whose symbols ``(p, q)`` stand for "these
turns, edited, lead from state p to state q":

* a single turn is kept, given another role or deleted, each at its cost;
* ``(p, r) (r, q)`` make ``(p, q)``: spans are combined bottom-up by length;
* turns may be inserted at any seam (the closure of each single turn).

Each cell of a span holds the least cost and, as ties go to the first in the
alphabet, the first list of edits.  Which of two lists comes first can turn
when one is the beginning of the other and more edits follow, so a cell keeps
the first list of every length.  Any run of turns that leads from p to q can be
cut at every seam, so one cut per span is enough, and a conversation of n turns
needs n spans.

Long conversations are parsed in stretches by many tasks; only the edits of a
conversation, a letter a turn, come together in one place.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import stored

#: Cost of each edit; a cut-off turn that stays costs ``CUT_OFF`` more.
RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
BLANKS = " \t\n\v\f\r"
#: Turns parsed as one stretch.
STRETCH = 1024

FAULTS = ("", "blank", "duplicate", "truncated")
#: State after a role's initial; states are the start, then after a system, a user and an assistant turn.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)

#: ``{(p, q): (cost, {length: edits})}``
Cells = dict[tuple[int, int], tuple[int, dict[int, str]]]
#: Edits: D deletes and K keeps a turn, I and J insert a user's or an assistant's, R and S make it one of these.
AUDIT = str.maketrans("JS", "IR")


def joined(left: Cells, right: Cells) -> Cells:
    """Cells of two spans side by side."""
    out: Cells = {}
    for (p, r), (cost, edits) in left.items():
        for (r2, q), (more, others) in right.items():
            if r != r2:
                continue
            total = cost + more
            best = out.get((p, q))
            if best is None or total < best[0]:
                best = out[p, q] = (total, {})
            if total == best[0]:
                for first in edits.values():
                    for second in others.values():
                        both = first + second
                        known = best[1].get(len(both))
                        if known is None or both < known:
                            best[1][len(both)] = both
    return out


def _inserted() -> Cells:
    """Cells of no turns at all: the shortest insertions between states."""
    cells: Cells = {(p, p): (0, {0: ""}) for p in range(4)}
    one: Cells = cells | {(p, STEPS[p, r]): (INSERT, {1: edit}) for p in range(4) for r, edit in ("uI", "aJ") if (p, r) in STEPS}
    return joined(one, one)


NOTHING = _inserted()


def coded(initial: str, fault: str) -> str:
    """One letter for a turn's role initial and fault."""
    return chr(65 + 4 * ("sua".find(initial) % 4 if initial else 3) + FAULTS.index(fault))


def _one(code: str) -> Cells:
    role, fault = divmod(ord(code) - 65, 4)
    cells: Cells = {(p, p): (DELETE, {1: "D"}) for p in range(4)}
    if FAULTS[fault] not in ("blank", "duplicate"):
        extra = CUT_OFF if FAULTS[fault] == "truncated" else 0
        for edit, initial, cost in (("K", "sua "[role], 0), ("R", "u", RENAME), ("S", "a", RENAME)):
            for p in range(4):
                q = STEPS.get((p, initial))
                if q is not None and (p, q) not in cells:
                    cells[p, q] = (cost + extra, {1: edit})
    return joined(joined(NOTHING, cells), NOTHING)


def _halved(codes: str) -> Cells:
    if len(codes) == 1:
        return _one(codes)
    middle = len(codes) // 2
    return joined(parsed(codes[:middle]), parsed(codes[middle:]))


_short = lru_cache(maxsize=50_000)(_halved)


def parsed(codes: str) -> Cells:
    """Cells of a span of turns; short spans recur in many conversations and are remembered."""
    return _short(codes) if len(codes) <= 8 else _halved(codes)


def cheapest(spans: list[Cells]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation that consists of these spans."""
    while len(spans) > 1:
        spans = [joined(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    found = [spans[0][0, q] for q in ENDS if (0, q) in spans[0]]
    cost = min(c for c, _ in found)
    return cost, min((e for c, edits in found if c == cost for e in edits.values()), key=lambda e: e.translate(AUDIT))


def by_stretch(edits: str, sizes: list[int]) -> list[str]:
    """Edits of each stretch, with a comma between turns: what is inserted before a turn, and its own.

    What is inserted after the last turn goes with that one.
    """
    turns = re.findall("[IJ]*[DKRS](?:[IJ]+$)?", edits)
    ends = list(accumulate(sizes))
    return [",".join(turns[end - size:end]) for size, end in zip(sizes, ends)]


def illegal_pairs(codes: str) -> int:
    """Neighbours whose roles do not follow each other: neither system, user nor user, assistant nor assistant, user."""
    roles = ["sua "[(ord(c) - 65) // 4] for c in codes]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["cells"] = [pickle.dumps(parsed(c)) for c in batch["codes"]]
        yield batch


def _choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for conv, spans in zip(batch["conv_id"], batch["spans"]):
            codes = "".join(s["codes"] for s in spans)
            cost, edits = cheapest([pickle.loads(s["cells"]) for s in spans])
            counts = [sum(codes.count(coded(r, fault)) for r in "sua ") for fault in FAULTS[1:]]
            out.append((conv, *counts, illegal_pairs(codes), cost, edits.translate(AUDIT), [s["first"] for s in spans],
                        by_stretch(edits, [len(s["codes"]) for s in spans])))
        yield pd.DataFrame(out, columns=["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "firsts", "edits"])


@dataclass(frozen=True)
class RepairedConversations:
    """``report``, one row per conversation, and the repaired ``turns`` (``conv_id``, ``place``, ``step``, ``role``, ``text``)."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> RepairedConversations:
    """Repair all conversations in ``turns(conv_id, turn, role, text)``.

    Turns are taken by ``turn``, nulls first, then by role and text.  Null
    roles and texts count as empty; rows without a ``conv_id`` and other
    columns are ignored.  A turn's first fault counts: ``blank``,
    ``duplicate`` (role and text were there before) or ``truncated`` (does not
    end in ``.``, ``!`` or ``?``).  Blank and repeated turns are always
    deleted.

    ``report`` also has ``gaps`` (numbers missing between the first and the
    last turn), ``illegal`` (neighbours whose roles do not follow each other),
    the ``cost`` of the repair and its ``audit``: one letter per edit in order
    (K keep, R other role, D delete, I insert).  ``turns`` are in order
    by ``place`` and ``step``; a conversation of which nothing is left has none.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = stored(
        turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .repartitionByRange("conv_id", F.asc_nulls_first("turn"), "role", "text")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
        .withColumn("place", F.monotonically_increasing_id()), "ordered-turns")

    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    # Equal turns are told by 128 bits of hashes, so that no text is shuffled for them.
    told = rows.select("conv_id", "place", F.left("role", F.lit(1)).alias("initial"), last.alias("last"),
                       F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "a", "b").orderBy("place")) > 1
    fault = F.when(F.col("last") == "", 1).when(seen, 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    kind = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    spans = (told.select("conv_id", "place", F.char(65 + 4 * kind + fault).alias("code"))
             .groupBy("conv_id", F.floor(F.col("place") / STRETCH).alias("stretch"))
             .agg(F.min("place").alias("first"), F.array_sort(F.collect_list(F.struct("place", "code"))).alias("told"))
             .select("conv_id", "first", F.array_join("told.code", "").alias("codes")))
    whole = (spans.mapInPandas(_parse, "conv_id long, first long, codes string, cells binary").groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("first", "codes", "cells"))).alias("spans")))
    chosen = stored(whole.mapInPandas(
        _choose, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                 "firsts array<long>, edits array<string>"), "chosen-repairs")

    gaps = rows.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    report = chosen.join(gaps, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    stretches = chosen.select(F.explode(F.arrays_zip("firsts", "edits")).alias("s"))
    edits = stretches.select("s.firsts", F.posexplode(F.split("s.edits", ",")).alias("i", "edit")).select(
        (F.col("firsts") + F.col("i")).alias("place"), "edit")
    made = (rows.join(edits, "place").select("conv_id", "place", "role", "text", F.posexplode(F.split("edit", "")).alias("step", "edit"))
            .where("edit not in ('D', '')"))
    return RepairedConversations(report, made.select(
        "conv_id", "place", "step",
        F.when(F.col("edit").isin("I", "R"), "user").when(F.col("edit").isin("J", "S"), "assistant").otherwise(F.col("role")).alias("role"),
        F.when(F.col("edit").isin("I", "J"), "").otherwise(F.col("text")).alias("text")))
