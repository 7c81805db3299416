"""A trie of conversations: which of them begin alike, and what sharing their beginnings saves.

Conversations that start with the same turns share a path from the root, so a
model can read (or keep in its cache) every shared turn once.  The trie is
built by the van Emde Boas recursion.  A range of depths is cut in half, the
part of a conversation above the cut gets a name, and what hangs below each
name is a trie of its own.  All levels of that recursion are worked out side by
side, since a depth's binary digits tell which cuts lie above it:

* names: the halves above a depth are named one by one and joined to its own
  name, so a path of n turns needs log n names and no walk from the root;
* totals: what lies below a cut is summed per name first, then added to the
  half above it.

A name is 128 bits of hashes over turns and their depths.  Nothing larger than
a name leaves the turn it stands for, and no conversation, however long, and no
group of equal ones has to fit into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ranking import positions_by_sort
from shoplens.llm.joins import join_summary
from shoplens.session import stored


@dataclass(frozen=True)
class ConversationTrie:
    """``nodes`` and, per conversation, the node where it ends.

    A node is known by ``conv_id``, the smallest conversation that passes
    through it, and its ``depth``.  ``ends`` has ``member`` (a conversation) and
    the ``conv_id`` and ``depth`` of its last node.
    """

    nodes: DataFrame
    ends: DataFrame


def _depths(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, a, b, chars)``: turns numbered from 1, and depth 0 for every conversation."""
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"),
        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("chars"))
    placed = positions_by_sort(said, [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("a"), F.asc("b")], "at")
    first = placed.groupBy("conv_id").agg(F.min("at").alias("first"))
    depth = F.col("at") - F.col("first") + 1
    numbered = join_summary(placed, first, "conv_id").select(
        "conv_id", depth.alias("depth"), F.xxhash64(depth, "a", "b").alias("a"), F.xxhash64(depth, "b", "a").alias("b"), "chars")
    return numbered.unionByName(first.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "chars")]))


def _cuts(levels: int, below: bool) -> Column:
    """Levels at which a depth lies below the cut of its range, or above it: its binary digits."""
    return F.expr(f"filter(sequence(0, {levels - 1}), level -> shiftright(depth, level) % 2 = {int(below)})")


def _halves(rows: DataFrame, levels: int, below: bool) -> DataFrame:
    """Each row once per cut that it lies below (or above), with ``half`` naming conversation, level and range."""
    cut = rows.withColumn("level", F.explode(_cuts(levels, below)))
    return cut.withColumn("half", F.concat_ws(":", "conv_id", "level", F.expr("shiftright(depth, level + 1)")))


def _named(rows: DataFrame, levels: int) -> DataFrame:
    """``(conv_id, depth, node, parent, chars)``: the names of each turn's path and of the path above it."""
    above = _halves(rows, levels, below=False).groupBy("half").agg(F.bit_xor("a").alias("pa"), F.bit_xor("b").alias("pb"))
    path = (join_summary(_halves(rows.select("conv_id", "depth"), levels, below=True), above, "half")
            .groupBy("conv_id", "depth").agg(F.bit_xor("pa").alias("pa"), F.bit_xor("pb").alias("pb")))

    def name(depth, a, b):
        return F.concat_ws(":", depth, F.hex(a), F.hex(b))

    top = rows.where("depth = 0").select("conv_id", "depth", name("depth", "a", "b").alias("node"),
                                         F.lit(None).cast("string").alias("parent"), "chars")
    return top.unionByName(rows.join(path, ["conv_id", "depth"]).select(
        "conv_id", "depth", name("depth", F.col("a").bitwiseXOR(F.col("pa")), F.col("b").bitwiseXOR(F.col("pb"))).alias("node"),
        name(F.col("depth") - 1, "pa", "pb").alias("parent"), "chars"))


def _grafted(tree: DataFrame, paths: DataFrame, levels: int) -> DataFrame:
    """``(node, leaves_below, saved_below)``: sums over everything below each node that has something below it."""
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    # The last depth above a cut is where a lower trie hangs; all of that trie's nodes are summed there.
    hung = (tree.withColumn("level", F.explode(_cuts(levels, below=True)))
            .groupBy("conv_id", "level", (F.expr("shiftleft(shiftright(depth, level), level)") - 1).alias("depth")).agg(*sums))
    roots = (hung.join(paths.select("conv_id", "depth", "node"), ["conv_id", "depth"])
             .groupBy("node", "level").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *sums))
    total = roots.select(F.concat_ws(":", "conv_id", "level", F.expr("shiftright(depth, level + 1)")).alias("half"), "leaves", "saved")
    return (join_summary(_halves(paths.select("conv_id", "depth", "node"), levels, below=False), total, "half")
            .groupBy("node").agg(F.sum("leaves").alias("leaves_below"), F.sum("saved").alias("saved_below")))


def conversation_trie(turns: DataFrame) -> ConversationTrie:
    """Build the trie of all conversations in ``turns(conv_id, turn, role, text)``.

    Turns are taken by ``turn``, nulls first; turns with the same number in an
    order fixed by their content.  A null role or text differs from an empty
    one.  Rows without a ``conv_id`` and other columns are ignored.  A
    conversation that has no turns can be given as one row whose turn, role
    and text are all null: it ends at the root.

    ``nodes`` has one row per distinct beginning, the empty one (depth 0)
    included: ``conv_id``, ``depth``, ``parent_conv_id`` (null at the root),
    ``n_convs`` that pass through it, ``n_children``, ``n_leaves`` in its
    subtree, and ``saved_chars``: the characters that need not be read again
    if each turn in its subtree is read once for all conversations that share
    it.  An empty table gives no nodes.
    """
    silent = "turn is null and role is null and text is null"
    rows = _depths(turns.where(f"not ({silent})"))
    mute = turns.where(f"conv_id is not null and {silent}").select(
        "conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "chars")])
    rows = stored(rows.unionByName(mute).dropDuplicates(["conv_id", "depth"]), "turn-depths")
    levels = max(1, int(rows.agg(F.max("depth")).first()[0] or 0).bit_length())
    paths = stored(_named(rows, levels), "turn-paths")

    tree = paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"),
                                     F.min("parent").alias("parent"), F.min("chars").alias("chars"))
    children = tree.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = stored(tree.join(children, "node", "left").select(
        "node", "conv_id", "depth", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")), "turn-tree")

    whole = tree.join(_grafted(tree, paths, levels), "node", "left").select(
        "node", "conv_id", "depth", "parent", "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("saved_below", F.lit(0))).alias("saved_chars"))
    measures = ["n_convs", "n_children", "n_leaves", "saved_chars"]
    parents = tree.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (join_summary(whole.where("parent is not null"), parents, "parent")
             .select("conv_id", "depth", "parent_conv_id", *measures)
             .unionByName(whole.where("parent is null").select(
                 "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), *measures)))
    last = paths.groupBy(F.col("conv_id").alias("member")).agg(F.max_by("node", "depth").alias("node"))
    return ConversationTrie(nodes, join_summary(last, tree.select("node", "conv_id", "depth"), "node").select("member", "conv_id", "depth"))
