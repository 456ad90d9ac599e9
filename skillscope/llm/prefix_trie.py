"""A trie of conversations that begin alike, with what storing each shared beginning once would save.

A node is a distinct sequence of first turns. An Euler tour walks the trie: it enters every node,
tours its children and leaves it again. Ranking the tour's arcs gives running sums at every arc, and
what lies between the arcs into and out of a node is the sum over its subtree.

Turns are ordered by ``turn``, null first, then by role and text. A null role or text counts as an
empty one. Repeated rows are turns of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from skillscope.config import new_workspace
from skillscope.llm.list_ranking import SHORT_LIST, sums_before
from skillscope.llm.storage import stored
from skillscope.operators.topk import rank_all

# Turns of one conversation that are put together at once.
BLOCK_TURNS = 1024


@dataclass
class Trie:
    """``nodes``: ``node``, ``parent`` and ``parent_conv_id`` (null for the root), ``conv_id`` (the
    smallest of a conversation that begins so), ``depth`` in turns, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved`` (both over the subtree with its top), ``enter`` and ``leave`` (places
    of its arcs: a node lies below another if its arcs lie between the other's).
    ``ends``: the ``node`` at which each ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


def numbered(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``place`` in the conversation, from 1.

    All turns are sorted together, so a conversation of any length spreads over many tasks.
    """
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    ranked = rank_all(turns, order, f"{new_workspace(turns.sparkSession, 'sorted_turns')}/table", "place")
    first = ranked.groupBy(F.col("conv_id").alias("of")).agg(F.min("place").alias("first"))
    return ranked.join(first, F.col("conv_id") == F.col("of")).withColumn("place", F.col("place") - F.col("first") + 1).drop("of", "first")


def _prefixes(turns: DataFrame, size: Column) -> DataFrame:
    """One row for each first ``depth`` turns of a conversation, named by the pair ``x``, ``y``.

    Each turn has two 64-bit hashes of its place, role and text. Those of a prefix are joined by
    exclusive or, so the name without the last turn is that of the parent.
    """
    text = F.md5(F.concat(F.char_length("role").cast("string"), F.lit(" "), "role", "text").cast("binary"))
    hashed = numbered(turns).select("conv_id", F.col("place").alias("depth"), size.cast("long").alias("size"),
                                    *[F.xxhash64(F.lit(seed), text, "place").alias(h) for seed, h in enumerate(("turn_x", "turn_y"))])
    rows = hashed.withColumn("block", F.floor((F.col("depth") - 1) / BLOCK_TURNS))
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[F.bit_xor(f"turn_{h}").alias(h) for h in "xy"]).select(
        "conv_id", "block", *[F.coalesce(F.bit_xor(h).over(before), F.lit(0)).alias(f"block_{h}") for h in "xy"])
    rows = rows.join(blocks, ["conv_id", "block"])
    rows = rows.select("conv_id", "depth", "size", "turn_x", "turn_y",
                       *[F.bit_xor(f"turn_{h}").over(within).bitwiseXOR(F.col(f"block_{h}")).alias(h) for h in "xy"])
    return rows.select("conv_id", "depth", "size", "x", "y", *[F.col(h).bitwiseXOR(F.col(f"turn_{h}")).alias(f"parent_{h}") for h in "xy"])


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs into and out of every node, each linked to the next one of the tour."""
    children = nodes.where("parent is not null").select("parent", "node")
    order = rank_all(children, [F.asc("parent"), F.asc("node")], f"{new_workspace(nodes.sparkSession, 'siblings')}/table")
    following = order.select((F.col("rank") - 1).alias("rank"), F.col("parent").alias("same"), F.col("node").alias("sibling"))
    siblings = order.join(following, "rank").where("parent = same").select("node", "sibling")
    first = children.groupBy(F.col("parent").alias("node")).agg(F.min("node").alias("child"), F.count("*").alias("n_children"))
    rows = nodes.join(siblings, "node", "left").join(first, "node", "left")
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    leaf = F.col("child").isNull()
    arcs = F.array(
        F.struct(enter.alias("id"), F.coalesce(F.col("child") * 2, leave).alias("next"), F.col("parent").isNull().alias("first"),
                 F.lit(1).cast("long").alias("arcs"), leaf.cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved")),
        F.struct(leave.alias("id"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"), F.lit(False).alias("first"),
                 F.lit(1).cast("long").alias("arcs"), F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")))
    return rows.select(F.inline(arcs))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None, short_list: int = SHORT_LIST) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name more (conv_id), which have no turns and end at the root. ``size`` is
    what storing a turn costs, by default the bytes of its text. Without conversations there are no nodes.
    """
    turns = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    prefixes = stored(_prefixes(turns, F.octet_length("text") if size is None else size), "prefixes")
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("x", "y"), "depth").alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        last = conversations.select("conv_id").union(last.select("conv_id")).distinct().join(last, "conv_id", "left").fillna(0, ["x", "y"])
    last = stored(last, "last_prefixes")
    found = prefixes.groupBy("x", "y").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.min("size").alias("size"),
        F.min("parent_x").alias("parent_x"), F.min("parent_y").alias("parent_y"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        zero.alias("x"), zero.alias("y"), "conv_id", zero.alias("depth"), "n_convs", zero.alias("size"), none.alias("parent_x"), none.alias("parent_y"))
    named = stored(found.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "trie_names")
    parents = named.select(F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(named.join(parents, ["parent_x", "parent_y"], "left")
                   .select("node", "parent", "conv_id", "parent_conv_id", "depth", "n_convs", "size"), "trie_nodes")
    sums = ["arcs", "leaves", "saved"]
    ranked = sums_before(_tour(nodes), sums, short_list)
    leaves = F.col("id") % 2 == 1
    at = lambda s, leave: F.max(F.when(leaves if leave else ~leaves, F.col(s)))
    subtrees = ranked.groupBy(F.floor(F.col("id") / 2).alias("node")).agg(
        at("arcs", False).alias("enter"), at("arcs", True).alias("leave"),
        *[(at(s, True) - at(s, False)).alias(out) for s, out in (("leaves", "n_leaves"), ("saved", "saved"))])
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.drop("size").join(subtrees, "node").join(children, "node", "left").fillna(0, ["n_children"])
    return Trie(nodes, last.join(named.select("x", "y", "node"), ["x", "y"]).select("conv_id", "node"))
