"""The trie of conversation prefixes, and what sharing them saves, by an Euler tour.

Conversations that begin with the same turns share nodes, so their common
beginning needs to be processed once. A prefix is named by sums of hashes of its
turns and their places; sums can be formed across tasks, so a conversation may
be of any length.

The tour enters and leaves each node once: nodes are numbered so that siblings
follow each other, each number gives an entering and a leaving arc, and each arc
knows the next. Ranking this list gives the arcs' positions. Everything below a
node lies between its two arcs, so sums over subtrees are differences of running
totals, however deep or wide the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.ranges import in_ranges, list_positions, running_totals
from postlens.session import cut_lineage

SUMS = ("s1", "s2", "s3", "s4")
NO_IDS = hashlib.sha256().hexdigest()


def _name(depth, sums):
    return F.md5(F.concat_ws(" ", depth, *sums))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, chars) for each turn: the names of the prefix it ends and of the one before, and its length."""
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = in_ranges(said, ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"], [
        "conv_id", F.char_length("text").cast("long").alias("chars"), *[F.xxhash64(F.lit(i), "role", "text").alias(f"h{i}") for i in (1, 2)]])
    placed = running_totals(rows, {"depth": F.lit(1)}, ["conv_id"])
    # Halves of 64-bit hashes, so that the sums of two billion turns fit a long.
    halves = [half for i in (1, 2) for h in [F.xxhash64(F.lit(i), "depth", "h1", "h2")] for half in (
        h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
    hashed = placed.withColumns(dict(zip(("p1", "p2", "p3", "p4"), halves, strict=True)))
    summed = running_totals(hashed, {s: F.col(f"p{i}") for i, s in enumerate(SUMS, 1)}, ["conv_id"])
    return summed.select("conv_id", "depth", _name(F.col("depth"), SUMS).alias("node"), _name(
        F.col("depth") - 1, [F.col(s) - F.col(f"p{i}") for i, s in enumerate(SUMS, 1)]).alias("parent"), "chars")


def id_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the hash of each node's ascending, comma-joined conv_ids.

    A hash takes its bytes in order, so ids are joined where they lie, thousands
    to a row, and only these rows meet in a node's task, which keeps none of them.
    """

    def join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                ids = pdf.groupby("node", sort=False)["conv_id"]
                yield pd.DataFrame({"first": ids.first(), "ids": ids.agg(lambda x: ",".join(map(str, x)))}).reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for pdf in batches:
            done = []
            for name, ids in zip(pdf["node"], pdf["ids"], strict=True):
                if name == node:
                    state.update(b"," + ids.encode())
                else:
                    done += [(node, state.hexdigest())] if state else []
                    node, state = name, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if state:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    joined = ends.select("node", "conv_id").orderBy("node", "conv_id").mapInPandas(join_ids, "node string, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInPandas(digest, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root without turns.

    ``turns`` has (conv_id, turn, role, text), ordered by turn, nulls first, then
    by role and text; repeated rows are turns of their own. A null role or text
    is an empty one, and rows without conv_id are ignored. ``conversations``
    names (conv_id) those that may have no turn. Other columns are ignored.
    Without any conversation there are no rows.

    Returned are conv_id, the smallest member, which with depth names a node;
    parent_conv_id, the parent's; n_convs, its members; n_children; n_leaves,
    the childless nodes in its subtree; saved_tokens, for all nodes of the
    subtree, the characters of their last turn times the members but one; and
    ends_sha256, the hash of the ids of conversations that end at the node.
    """
    prefixes = cut_lineage(turn_prefixes(turns))
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    members = known.where("conv_id is not null").distinct()
    root = _name(F.lit(0), [F.lit(0)] * len(SUMS))

    top = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("chars"),
        "conv_id", "n_convs")
    nodes = cut_lineage(prefixes.groupBy("node").agg(
        *[F.min(c).alias(c) for c in ("parent", "depth", "chars", "conv_id")], F.count("*").alias("n_convs")).unionByName(top))
    named = nodes.join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
    # Siblings get successive numbers, and conversations of close ids close ones.
    numbered = cut_lineage(running_totals(in_ranges(named, [F.col("parent_conv_id").asc_nulls_first(), "depth", "conv_id"]), {"number": F.lit(1)}))
    children = numbered.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.min("number").alias("first"), F.max("number").alias("last"), F.count("*").alias("n_children"))
    family = cut_lineage(numbered.join(children, "node", "left").withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")))

    enter, leave = 2 * F.col("number"), 2 * F.col("number") + 1
    last_ones = family.where("last is not null").select(F.col("last").alias("number"), leave.alias("up"))
    arcs = family.select(enter.alias("item"), F.coalesce(2 * F.col("first"), leave).alias("next")).unionByName(
        family.join(last_ones, "number", "left").select(leave.alias("item"), F.when(F.col("parent").isNotNull(), F.coalesce("up", enter + 2)).alias("next")))
    entered = F.col("item") % 2 == 0
    tour = list_positions(arcs).withColumn("number", F.shiftright("item", 1)).join(family.select("number", "n_children", "saved"), "number").select(
        "position", "number", entered.alias("entered"), F.when(entered & F.col("n_children").isNull(), 1).otherwise(0).alias("leaf"),
        F.when(entered, F.col("saved")).otherwise(0).alias("saved"))
    totals = running_totals(in_ranges(tour, ["position"]), {"leaves": F.col("leaf"), "savings": F.col("saved")})
    between = lambda total, own: F.sum(F.when(F.col("entered"), F.col(own) - F.col(total)).otherwise(F.col(total)))
    subtrees = totals.groupBy("number").agg(between("leaves", "leaf").alias("n_leaves"), between("savings", "saved").alias("saved_tokens"))

    deepest = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = id_digests(members.join(deepest, "conv_id", "left").select("conv_id", F.coalesce("node", root).alias("node")))
    return family.join(subtrees, "number").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
