"""A prefix trie of conversations: how many begin alike, where they part, and what shared beginnings would save.

The trie is built by halving, as a van Emde Boas layout does: conversations are cut at half depth, each distinct upper half
gets a name, and the upper trie and all lower tries are cut on in the same way.  A name combines the hashes of all turns
down to the cut, each with its depth, so one aggregation names the cuts of all levels, and a turn finds its node from the
cuts above it.  Totals take the way back: each lower half's total is grafted onto the turns above the cut.  No step needs
a whole conversation in one place, and each turn takes part in about log n cuts of a conversation of n turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesflow.llm import tables

#: At most so many turns of a conversation meet at one copy of a cut.
PART = 1024
#: Children of one node are spread over so many groups.
SALTS = 32


class Trie(NamedTuple):
    """``nodes`` holds one row for each distinct beginning, ``ends`` the node (a, b) at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The place of each turn in its conversation, from 0, its content's hash and length: (conv_id, place, x, y, chars).

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by number, null first, then by role and text; a
    null role or text is empty, and turns without a conversation are left out.  Several tasks sort a long conversation.
    """
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = "conv_id", "turn", "role", "text"
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("id"),
        F.xxhash64("role", "text").alias("x"), F.xxhash64(F.lit(1), "text", "role").alias("y"), F.char_length("text").cast("long").alias("chars"),
    )
    rows = tables.stored(rows, "turns")
    counts = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    split = counts.groupBy("conv_id").agg(F.count("*").alias("parts")).where("parts > 1").select("conv_id")
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = counts.join(split, "conv_id").select("conv_id", "part", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("id")) - 1
    return rows.withColumn("place", place).join(before, ["conv_id", "part"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).cast("long").alias("place"), "x", "y", "chars"
    )


def _at_cuts(rows: DataFrame, lower: bool) -> DataFrame:
    """Repeat each turn for all blocks in which it lies below the cut, or above a cut that the conversation reaches.

    Adds half the block's width ``w``, its number ``block``, and the ``part`` of the half that holds the turn.
    """
    side = "(depth & w) <> 0" if lower else "(depth & w) = 0 AND (depth div w + 1) * w < length"
    widths = "transform(sequence(0, CAST(ceil(log2(length)) AS INT)), k -> shiftleft(1L, k))"
    rows = rows.withColumn("w", F.explode(F.expr(f"filter({widths}, w -> w < length AND {side})")))
    return rows.withColumn("block", F.expr("depth div (2 * w)")).withColumn("part", F.expr(f"depth div least(w, {PART}L)"))


def _hand_over(cuts: DataFrame, half: int) -> DataFrame:
    """Copy what is known at each cut to all parts of the upper (0) or lower (1) half of its block."""
    first = f"(2 * block + {half}) * w"
    parts = f"sequence({first} div least(w, {PART}L), ({first} + w - 1) div least(w, {PART}L))"
    return cuts.withColumn("part", F.explode(F.expr(parts))).drop("block")


def _named(turns: DataFrame) -> DataFrame:
    """Each turn with the name of the node it leads to (a, b) and of that node's parent (up_a, up_b)."""
    cuts = _at_cuts(turns, lower=False).groupBy("conv_id", "w", "block").agg(F.bit_xor("x").alias("up_a"), F.bit_xor("y").alias("up_b"))
    above = _at_cuts(turns.select("conv_id", "depth", "length"), lower=True).join(_hand_over(cuts, 1), ["conv_id", "w", "part"])
    above = above.groupBy("conv_id", "depth").agg(F.bit_xor("up_a").alias("up_a"), F.bit_xor("up_b").alias("up_b"))
    named = turns.join(above, ["conv_id", "depth"], "left").fillna(0, ["up_a", "up_b"])
    return named.select("conv_id", "depth", "length", "chars", "up_a", "up_b", F.expr("up_a ^ x").alias("a"), F.expr("up_b ^ y").alias("b"))


def _subtree_sums(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """What lies below each node: (a, b, leaves_below, saved_below); nodes without anything below are left out.

    A node's own figures stand at its depth in its smallest conversation, which passes through all nodes above it.
    """
    own = _at_cuts(nodes.select("conv_id", "depth", (F.col("depth") + 1).alias("length"), "leaf", "saved"), lower=True)
    below = own.groupBy("conv_id", "w", "block").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    grafted = _at_cuts(turns.select("conv_id", "depth", "length", "a", "b"), lower=False).join(_hand_over(below, 0), ["conv_id", "w", "part"])
    return grafted.groupBy("a", "b").agg(F.sum("leaf").alias("leaves_below"), F.sum("saved").alias("saved_below"))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> Trie:
    """The trie of all conversations: one node for every distinct sequence of first turns, from none at all.

    ``turns`` is shaped like the result of ``numbered_turns``, with places from 0 without gaps; ``conversations`` holds
    every ``conv_id`` that counts, those without turns included, repeated or not; null is none.  A node has the smallest
    conversation that begins with it (``conv_id``; with ``depth`` it is unique), that of its parent, the number of such
    conversations, of children, and of childless nodes from it downwards, and ``saved_tokens``, the characters that need
    not be kept again for all conversations but one in its subtree.  Without conversations there are no nodes.
    """
    lengths = turns.select("conv_id", F.lit(1).alias("n")).unionAll(conversations.where("conv_id IS NOT NULL").distinct().select("conv_id", F.lit(1).alias("n")))
    lengths = tables.stored(lengths.groupBy("conv_id").agg(F.sum("n").alias("length")), "lengths")
    rows = turns.withColumn("depth", F.col("place") + 1).drop("place").join(lengths, "conv_id")
    top = lengths.select("conv_id", F.lit(0).alias("x"), F.lit(0).alias("y"), F.lit(0).alias("chars"), F.lit(0).alias("depth"), "length")
    rows = rows.unionByName(top).withColumns({"x": F.xxhash64("depth", "x", "y"), "y": F.xxhash64("y", "depth", "x")})
    named = tables.stored(_named(tables.stored(rows, "turns")), "named-turns")

    nodes = named.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
        F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b"), F.first("chars").alias("chars"),
    )
    nodes = tables.stored(nodes.withColumn("salt", F.expr(f"pmod(xxhash64(conv_id), {SALTS})")), "nodes")
    kids = nodes.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b"), "salt").agg(F.count("*").alias("n"))
    kids = tables.stored(kids.join(nodes.select("a", "b", F.col("conv_id").alias("parent_conv_id")), ["a", "b"]), "children")
    parents = kids.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), "salt", "parent_conv_id")
    nodes = nodes.join(kids.groupBy("a", "b").agg(F.sum("n").alias("n_children")), ["a", "b"], "left").fillna(0, ["n_children"])
    nodes = nodes.withColumn("leaf", F.expr("IF(n_children = 0, 1L, 0L)")).withColumn("saved", F.expr("(n_convs - 1) * chars"))
    nodes = tables.stored(nodes.join(parents, ["up_a", "up_b", "salt"], "left"), "nodes")
    nodes = nodes.join(_subtree_sums(nodes, named), ["a", "b"], "left").select(
        "a", "b", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.expr("leaf + coalesce(leaves_below, 0)").alias("n_leaves"), F.expr("saved + coalesce(saved_below, 0)").alias("saved_tokens"),
    )
    return Trie(nodes, named.where("depth = length - 1").select("a", "b", "conv_id"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, ids = (batch.column(i).to_numpy() for i in range(3))
        starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[:len(a)])
        texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])] if len(a) else []
        yield pa.record_batch([a[starts], b[starts], ids[starts], pa.array(texts, pa.string())], names=["a", "b", "first", "ids"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
            if (a, b) == at:
                digest.update(b"," + ids.encode())
                continue
            if at:
                done.append((*at, digest.hexdigest()))
            at, digest = (a, b), hashlib.sha256(ids.encode())
        yield _digest_batch(done)
    if at:
        yield _digest_batch([(*at, digest.hexdigest())])


def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], names=["a", "b", "sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ascending conversation ids, joined by commas, that end at each node: (a, b, sha256).

    Sorted runs of ids are joined by many tasks first; a node's digest then takes them in one after the other.
    """
    runs = ends.select("a", "b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    runs = runs.mapInArrow(_join_ids, "a long, b long, first long, ids string")
    return runs.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(_digest_ids, "a long, b long, sha256 string")
