"""Prefix trie of conversations: which turns they begin with together, summed up from its leaves."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.llm.ordered import BLOCK, in_blocks, spanning_keys, with_running
from ledgerlake.llm.storage import stored

#: Rows of conversations below which a part of the trie is summed up in one task.
PART_ROWS = 20_000
#: Parts grow with the trie so that there are never more than some multiple of this.
MAX_PARTS = 250_000

#: Sums of a node over all nodes below it and itself.
SUMS = ("n_leaves", "saved_bytes")


class Trie(NamedTuple):
    """``nodes`` has one row per prefix, and ``ends`` one per conversation, with the node where it ends."""
    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
               turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
               part_rows: int = PART_ROWS) -> Trie:
    """The trie of all sequences of turns that conversations begin with.

    Turns are equal if role and text are; a null role or text counts as empty.  They are
    ordered by ``turn_col``, nulls first, and repeated numbers by their content.  Repeated rows are turns
    of their own, and rows without a conversation id are left out.  ``conversations`` may
    list further ids, which have no turns and belong to the root only.

    ``nodes`` has ``node`` (its key), ``conv_id`` (the smallest conversation that begins so),
    ``depth`` (turns, 0 for the root), ``parent_conv_id``, ``n_convs``, ``n_children``, and over
    the node and all below it ``n_leaves`` and ``saved_bytes``: the bytes of last texts that need not be
    processed again if prefixes are shared.  No conversations give no nodes.

    Sums go up the trie by centroid decomposition.  The weight below a node is known in
    advance: the turns that its conversations still have.  So the trie is cut where the
    weight passes multiples of a part's size, and each part is split at centroids in one task.
    What lies below a cut is added to the nodes above it at the end.
    """
    paths = _paths(turns, id_col, turn_col, role_col, text_col)
    size = paths.count()
    limit = max(part_rows, size // MAX_PARTS)
    nodes = stored(paths.groupBy("a", "b", "up_a", "up_b", "depth").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.min("n_bytes").alias("n_bytes"),
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight")))
    cuts = _cuts(nodes, limit)
    local = stored(_in_parts(nodes, paths, cuts).mapInArrow(_sum_parts, LOCAL))

    everyone = paths.where("depth = 1").select("conv")
    if conversations is not None:
        everyone = everyone.union(conversations.select(F.col(id_col).cast("long")).where(F.col(id_col).isNotNull())).distinct()
    root = everyone.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0")
    below = _below_cuts(local, root, size)

    under = F.broadcast(below.select(F.col("a").alias("cut_a"), F.col("b").alias("cut_b"), F.col("n_children").alias("more"),
                                     *[F.col(name).alias(f"{name}_below") for name in SUMS]))
    above = F.broadcast(below.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv").alias("up_conv")))
    inner = (local.join(under, ["cut_a", "cut_b"], "left").join(above, ["up_a", "up_b"], "left")
             .select(F.struct("a", "b").alias("node"), F.col("conv").alias("conv_id"), "depth",
                     F.coalesce("parent", "up_conv").alias("parent_conv_id"), "n_convs",
                     F.when(F.col("is_cut"), F.col("more")).otherwise(F.col("n_children")).alias("n_children"),
                     *[(F.col(name) + F.coalesce(f"{name}_below", F.lit(0))).alias(name) for name in SUMS]))
    top = below.where("depth = 0").select(
        F.struct("a", "b").alias("node"), F.col("conv").alias("conv_id"), "depth", F.lit(None).cast("long").alias("parent_conv_id"),
        "n_convs", "n_children", *SUMS)
    ends = paths.where("depth = n_turns").select(F.struct("a", "b").alias("node"), F.col("conv").alias("conversation"))
    turnless = everyone.join(ends, F.col("conv") == F.col("conversation"), "left_anti").select(
        F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).alias("node"), F.col("conv").alias("conversation"))
    return Trie(inner.union(top), ends.union(turnless))


def _paths(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every turn with a key of the prefix that it ends and of the one before it.

    A turn is hashed with its place, and a prefix's key (two numbers of 64 bits) is the
    exclusive or of its turns.
    """
    content = [F.coalesce(F.col(name), F.lit("")) for name in (role_col, text_col)]
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), F.xxhash64(F.lit(1), *content).alias("one"),
        F.xxhash64(F.lit(2), *content).alias("two"), F.octet_length(content[1]).cast("long").alias("n_bytes"))
    order = [F.col("turn").asc_nulls_first(), F.col("one").asc(), F.col("two").asc()]
    blocks = in_blocks(rows, "conv", order)
    one = F.lit(1).cast("long")
    placed = with_running(blocks, "conv", order, {"depth": ("sum", one)})
    hashed = placed.select("*", *[F.xxhash64(F.lit(i), "depth", "one", "two").alias(name) for i, name in enumerate(("step_a", "step_b"))])
    keyed = with_running(hashed, "conv", order, {"a": ("bit_xor", F.col("step_a")), "b": ("bit_xor", F.col("step_b"))})
    here = Window.partitionBy("conv", BLOCK)
    longer = (spanning_keys(blocks, "conv", {"n": ("sum", one)}).groupBy(F.col("conv").alias("long_conv"))
              .agg(F.sum("__n").alias("n_all")))
    return stored(keyed.withColumn("n_here", F.count("*").over(here))
                  .join(F.broadcast(longer), F.col("conv") == F.col("long_conv"), "left")
                  .select("conv", BLOCK, "depth", F.coalesce("n_all", "n_here").alias("n_turns"), "n_bytes", "a", "b",
                          F.col("a").bitwiseXOR(F.col("step_a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("step_b")).alias("up_b")))


def _cuts(nodes: DataFrame, limit: int) -> DataFrame:
    """Keys of the nodes below which the trie is cut.

    Those are nodes whose weight passes a multiple of ``limit`` that no child's passes as well.  A part
    between cuts has at most one cut below it and weighs less than ``limit`` without it.
    There are at most about three cuts for each ``limit`` of weight.
    """
    heavy = nodes.where(F.col("weight") >= limit).select("a", "b", "up_a", "up_b", F.floor(F.col("weight") / limit).alias("level"))
    heaviest = heavy.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.max("level").alias("child_level"))
    return stored(heavy.join(heaviest, ["a", "b"], "left").where("child_level is null or child_level < level").select("a", "b"))


def _in_parts(nodes: DataFrame, paths: DataFrame, cuts: DataFrame) -> DataFrame:
    """Nodes with the highest node of their part, gathered and sorted by part and depth."""
    starts = F.broadcast(cuts.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.lit(True).alias("below_cut")))
    first = F.when(F.col("below_cut") | (F.col("depth") == 1), F.struct("depth", "a", "b"))
    tops = with_running(paths.join(starts, ["up_a", "up_b"], "left"), "conv", [F.col("depth")], {"top": ("max", first)})
    ends = F.broadcast(cuts.withColumn("is_cut", F.lit(True)))
    # A node takes its part from its smallest conversation, so each row meets one other.
    return (nodes.join(tops.select("conv", "a", "b", F.col("top.a").alias("top_a"), F.col("top.b").alias("top_b")), ["conv", "a", "b"])
            .join(ends, ["a", "b"], "left")
            .select("top_a", "top_b", "a", "b", "up_a", "up_b", "depth", "conv", "n_convs", "n_bytes", "weight",
                    F.coalesce("is_cut", F.lit(False)).alias("is_cut"))
            .repartition("top_a", "top_b").sortWithinPartitions("top_a", "top_b", "depth"))


LOCAL = ("a long, b long, up_a long, up_b long, depth long, conv long, parent long, n_convs long, weight long, is_cut boolean, "
         "n_children long, n_leaves long, saved_bytes long, cut_a long, cut_b long, part_up_a long, part_up_b long")


def _sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up each part of the trie by itself; rows come sorted by part and depth."""
    part: list[dict] = []
    done: list[dict] = []
    schema = pa.schema([(name, pa.bool_() if kind == "boolean" else pa.int64()) for name, kind in map(str.split, LOCAL.split(", "))])
    for batch in batches:
        for row in batch.to_pylist():
            if part and (row["top_a"], row["top_b"]) != (part[0]["top_a"], part[0]["top_b"]):
                done += _sum_part(part)
                part = []
                if len(done) >= 10_000:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done = []
            part.append(row)
    if part:
        done += _sum_part(part)
    if done:
        yield pa.RecordBatch.from_pylist(done, schema)


def _sum_part(part: list[dict]) -> list[dict]:
    """A part's nodes with their children, sums within the part, and the cut below them, if any."""
    places = {(row["a"], row["b"]): i for i, row in enumerate(part)}
    parents = [places.get((row["up_a"], row["up_b"]), -1) for row in part]
    weights = [row["weight"] for row in part]
    n_children = [0] * len(part)
    for parent in parents[1:]:
        n_children[parent] += 1
    cut = next((i for i, row in enumerate(part) if row["is_cut"]), -1)
    over_cut = set()
    outside = weights[cut] - part[cut]["n_convs"] if cut >= 0 else 0
    at = cut
    while at >= 0:
        over_cut.add(at)
        weights[at] -= outside
        at = parents[at]
    values = [(int(not n_children[i] and i != cut), (row["n_convs"] - 1) * row["n_bytes"]) for i, row in enumerate(part)]
    sums = subtree_sums(parents, weights, values)
    return [{**row, "parent": part[parents[i]]["conv"] if parents[i] >= 0 else None, "n_children": n_children[i],
             "n_leaves": sums[i][0], "saved_bytes": sums[i][1],
             "cut_a": part[cut]["a"] if i in over_cut else None, "cut_b": part[cut]["b"] if i in over_cut else None,
             "part_up_a": part[0]["up_a"], "part_up_b": part[0]["up_b"]} for i, row in enumerate(part)]


def subtree_sums(parents: list[int], weights: list[int], values: list[tuple]) -> list[list]:
    """Sums of ``values`` over each node and all below it, by centroid decomposition.

    ``parents`` holds each node's parent by place (-1: none), and ``weights`` the weight of each node
    together with all below it, which must be more than that of its children together.

    A component's centroid is its lowest node that still carries half of its weight.  The total of
    the centroid and what the component has below it is added to every node from there to the component's top.
    What is left are components of at most half the weight, so a node is
    visited about as often as the weight can be halved, however deep the tree is.
    """
    weights = list(weights)
    children: list[set] = [set() for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            children[parent].add(node)
    sums = [[0] * len(values[0]) for _ in parents] if values else []
    tops = [node for node, parent in enumerate(parents) if parent < 0]
    while tops:
        top = centroid = tops.pop()
        half = weights[top] / 2
        while (heavy := next((child for child in children[centroid] if weights[child] > half), None)) is not None:
            centroid = heavy
        total, below = [0] * len(values[0]), [centroid]
        for node in below:
            total = [a + b for a, b in zip(total, values[node])]
            below.extend(children[node])
        node, moved = centroid, weights[centroid]
        while True:
            sums[node] = [a + b for a, b in zip(sums[node], total)]
            if node == top:
                break
            node = parents[node]
            weights[node] -= moved
        tops.extend(children[centroid])
        children[centroid] = set()
        if centroid != top:
            children[parents[centroid]].discard(centroid)
            tops.append(top)
    return sums


BELOW = "a long, b long, depth long, conv long, n_convs long, n_children long, n_leaves long, saved_bytes long"


def _below_cuts(local: DataFrame, root: DataFrame, size: int) -> DataFrame:
    """For the root and each cut, how many children it has and the sums over all below it.

    Cuts form a tree of their own.  It is small by the choice of cuts, so one task sums it up.
    """
    zero = F.lit(0).cast("long")
    tops = local.where("up_a = part_up_a and up_b = part_up_b").groupBy("up_a", "up_b").agg(
        F.count("*").alias("n_children"), *[F.sum(name).alias(name) for name in SUMS])
    top = root.select(zero.alias("a"), zero.alias("b"), F.lit(None).cast("long").alias("part_up_a"), F.lit(None).cast("long").alias("part_up_b"),
                      zero.alias("depth"), "conv", "n_convs", F.lit(size + 1).cast("long").alias("weight"))
    cuts = local.where("is_cut").select(*top.columns).union(top)
    tree = cuts.join(tops.select(F.col("up_a").alias("a"), F.col("up_b").alias("b"), "n_children", *SUMS), ["a", "b"], "left")
    return stored(tree.repartition(1).sortWithinPartitions("depth").mapInArrow(_sum_cuts, BELOW))


def _sum_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    places = {(row["a"], row["b"]): i for i, row in enumerate(rows)}
    parents = [places.get((row["part_up_a"], row["part_up_b"]), -1) for row in rows]
    # A cut without children is a leaf itself.
    values = [(row["n_leaves"] if row["n_children"] else 1, row["saved_bytes"] or 0) for row in rows]
    sums = subtree_sums(parents, [row["weight"] for row in rows], values)
    found = [{**row, "n_children": row["n_children"] or 0, "n_leaves": leaves, "saved_bytes": saved}
             for row, (leaves, saved) in zip(rows, sums)]
    yield pa.RecordBatch.from_pylist(found, pa.schema([(name, pa.int64()) for name in (part.split()[0] for part in BELOW.split(", "))]))
