"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node with the smallest node that it can reach.

    ``links`` has two bigint columns.  Direction, repeated links and links from a
    node to itself do not matter; links with a null end are ignored.  Returns
    ``node`` and ``component`` (bigint), one row per node that has a link to another
    node.  An empty table gives an empty result.

    Each task first reduces its own links to one link per node.  Then every node
    hands its neighbours the smallest node it knows, alternating between larger and
    smaller neighbours, until each component is a star around its smallest node.
    The number of rounds grows with the logarithm of the longest path.
    """
    edges = (links.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))))
    edges = stored(edges.mapInArrow(_local_stars, "u long, v long").distinct())
    before = _state(edges)
    while before[0]:
        edges = stored(_link_smaller(_link_larger(edges)))
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return (both.where("v > u").join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(lowest.select("u", F.col("low").alias("v"))).distinct()


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by one link from each node to the smallest it reaches here."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent.setdefault(up, up)
        return x

    for batch in batches:
        for u, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            u, v = root(u), root(v)
            if u != v:
                parent[max(u, v)] = min(u, v)
        if len(parent) >= 1_000_000:
            yield _stars(parent, root)
            parent.clear()
    if parent:
        yield _stars(parent, root)


def _stars(parent: dict, root) -> pa.RecordBatch:
    pairs = [(x, top) for x in list(parent) if (top := root(x)) != x]
    return pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.int64()),
                                       pa.array([p[1] for p in pairs], pa.int64())], ["u", "v"])
