"""Mixing sources to target weights, with documents that may belong to several sources."""

from __future__ import annotations

from collections.abc import Iterable
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlake.llm.storage import stored

#: Sets of sources that documents may belong to; their number and sizes go through the driver.
MAX_PATTERNS = 20_000


class Source(NamedTuple):
    name: str | None
    size: int
    target: float


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(" \t\n\u000b\f\r"))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, r"[ \t-\r]+"))).otherwise(0).cast("long")


def set_targets(sizes: dict[str | None, int], weights: Iterable[float], share: float, limit: float) -> list[Source]:
    """Share out ``share`` of all words over the sources, none getting over ``limit`` times its size.

    Sources are taken in code point order, null last, and get the ``weights`` in turn.  What a
    source cannot take goes to the others by weight, again and again until none is above.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = list(weights)
    open_weights = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, targets = share * sum(sizes.values()), {}
    while open_weights:
        unit = left / sum(open_weights.values())
        full = [name for name, weight in open_weights.items() if weight * unit > limit * sizes[name]]
        for name in full or list(open_weights):
            weight = open_weights.pop(name)
            targets[name] = limit * sizes[name] if full else weight * unit
            left -= targets[name] if full else 0
    return [Source(name, sizes[name], float(targets[name])) for name in names]


def route_capacity(patterns: list[tuple[tuple, int]], targets: dict[str | None, float],
                   max_repeats: int) -> list[int]:
    """Words to take of each pattern, a set of sources with the words of its documents.

    A minimum-cost flow leads words from patterns to the sources' targets.  The first use of
    a pattern's words is free, the second costs 1, the third 2 and so on, so documents are
    repeated only where a target cannot be met otherwise, and as evenly as possible.
    """
    names = list(targets)
    start, end = 0, 1
    node = {name: 2 + i for i, name in enumerate(names)}
    arcs: list[list[int]] = []  # to, room, cost; the arc back is its neighbour
    leaving: list[list[int]] = [[] for _ in range(2 + len(names) + len(patterns))]

    def link(a: int, b: int, room: int, cost: int) -> int:
        for origin, arc in ((a, [b, room, cost]), (b, [a, 0, -cost])):
            leaving[origin].append(len(arcs))
            arcs.append(arc)
        return len(arcs) - 2

    uses = []
    for i, (sources, size) in enumerate(patterns):
        at = 2 + len(names) + i
        uses.append([link(start, at, size, repeat) for repeat in range(max_repeats)])
        for name in sources:
            link(at, node[name], max_repeats * size, 0)
    for name in names:
        link(node[name], end, round(targets[name]), 0)

    while path := _cheapest_path(leaving, arcs, start, end):
        amount = min(arcs[arc][1] for arc in path)
        for arc in path:
            arcs[arc][1] -= amount
            arcs[arc ^ 1][1] += amount
    return [sum(arcs[arc ^ 1][1] for arc in repeats) for repeats in uses]


def _cheapest_path(leaving: list[list[int]], arcs: list[list[int]], start: int, end: int) -> list[int]:
    """Arcs of a cheapest path with room, or nothing; costs may be negative on arcs back."""
    cost, by, waiting = {start: 0}, {}, [start]
    while waiting:
        following = []
        for origin in waiting:
            for arc in leaving[origin]:
                to, room, price = arcs[arc]
                if room > 0 and cost[origin] + price < cost.get(to, 1 << 60):
                    cost[to], by[to] = cost[origin] + price, arc
                    following.append(to)
        waiting = list(dict.fromkeys(following))
    path, at = [], end
    while at in by:
        path.append(by[at])
        at = arcs[by[at] ^ 1][0]
    return path


def mix_sources(docs: DataFrame, weights: Iterable[float], share: float = 1.5, max_repeats: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 42) -> tuple[DataFrame, list[Source]]:
    """Choose how often each document goes into a mix whose sources have target sizes.

    ``source_col`` is a document's source or an array of all its sources.  ``share`` is the
    size of the mix against all words; targets follow ``weights`` (see ``set_targets``).
    Words of documents are routed to targets as in ``route_capacity``.  Within a set of
    sources, all documents are taken equally often; those taken once more are drawn by a
    hash of ``seed`` and the id, so that reruns agree.

    Returns a row per document with its id, ``sources``, ``size`` in words and ``repeats``
    (0 to ``max_repeats``), and the sources with their sizes and targets.  A null source is
    a source of its own; null and empty texts have size 0; repeated rows count each.
    """
    kind = docs.schema[source_col].dataType.typeName()
    sources = F.array_sort(F.array_distinct(source_col)) if kind == "array" else F.array(source_col)
    sized = stored(docs.select(F.col(id_col).alias("id"), sources.alias("sources"), word_count(F.col(text_col)).alias("size"),
                               F.xxhash64(F.lit(seed), id_col).alias("draw"))
                   .withColumn("pattern", F.to_json("sources")))
    found = (sized.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size"),
                                          F.count("*").alias("n")).limit(MAX_PATTERNS + 1).collect())
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"documents belong to over {MAX_PATTERNS} different sets of sources")
    sizes: dict[str | None, int] = {}
    for row in found:
        for name in row.sources or []:
            sizes[name] = sizes.get(name, 0) + row.size
    targets = set_targets(sizes, weights, share, max_repeats)
    amounts = route_capacity([(tuple(row.sources or ()), row.size) for row in found],
                             {source.name: source.target for source in targets}, max_repeats)
    # How often a pattern's documents are all taken, and the words to draw beyond that.
    plan = [(row.pattern, *(divmod(amount, row.size) if row.size else (0, 0))) for row, amount in zip(found, amounts)]
    plans = sized.sparkSession.createDataFrame(plan, "pattern string, whole long, rest long")
    drawn = _draw(sized.join(F.broadcast(plans), sized["pattern"].eqNullSafe(plans["pattern"])).drop(plans["pattern"]),
                  isqrt(sum(row.n for row in found)) + 1)
    return drawn.select(F.col("id").alias(id_col), "sources", "size",
                        (F.col("whole") + F.col("drawn").cast("long")).alias("repeats")), targets


def _draw(docs: DataFrame, n_bins: int) -> DataFrame:
    """Mark documents of each pattern in order of ``draw`` until they hold ``rest`` words.

    Documents are counted in bins first, and only the bin in which the words run out is
    ordered, so no task orders all documents of a large source.
    """
    binned = docs.withColumn("bin", F.pmod("draw", F.lit(n_bins)))
    bins = binned.groupBy("pattern", "bin").agg(F.sum("size").alias("bin_size"))
    up_to = Window.partitionBy("pattern").orderBy("bin")
    bins = bins.select("pattern", "bin", "bin_size", (F.sum("bin_size").over(up_to) - F.col("bin_size")).alias("before"))
    placed = binned.join(bins, ["pattern", "bin"])
    split = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("bin_size") > F.col("rest"))
    whole = placed.where(~split).withColumn("drawn", F.col("before") < F.col("rest"))
    order = Window.partitionBy("pattern").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    partly = placed.where(split).withColumn(
        "drawn", F.col("before") + F.sum("size").over(order) - F.col("size") / 2 <= F.col("rest"))
    return whole.unionByName(partly)
