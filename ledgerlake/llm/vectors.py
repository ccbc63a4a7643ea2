"""Near-duplicate embeddings, found by searching a pruned neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.storage import stored

#: Neighbours of a node in one shard's graph, and how much longer a detour may be before an
#: edge is kept beside it.
DEGREE, DETOUR = 24, 1.2
#: Nearest and random nodes from which a node's neighbours are chosen.
NEAREST, RANDOM = 48, 24
BEAM = 24
#: Vectors whose links are counted by brute force to audit the search.
AUDITED = 256


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label", shard_rows: int = 4000,
                           overlap: int = 2, min_recall: float = 0.95) -> DataFrame:
    """Links between vectors of the same label whose cosine is at least ``min_cosine``.

    Equal vectors are compared once, however many there are.  Each label's vectors are
    divided over shards around sampled centres, each vector in its ``overlap`` nearest.  Every
    shard builds a graph; the neighbours that a vector has in several shards are united.  Then
    each shard searches its part of the graph for every vector it holds, and checks what it
    finds in double precision.  An audit counts the links of a few hundred vectors by brute
    force; if fewer than ``min_recall`` of them were found, all is repeated with more overlap.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id that links reach, its own included) and ``kept`` (whether
    that is its own).  Vectors with a null label, null or zero vectors and those that hold a
    null or no finite number have no links.  Repeated rows are linked to each other.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.transform(vector_col, lambda x: x.cast("double")).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = stored(rows.where(usable).groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
                      .withColumn("node", F.monotonically_increasing_id()))
    while True:
        sharded, widest = _shards(distinct, shard_rows, overlap)
        found = stored(_search(sharded, min_cosine))
        counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        if overlap >= widest or _recall(distinct, counts, min_cosine) >= min_recall:
            break
        overlap *= 2
    groups = connected_components(found, "node", "linked")
    classes = (distinct.join(counts, "node", "left").join(groups, "node", "left")
               .select("label", "vector", "first_id", F.coalesce("component", "node").alias("class"),
                       (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    lowest = classes.groupBy("class").agg(F.min("first_id").alias("component_id"))
    known = classes.join(lowest, "class").select("label", "vector", "n_links", "component_id")
    linked = rows.where(usable).join(known, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                      F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _shards(distinct: DataFrame, shard_rows: int, overlap: int) -> tuple[DataFrame, int]:
    """Every vector with its shards, and the largest number of shards that a label has."""
    sizes = distinct.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") > shard_rows)
    # One centre for each ``shard_rows`` vectors goes through the driver.
    sampled = (distinct.join(F.broadcast(sizes), "label")
               .where(F.pmod(F.xxhash64("vector"), F.lit(shard_rows)) == 0).select("label", "vector").collect())
    centres: dict = {}
    for row in sorted(sampled, key=lambda row: row.vector):
        centres.setdefault(row.label, []).append(_unit(np.array(row.vector)))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = []
            for label, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                held = centres.get(label)
                shards.append([0] if held is None else np.argsort(
                    -(np.array(held) @ _unit(vector.values.to_numpy())), kind="stable")[:overlap].tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "shards"])

    given = distinct.select("label", "vector", "copies", "node")
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in given.schema) + ", shards array<int>"
    return stored(given.mapInArrow(nearest, schema)), max(map(len, centres.values()), default=1)


def _search(sharded: DataFrame, min_cosine: float) -> DataFrame:
    """For each node and shard, the copies of linked vectors and the first node of the shard that links reach."""
    members = sharded.withColumn("shard", F.explode("shards"))
    edges = (members.select("label", "shard", "node", "vector").groupBy("label", "shard")
             .applyInArrow(_build_graph, "node long, neighbours array<long>"))
    united = edges.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    return (members.join(united, "node").groupBy("label", "shard")
            .applyInArrow(lambda shard: _search_shard(shard, min_cosine), "node long, n_links long, linked long"))


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Dividing by the largest part first keeps squares from overflowing or vanishing.
    vectors = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors as rows; vectors of other lengths are filled up with zeros."""
    listed = column.combine_chunks()
    sizes = np.diff(listed.offsets.to_numpy())
    matrix = np.zeros((len(sizes), sizes.max()))
    matrix[np.arange(sizes.max()) < sizes[:, None]] = listed.flatten().to_numpy()
    return _unit(matrix)


def _build_graph(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("node")
    nodes, vectors = shard["node"].to_numpy(), _matrix(shard["vector"]).astype(np.float32)
    random, chosen = np.random.default_rng(len(nodes)), []
    for lo in range(0, len(nodes), 1000):
        cosines = vectors[lo:lo + 1000] @ vectors.T
        near = np.argpartition(-cosines, min(NEAREST, len(nodes) - 1), axis=1)[:, :NEAREST + 1]
        for row, close in enumerate(near):
            pool = np.unique(np.r_[close, random.integers(0, len(nodes), RANDOM)])
            chosen.append(nodes[robust_prune(lo + row, pool[pool != lo + row], cosines[row], vectors)])
    return pa.table({"node": nodes, "neighbours": pa.array(chosen, pa.list_(pa.int64()))})


def robust_prune(node: int, pool: np.ndarray, cosines: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Neighbours from a pool, nearest first, leaving out those that a chosen one lies closer to."""
    pool = pool[np.argsort(-cosines[pool], kind="stable")]
    away = np.sqrt(np.maximum(2 - 2 * cosines[pool], 0))
    between = np.sqrt(np.maximum(2 - 2 * vectors[pool] @ vectors[pool].T, 0))
    left, chosen = np.ones(len(pool), bool), []
    while left.any() and len(chosen) < DEGREE:
        best = int(left.argmax())
        chosen.append(best)
        left &= DETOUR * between[best] > away
        left[best] = False
    return pool[chosen]


def _search_shard(shard: pa.Table, min_cosine: float) -> pa.Table:
    """Search a shard's graph for each of its vectors.

    Two vectors may share several shards; their link counts only in the first of these.
    """
    shard = shard.sort_by("node")
    nodes, vectors, copies = shard["node"].to_numpy(), _matrix(shard["vector"]), shard["copies"].to_numpy()
    own, held = shard["shard"][0].as_py(), [set(s) for s in shard["shards"].to_pylist()]
    earlier = [frozenset(s for s in shards if s < own) for shards in held]
    graph: list[set] = [set() for _ in nodes]
    for at, listed in enumerate(shard["neighbours"].to_pylist()):
        places = np.searchsorted(nodes, listed)
        for place, node in zip(places.tolist(), listed):
            if place < len(nodes) and nodes[place] == node:  # else it lies in other shards only
                graph[at].add(place)
                graph[place].add(at)
    arrays = [np.fromiter(near, np.int64, len(near)) for near in graph]
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    n_links, groups = [], np.arange(len(nodes))
    for at in range(len(nodes)):
        close = range_search(vectors[at], {medoid, at}, arrays, vectors, min_cosine)
        close = close[close != at]
        counted = [other for other in close.tolist() if not earlier[at] & earlier[other]]
        n_links.append(int(copies[counted].sum()))
        joined = np.unique(groups[np.r_[close, at]])
        if len(joined) > 1:
            groups[np.isin(groups, joined)] = joined[0]
    return pa.table({"node": nodes, "n_links": pa.array(n_links, pa.int64()), "linked": nodes[groups]})


def range_search(query: np.ndarray, starts: set[int], graph: list[np.ndarray], vectors: np.ndarray,
                 min_cosine: float) -> np.ndarray:
    """All nodes within range that a greedy walk from ``starts`` reaches.

    The walk follows the best nodes seen so far until none of them leads closer.  Then it
    expands from every node in range, for as long as that finds more of them.
    """
    seen = np.array(sorted(starts))
    cosines, visited = vectors[seen] @ query, set()
    while True:
        best = seen[np.argsort(-cosines, kind="stable")[:BEAM]].tolist()
        ahead = [node for node in [*best[:BEAM // 4], *seen[cosines >= min_cosine].tolist()] if node not in visited]
        if not ahead:
            return seen[cosines >= min_cosine]
        visited.update(ahead)
        new = np.setdiff1d(np.concatenate([graph[node] for node in ahead]), seen)
        seen, cosines = np.r_[seen, new], np.r_[cosines, vectors[new] @ query]


def _recall(distinct: DataFrame, counts: DataFrame, min_cosine: float) -> float:
    """Share of the links of some vectors that the search found, against all vectors of their label."""
    sample = distinct.orderBy(F.xxhash64("vector"), "node").limit(AUDITED).join(counts, "node").collect()
    queries: dict = {}
    for row in sample:
        queries.setdefault(row.label, []).append(_unit(np.array(row.vector)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = 0
            for label, vector, copies in zip(*(batch.column(i) for i in range(3))):
                if held := queries.get(label.as_py()):
                    unit = _unit(vector.values.to_numpy())
                    total += copies.as_py() * sum(len(q) == len(unit) and float(q @ unit) >= min_cosine for q in held)
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.int64())], ["n"])

    true = distinct.select("label", "vector", "copies").mapInArrow(count, "n long").agg(F.sum("n")).first()[0] or 0
    true -= sum(row.copies for row in sample)
    return sum(row.n_links for row in sample) / true if true > 0 else 1.0
