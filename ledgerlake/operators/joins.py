"""Join strategies for a large fact side against a small, possibly growing side.

A side that is checked to be small is broadcast.  Beyond the bound the join
shuffles, and a key that holds a large share of the facts (one user, one hour)
would land in one task.  Such hot keys are counted first: each is spread over as
many buckets as its rows need, by a deterministic hash of another fact column,
and only the rows that it joins are replicated, once per bucket.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A key with more facts than this is split into parts of about this size.
HOT_ROWS = 2_000_000
MAX_HOT_KEYS = 10_000
# Over how many tasks each key of a stream is spread.
SALT_BUCKETS = 16
# Bytes that a value takes in a row; 16 for types that are not listed.
FIXED_BYTES = {"boolean": 8, "integer": 8, "long": 8, "double": 8, "date": 8, "timestamp": 8}


# A side is broadcast only up to this size, however few rows it has.
BROADCAST_BYTES = 512 * 1024 * 1024


def fits(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether ``df`` is within both bounds (only two numbers reach the driver).

    Text counts with its length, and other values with the usual size of their type.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    fixed = sum(FIXED_BYTES.get(f.dataType.typeName(), 16) for f in df.schema.fields)
    sizes = [F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0)) for name in texts]
    rows, text_bytes = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(reduce(add, sizes, F.lit(0).cast("long"))), F.lit(0))).first()
    return rows <= max_rows and rows * fixed + text_bytes <= max_bytes


def choose_strategy(small: DataFrame, max_rows: int) -> str:
    """'broadcast' when ``small`` is checked to be within ``max_rows`` and ``BROADCAST_BYTES``, else 'salted'.

    Callers that join a static side to many batches decide once and pass the
    result to every batch.
    """
    return "broadcast" if fits(small, max_rows) else "salted"


def hot_keys(facts: DataFrame, keys: list[str], hot_rows: int = HOT_ROWS) -> DataFrame | None:
    """Values of ``keys`` with over ``hot_rows`` facts, and the ``_buckets`` that each needs; None if there are none.

    NULL is a value, since facts without a key shuffle as well.  Only the ``MAX_HOT_KEYS``
    most frequent values are split, so a value that is not holds a tiny share of the facts.
    """
    counts = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows)
    buckets = F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_buckets")
    found = (counts.orderBy(F.desc("_n")).limit(MAX_HOT_KEYS)
             .select(*[F.col(key).alias(f"_hot{i}") for i, key in enumerate(keys)], buckets))
    rows = found.collect()
    return F.broadcast(facts.sparkSession.createDataFrame(rows, found.schema)) if rows else None


def small_side_join(facts: DataFrame, small: DataFrame, keys: dict[str, str], how: str, spread_by: Column,
                    condition: Column | None = None, strategy: str = "auto", max_rows: int = 2_000_000,
                    hot_rows: int = HOT_ROWS, counted: DataFrame | None = None) -> DataFrame:
    """Join ``facts`` to ``small`` with a broadcast or a shuffle that splits hot keys.

    ``keys`` maps fact columns to the columns of ``small`` that they equal; ``condition``
    is what must hold besides.  ``strategy="auto"`` checks the size of ``small`` now
    (see ``fits``).  For the salted join, ``spread_by`` is a fact column whose hash
    picks the bucket; it is deterministic, so a retried task sends each row to the same
    bucket.  ``counted`` holds the same keys as ``facts`` where those are the result of
    costly steps.  The keys of a stream can't be counted, so there all are spread.
    """
    if strategy == "auto":
        strategy = choose_strategy(small, max_rows)
    matches = reduce(and_, [F.col(a) == F.col(b) for a, b in keys.items()])
    if condition is not None:
        matches = matches & condition
    if strategy == "broadcast":
        return facts.join(F.broadcast(small), matches, how)
    if strategy != "salted":
        raise ValueError(f"strategy must be 'auto', 'broadcast' or 'salted', not {strategy!r}")
    if facts.isStreaming:
        buckets = F.lit(SALT_BUCKETS)
    else:
        hot = hot_keys(facts if counted is None else counted, list(keys), hot_rows)
        if hot is None:
            return facts.join(small.hint("shuffle_hash"), matches, how)
        facts, small = _with_buckets(facts, hot, keys), _with_buckets(small, hot, keys.values())
        buckets = F.coalesce("_buckets", F.lit(1))
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(spread_by), buckets).cast("int")).drop("_buckets")
    # The hint keeps Spark from broadcasting a side the size check ruled out, and
    # hashes the small side per task instead of sorting the large one.
    replicated = (small.withColumn("_salt_s", F.explode(F.sequence(F.lit(0), buckets - 1))).drop("_buckets")
                  .hint("shuffle_hash"))
    joined = salted_facts.join(replicated, matches & (F.col("_salt") == F.col("_salt_s")), how)
    return joined.drop("_salt", "_salt_s")


def _with_buckets(df: DataFrame, hot: DataFrame, keys: Iterable[str]) -> DataFrame:
    """``df`` with the ``_buckets`` of its hot keys, NULL for all others."""
    same = reduce(and_, [F.col(key).eqNullSafe(F.col(f"_hot{i}")) for i, key in enumerate(keys)])
    return df.join(hot, same, "left").drop(*[name for name in hot.columns if name != "_buckets"])
