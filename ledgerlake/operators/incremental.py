"""Incremental loading: high-water-mark filters and upserts by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import new_run_dir

#: Digests of repeated keys (8 bytes each) that may be sent to every executor.
MAX_REPEATED = 10_000_000

#: Which landed row of a transaction counts: the greatest by these columns, NULLs lowest.
LANDED_ORDER = ["landed_at", "source_file", "status", "source_amount", "user_id", "source_currency", "destination_currency",
                "destination_amount", "created_at"]


def rows_after_high_water_mark(source: DataFrame, target: DataFrame, source_ts: str = "created_at",
                               target_ts: str = "created_at") -> DataFrame:
    """Source rows strictly later than the newest target time.

    Ties with the mark, earlier rows and NULL times are dropped, which is how
    this filter loses late rows.  With no target time at all, every source row
    with a time is kept.  The mark is a scalar subquery, computed once.
    """
    mark = target.agg(F.max(target_ts)).scalar()
    return source.where(F.col(source_ts).isNotNull()
                        & (mark.isNull() | (F.col(source_ts) > mark)))


def latest_per_key(rows: DataFrame, key, order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULLs lowest), via a grouped max.

    ``key`` is a column name or a list of them.  ``order`` should, together
    with the other columns, make rows distinct; the grouped max aggregates
    partially before the shuffle, so a repeated key is combined on the map side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in rows.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others]))
    nonnull = rows
    for k in keys:
        nonnull = nonnull.where(F.col(k).isNotNull())
    return (nonnull.groupBy(*keys).agg(best.alias("_b"))
            .select(*keys, *[F.col(f"_b.{c}").alias(c) for c in order + others])
            .select(*rows.columns))


def repeated_keys(rows: DataFrame, keys: list[str], stored: DataFrame | None = None) -> DataFrame | None:
    """Digests of the keys that ``rows`` hold more than once, or that ``stored`` holds as well.

    Only digests are shuffled, not rows.  None if there are more than ``MAX_REPEATED``.
    Different keys may share a digest, so what is found must still be compared by key.
    """
    digest = F.xxhash64(*keys).alias("_digest")
    found = rows.select(digest, F.lit(True).alias("_own"))
    if stored is not None:
        found = found.union(stored.select(digest, F.lit(False)))
    path = new_run_dir(rows.sparkSession, "repeated_keys")
    (found.groupBy("_digest").agg(F.count(F.lit(1)).alias("n"), F.max("_own").alias("own")).where("own and n > 1")
     .select("_digest").write.parquet(path))
    repeated = rows.sparkSession.read.schema("_digest long").parquet(path)
    return repeated if repeated.count() <= MAX_REPEATED else None


def with_keys(rows: DataFrame, keys: list[str], digests: DataFrame, found: bool = True) -> DataFrame:
    """The ``rows`` whose keys are among ``digests``, or with ``found=False`` all others."""
    return rows.join(F.broadcast(digests), F.xxhash64(*keys) == F.col("_digest"), "left_semi" if found else "left_anti")


def latest_per_rarely_repeated_key(rows: DataFrame, key, order: list[str]) -> DataFrame:
    """``latest_per_key`` for stored rows of which most have a key of their own.

    Those stay where they are; only rows of repeated keys are shuffled.  The rows are read three times.
    """
    keys = [key] if isinstance(key, str) else list(key)
    nonnull = rows.dropna(subset=keys)
    repeated = repeated_keys(nonnull, keys)
    if repeated is None:
        return latest_per_key(nonnull, keys, order)
    return with_keys(nonnull, keys, repeated, found=False).union(latest_per_key(with_keys(nonnull, keys, repeated), keys, order))
