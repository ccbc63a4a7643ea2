"""Streaming jobs over arriving transactions and user extracts.

Each job drains what is available and stops (``availableNow``), so a
scheduler can run it every few minutes; a long-running trigger works the same
way.  Progress lives in the checkpoint: a stop at any point and a restart
neither repeat nor lose rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import hour_floor, utc_day
from ledgerlake.operators import marts, quality
from ledgerlake.operators.history import HISTORY_COLUMNS, apply_extracts, point_in_time_join
from ledgerlake.operators.joins import choose_strategy
from ledgerlake.operators.pricing import BROADCAST_RATE_ROWS, asof_join_intervals, value_in_usd
from ledgerlake.operators.staging import stage_transactions, stage_users
from ledgerlake.schemas import TOTAL
from ledgerlake.streaming.landing import run_batches_available


#: A broadcast side passes through the driver again in every micro-batch, so a history with
#: more versions is shuffled instead.
STREAM_HISTORY_ROWS = 500_000


def static_strategies(history: DataFrame, intervals: DataFrame) -> tuple[str, str]:
    """Size the static sides once, before a stream starts: broadcast or salted joins."""
    return (choose_strategy(history, STREAM_HISTORY_ROWS),
            choose_strategy(intervals, BROADCAST_RATE_ROWS))


def _of_same_hours(intervals: DataFrame, staged: DataFrame) -> DataFrame:
    """The intervals of hours that a batch has transactions in.

    What is broadcast passes through the driver in every batch, so it must not be the whole table.
    """
    hours = staged.select(F.unix_micros(hour_floor("created_at")).alias("hour_micros")).distinct()
    return intervals.join(F.broadcast(hours), "hour_micros", "left_semi")


def enrich_completed(tx: DataFrame, history: DataFrame, intervals: DataFrame,
                     strategies: tuple[str, str] = ("auto", "auto")) -> DataFrame:
    """Completed fact rows of raw transaction rows, batch or streaming.

    ``history`` and ``intervals`` are static; the joins are stream-static
    left joins, so each arriving row is priced and leveled on arrival.
    """
    staged = stage_transactions(tx).where(F.col("status") == marts.COMPLETED)
    if strategies[1] == "broadcast" and not tx.isStreaming:
        intervals = _of_same_hours(intervals, staged)
    leveled = point_in_time_join(staged, history, strategy=strategies[0])
    priced = value_in_usd(asof_join_intervals(leveled, intervals, strategy=strategies[1], counted=staged))
    return (priced.withColumnRenamed("created_at", "transaction_date")
            .withColumnRenamed("destination_currency", "currency").select(*marts.FACT_COLUMNS))


def stream_enriched_fact(tx_stream: DataFrame, history: DataFrame, intervals: DataFrame,
                         fact_path: str, checkpoint: str) -> int:
    """Append completed, enriched rows to the fact table as transactions land.

    A micro-batch's rows go to ``fact_path/batch_id=N``, which a replayed batch rewrites.
    """
    strategies = static_strategies(history, intervals)

    def handle(batch: DataFrame, batch_id: int) -> None:
        enrich_completed(batch, history, intervals, strategies).write.mode("overwrite").parquet(
            f"{fact_path}/batch_id={batch_id}")

    return run_batches_available(tx_stream, handle, checkpoint)


DAILY_KEYS = ["user_id", "kyc_level_at_transaction", "day"]


def _daily_changes(fact_rows: DataFrame) -> DataFrame:
    return (fact_rows.groupBy(fact_rows["user_id"], fact_rows["kyc_level_at_transaction"],
                              utc_day("transaction_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("usd"),
                 F.count("amount_usd").alias("n_priced")))


def stream_daily_volume(tx_stream: DataFrame, history: DataFrame, intervals: DataFrame,
                        changes_path: str, checkpoint: str) -> int:
    """Keep the daily (user, level, day) rollup current as transactions land.

    Each micro-batch is enriched and pre-aggregated, and its counts and sums
    are written to ``changes_path/batch_id=N``; a replayed batch rewrites the
    same folder, so nothing is counted twice.  Late rows simply add to their
    day, so none is dropped, and no streaming state grows with the key space.
    Read the rollup with :func:`daily_rollup_from_changes`.
    """
    strategies = static_strategies(history, intervals)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = _daily_changes(enrich_completed(batch, history, intervals, strategies))
        changes.write.mode("overwrite").parquet(f"{changes_path}/batch_id={batch_id}")

    return run_batches_available(tx_stream, handle, checkpoint)


def _sum_changes(changes: DataFrame) -> DataFrame:
    return (changes.groupBy(*DAILY_KEYS)
            .agg(F.sum("n").alias("n"), F.sum("usd").alias("usd"), F.sum("n_priced").alias("n_priced")))


def latest_base(spark: SparkSession, base_path: str | None):
    """(base rows, last batch id folded in) of the newest compaction, or (None, -1)."""
    bases = _read_if_present(spark, base_path) if base_path else None
    if bases is None:
        return None, -1
    upto = bases.agg(F.max("upto")).collect()[0][0]  # one number
    return bases.where(F.col("upto") == upto).drop("upto"), int(upto)


def with_newer_batches(spark: SparkSession, changes_path: str, base_path: str | None) -> DataFrame:
    base, upto = latest_base(spark, base_path)
    newer = spark.read.parquet(changes_path).where(F.col("batch_id") > upto).drop("batch_id")
    return newer if base is None else base.unionByName(newer)


def fold_changes(spark: SparkSession, changes_path: str, base_path: str, fold: Callable[[DataFrame], DataFrame]) -> int:
    """Fold committed batches' changes into one table with ``fold``; returns the last batch id folded.

    The result goes to ``base_path/upto=N`` (a new folder, so readers of the
    previous base are never disturbed); later reads combine it with the
    batches after N only, so reading stays cheap however long the
    stream runs.  Batches committed while this runs are left for the next
    compaction.
    """
    changes = spark.read.parquet(changes_path)
    last = changes.agg(F.max("batch_id")).collect()[0][0]  # one number
    base, upto = latest_base(spark, base_path)
    if last is None or int(last) <= upto:
        return upto
    newer = changes.where((F.col("batch_id") > upto) & (F.col("batch_id") <= last)).drop("batch_id")
    rows = newer if base is None else base.unionByName(newer)
    fold(rows).write.mode("overwrite").parquet(f"{base_path}/upto={int(last)}")
    return int(last)


def compact_daily_changes(spark: SparkSession, changes_path: str, base_path: str) -> int:
    """Sum up the committed batches' changes of the daily rollup (see ``fold_changes``)."""
    return fold_changes(spark, changes_path, base_path, _sum_changes)


def daily_rollup_from_changes(spark: SparkSession, changes_path: str,
                              base_path: str | None = None) -> DataFrame:
    """The daily rollup: per key the summed changes of the last compaction and later batches."""
    summed = _sum_changes(with_newer_batches(spark, changes_path, base_path))
    return summed.select(*DAILY_KEYS, F.col("n").cast("bigint").alias("num_transactions"),
                         F.when(F.col("n_priced") > 0, F.col("usd")).cast(TOTAL).alias("total_amount_usd"))


def stream_transaction_quarantine(raw_stream: DataFrame, quarantine_path: str, staged_path: str,
                                  checkpoint: str) -> int:
    """Split landing rows: rejected rows (with reasons) to quarantine, valid rows to staging.

    Both outputs of a micro-batch go to folders named by the batch id, so a
    replayed batch rewrites them instead of adding a second copy.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        quality.quarantine_transactions(batch).write.mode("overwrite").parquet(
            f"{quarantine_path}/batch_id={batch_id}")
        stage_transactions(quality.passes_validation(batch)).write.mode("overwrite").parquet(
            f"{staged_path}/batch_id={batch_id}")

    return run_batches_available(raw_stream, handle, checkpoint)


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # the version was never written
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _merged_history(versions: DataFrame) -> DataFrame:
    """One row per version: its end, once known, never changes, so a closed copy replaces an open one."""
    fixed = F.max(F.struct("kyc_level", "created_at")).alias("v")
    return (versions.groupBy("user_id", "valid_from").agg(fixed, F.max("valid_to").alias("valid_to"))
            .select("user_id", "v.kyc_level", "valid_from", "valid_to", "v.created_at").select(*HISTORY_COLUMNS))


def current_history(spark: SparkSession, history_path: str, before: int | None = None) -> DataFrame | None:
    """The stored history, merged on read (optionally without batch ``before`` and later ones)."""
    changes = _read_if_present(spark, f"{history_path}/changes")
    base, upto = latest_base(spark, f"{history_path}/base")
    if changes is not None:
        newer = F.col("batch_id") > upto
        changes = changes.where(newer if before is None else newer & (F.col("batch_id") < before)).drop("batch_id")
    parts = [part for part in (base, changes) if part is not None]
    return _merged_history(reduce(DataFrame.unionByName, parts)) if parts else None


def compact_history(spark: SparkSession, history_path: str) -> int:
    """Fold the changes of all finished batches into one table (see ``fold_changes``)."""
    return fold_changes(spark, f"{history_path}/changes", f"{history_path}/base", _merged_history)


def stream_kyc_history(extract_stream: DataFrame, history_path: str, checkpoint: str) -> int:
    """Fold arriving user extracts into the KYC history, in ascending extract order.

    Every extract arrives whole within one micro-batch (one file per extract
    and whole files per trigger); a batch's extracts are applied oldest first.
    A batch writes only versions that it opened or closed and the open versions of its own users, in a folder named by the
    batch id.  Re-delivered extracts change nothing, and a replayed batch rewrites its own folder from
    the state before it.  Read the history with ``current_history``.
    """
    spark = extract_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = stage_users(batch)
        previous = current_history(spark, history_path, before=batch_id)
        if previous is not None:
            previous = previous.where("valid_to is null").join(staged.select("user_id").distinct(), "user_id", "left_semi")
        changed = apply_extracts(previous, staged).select(*HISTORY_COLUMNS)
        changed.write.mode("overwrite").parquet(f"{history_path}/changes/batch_id={batch_id}")

    return run_batches_available(extract_stream, handle, checkpoint)
