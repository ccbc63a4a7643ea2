"""Current state of every transaction, kept while its rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.incremental import LANDED_ORDER, latest_per_rarely_repeated_key
from ledgerlake.operators.staging import stage_transactions
from ledgerlake.streaming.jobs import fold_changes, with_newer_batches
from ledgerlake.streaming.landing import run_batches_available


def _winners(rows: DataFrame) -> DataFrame:
    return latest_per_rarely_repeated_key(rows, "txn_id", LANDED_ORDER)


def stream_transaction_state(raw_stream: DataFrame, state_path: str, checkpoint: str) -> int:
    """Absorb arriving rows into the state: one row per transaction id, the greatest by ``LANDED_ORDER``.

    Each micro-batch stores only its own winners, in a folder named by the batch id, so its cost follows its
    own rows and a replayed batch replaces itself.  The greatest of greatest rows is the greatest of all, so neither the order
    of arrival, nor repeats, nor a restart can change the state.  Rows without an id are skipped.
    Read the state with ``current_transactions``.
    """
    columns = ["txn_id", *LANDED_ORDER]

    def handle(batch: DataFrame, batch_id: int) -> None:
        _winners(batch.select(*columns)).write.mode("overwrite").parquet(f"{state_path}/changes/batch_id={batch_id}")

    return run_batches_available(raw_stream, handle, checkpoint)


def current_transactions(spark: SparkSession, state_path: str) -> DataFrame:
    """The state: typed like staged transactions, with ``landed_at``."""
    rows = with_newer_batches(spark, f"{state_path}/changes", f"{state_path}/base")
    return stage_transactions(_winners(rows), keep=("landed_at",))


def compact_transactions(spark: SparkSession, state_path: str) -> int:
    """Fold all finished batches into one table, so that reading stays cheap; returns the last batch id folded."""
    return fold_changes(spark, f"{state_path}/changes", f"{state_path}/base", _winners)
