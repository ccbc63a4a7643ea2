"""Storing intermediate results where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.session import new_run_dir, shared_root


def stored(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and keep it in the session's checkpoint folder.

    Later steps read the stored rows, so neither a lost executor nor a second use
    repeats the work that led to them.
    """
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_root(frame.sparkSession))
    return frame.checkpoint(eager=True)


def stored_table(frame: DataFrame, name: str) -> DataFrame:
    """Like ``stored``, but as Parquet: smaller, and later steps read only the columns they use."""
    folder = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)
