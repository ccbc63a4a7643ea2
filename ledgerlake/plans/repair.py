"""Repair of the stored fact after KYC states or candles that came too late for it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import marts
from ledgerlake.operators.history import point_in_time_join, scd2_from_changes
from ledgerlake.operators.knowledge import knowledge_history, level_as_known_join
from ledgerlake.operators.pricing import asof_rate_join, value_in_usd
from ledgerlake.operators.staging import stage_rates, stage_transactions, stage_users
from ledgerlake.plans.warehouse import store_fact, write_parquet

REPAIRED = {"kyc_level_at_transaction": "kyc_level", "close_rate_to_usd": "close_rate_to_usd", "amount_usd": "amount_usd"}
CORRECTION_COLUMNS = ["transaction_id", "transaction_date", *[f"{state}_{name}" for name in REPAIRED.values() for state in ("old", "new")]]
ROLLUPS = {"day": "agg_transactions_daily", "month": "agg_transactions_monthly", "quarter": "agg_transactions_quarterly"}


@dataclass
class Repair:
    """What a repair found and stored: corrections, the right fact, and its rollups by period."""
    corrections: DataFrame
    fact: DataFrame
    rollups: dict[str, DataFrame]


def replace_candles(candles: DataFrame, refetched: DataFrame) -> DataFrame:
    """Candles with a close; a refetched one replaces all stored ones of its pair and hour."""
    fresh = refetched.where(F.col("close").isNotNull())
    kept = candles.where(F.col("close").isNotNull()).join(fresh.select("symbol", "open_time"), ["symbol", "open_time"], "left_anti")
    return kept.unionByName(fresh, allowMissingColumns=True)


def both_states(raw_tx: DataFrame, raw_users: DataFrame, candles: DataFrame, refetched: DataFrame) -> DataFrame:
    """Completed fact rows with ``old_`` values, as known when each row landed, and ``new_`` ones from all data."""
    staged = stage_transactions(raw_tx.where(F.col("status") == marts.COMPLETED), keep=("landed_at",))
    users = stage_users(raw_users)
    leveled = point_in_time_join(level_as_known_join(staged, knowledge_history(users), level_alias="old_kyc_level"),
                                 scd2_from_changes(users), level_alias="new_kyc_level")
    for state, rates in (("old", candles), ("new", replace_candles(candles, refetched))):
        leveled = (value_in_usd(asof_rate_join(leveled, stage_rates(rates))).drop("rate_close_time")
                   .withColumnsRenamed({name: f"{state}_{name}" for name in ("close_rate_to_usd", "amount_usd")}))
    return leveled.withColumnsRenamed({"created_at": "transaction_date", "destination_currency": "currency"})


def fact_in_state(states: DataFrame, state: str) -> DataFrame:
    """The fact with the values of one state, ``old`` or ``new``."""
    return states.withColumnsRenamed({f"{state}_{short}": name for name, short in REPAIRED.items()}).select(*marts.FACT_COLUMNS)


def repair_late_data(raw_tx: DataFrame, raw_users: DataFrame, candles: DataFrame, refetched: DataFrame, out_dir: str) -> Repair:
    """Find and correct every fact row whose level, rate or value was stored wrong.

    Both states are computed side by side in one pass over the transactions, so a row is compared with
    itself even if its id repeats.  The fact and rollups of before are stored first.  Only months that hold a correction
    are written again, and only rollup periods that hold one are summed again.
    """
    states = write_parquet(both_states(raw_tx, raw_users, candles, refetched), f"{out_dir}/states")
    before = fact_in_state(states, "old")
    stored = store_fact(before, f"{out_dir}/fact_before")
    differs = ~F.lit(True)
    for name in REPAIRED.values():
        differs = differs | ~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    corrections = write_parquet(states.where(differs).select(*CORRECTION_COLUMNS), f"{out_dir}/corrections")

    def touched(period: str) -> DataFrame:
        # One row for each day, month or quarter with a correction.
        return F.broadcast(corrections.select(marts.PERIODS[period]("transaction_date").alias("touched")).distinct())

    def in_touched(fact: DataFrame, period: str, how: str) -> DataFrame:
        return fact.join(touched(period), marts.PERIODS[period]("transaction_date") == F.col("touched"), how)

    mended = store_fact(in_touched(fact_in_state(states, "new"), "month", "left_semi"), f"{out_dir}/fact_mended")
    fact = in_touched(stored, "month", "left_anti").union(mended)
    rollups = {}
    for period, name in ROLLUPS.items():
        old = write_parquet(marts.volume_rollup(stored, period), f"{out_dir}/{name}_before")
        again = write_parquet(marts.volume_rollup(in_touched(fact, period, "left_semi"), period), f"{out_dir}/{name}_mended")
        rollups[period] = old.join(touched(period), F.col(period) == F.col("touched"), "left_anti").union(again)
    return Repair(corrections, fact, rollups)
