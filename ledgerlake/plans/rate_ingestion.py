"""The rate job: scope currencies and hours from transactions, fetch hourly
candles per USDT pair with paging and retries, store the log and the candles."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import rates
from ledgerlake.plans.warehouse import write_parquet
from ledgerlake.sources.sinks import save_external_table


@dataclass
class RateIngestionResult:
    fetch_log: DataFrame
    failures: DataFrame
    candles: DataFrame


def run_rate_ingestion(raw_tx: DataFrame, fetch_page: rates.FetchPage, out_dir: str,
                       table_name: str = "combine_raw_rates",
                       parallelism: int = 4, sleep=time.sleep, pause_s: float = rates.PAGE_PAUSE_S,
                       lookback_hours: int = 1) -> RateIngestionResult:
    """Fetch, store and decode candles for every pair the transactions need.

    Each pair's range is split into fixed pages up front, so that pages spread
    over tasks.  The raw fetch log is stored before
    decoding, so a decoding change never needs a refetch; failed pairs are
    reported and skipped whole.  The candles are stored as a table bound to
    ``out_dir/rates``.
    """
    pairs = rates.trading_pairs(raw_tx)
    span = rates.hourly_time_range(raw_tx, lookback_hours=lookback_hours)
    log = rates.fetch_rate_pages(rates.split_rate_pages(pairs, span), fetch_page, parallelism,
                                 sleep=sleep, pause_s=pause_s)
    stored_log = write_parquet(log, f"{out_dir}/fetch_log")
    outcomes = rates.fetch_outcomes(stored_log)
    failures = write_parquet(outcomes.where(~F.col("pair_ok")).select(*rates.OUTCOME_COLUMNS),
                             f"{out_dir}/fetch_failures")
    candles = save_external_table(rates.decode_candles(outcomes), f"{out_dir}/rates", table_name)
    return RateIngestionResult(stored_log, failures, candles)
