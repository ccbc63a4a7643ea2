"""Runnable jobs: each takes a session and the folder holding the raw tables
(``raw_transactions``, ``user_extracts``, ``rate_candles``, ``rate_pages`` as
Parquet) and returns the job's result as a DataFrame.  Jobs that store tables
write them below the session's shared folder (``spark.checkpoint.dir``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import history as hist
from ledgerlake.operators import marts, quality, rates, reports, restatement
from ledgerlake.operators.incremental import rows_after_high_water_mark as hwm_filter
from ledgerlake.operators.pricing import (asof_rate_join, rate_intervals, same_day_rate_join as sdj,
                                         value_in_usd)
from ledgerlake.plans.incremental import IncrementalRefresh
from ledgerlake.plans.named_warehouse import all_rollups, build_named_tables, load_raw_tables
from ledgerlake.plans.repair import repair_late_data
from ledgerlake.plans.views import parquet_relation, publish_views
from ledgerlake.operators.staging import (STAGED_TRANSACTION_COLUMNS, stage_rates, stage_transactions,
                                          stage_users)
from ledgerlake.plans.warehouse import (declared_checks, fact_of, record_run, silver_from_dir, store_fact,
                                        warehouse_build_from_dir, write_parquet)
from ledgerlake.session import apply_recommended_conf, new_run_dir, table_dir
from ledgerlake.sources import sinks, tables

# Report parameters: the check time of freshness and duration reports, the
# landing cut-off that defines the high-water-mark target, the day span of
# the daily level census, and the first and last level change to compare volumes around.
AS_OF = "2025-07-01 00:00:00+00:00"
HIGH_WATER_TARGET_LANDED_BEFORE = "2025-01-01 00:00:00+00:00"
CENSUS_FIRST_DAY = "2024-01-01"
CENSUS_LAST_DAY = "2025-06-30"
# Level changes whose 30 days before and after lie within the transactions.
VOLUME_EFFECT_CHANGES = ("2024-01-31 00:00:00+00:00", "2025-06-01 00:00:00+00:00")


def _ready(spark: SparkSession) -> None:
    apply_recommended_conf(spark)


def _staged_tx(spark, base_dir):
    return stage_transactions(tables.raw_transactions(spark, base_dir))


def _staged_users(spark, base_dir):
    return stage_users(tables.user_extracts(spark, base_dir))


def _staged_rates(spark, base_dir):
    return stage_rates(tables.rate_candles(spark, base_dir))


def _history(spark, base_dir):
    return hist.scd2_from_changes(_staged_users(spark, base_dir))


# --- staging --------------------------------------------------------------

def staged_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions with an id: amounts parsed to decimals, text untouched."""
    _ready(spark)
    return _staged_tx(spark, base_dir)


def staged_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """User extract rows with a user id and a cleaned KYC level."""
    _ready(spark)
    return _staged_users(spark, base_dir)


def staged_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candles with a symbol and a close, prices as decimals."""
    _ready(spark)
    return _staged_rates(spark, base_dir)


def latest_user_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest state of each user (one row per user)."""
    _ready(spark)
    return hist.latest_state(_staged_users(spark, base_dir))


# --- history --------------------------------------------------------------

def kyc_history_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """KYC history built from every extract at once, ordered by change time."""
    _ready(spark)
    return _history(spark, base_dir)


def kyc_history_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """KYC history as daily snapshot runs would leave it after the last extract.

    The stored table is bitemporal: besides validity it records the extracts
    that opened and closed each version, so it also holds the state after
    every earlier extract.
    """
    _ready(spark)
    bitemporal = hist.scd2_snapshot_history(_staged_users(spark, base_dir))
    stored = write_parquet(bitemporal, new_run_dir(spark, "kyc_history_snapshot"))
    return stored.select(*hist.HISTORY_COLUMNS)


def kyc_history_daily_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply only the newest extract to the history stored by earlier runs."""
    _ready(spark)
    users = _staged_users(spark, base_dir)
    latest = users.agg(F.max("extract_date")).scalar()
    run = new_run_dir(spark, "kyc_history_daily_apply")
    earlier = hist.scd2_snapshot_history(users.where(F.col("extract_date") < latest))
    stored = write_parquet(earlier.select(*hist.HISTORY_COLUMNS), f"{run}/history_before")
    nxt = hist.scd2_snapshot(stored, users.where(F.col("extract_date") == latest))
    return write_parquet(nxt, f"{run}/history_after")


def point_in_time_kyc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each staged transaction with the KYC level its user held at that moment."""
    _ready(spark)
    pit = hist.point_in_time_join(_staged_tx(spark, base_dir), _history(spark, base_dir))
    return pit.select("transaction_id", "user_id", "created_at", "kyc_level_at_transaction")


def transactions_with_current_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Historical KYC level beside the user's current level."""
    _ready(spark)
    history = _history(spark, base_dir)
    pit = hist.point_in_time_join(_staged_tx(spark, base_dir), history)
    return (hist.current_level_join(pit, history)
            .select("transaction_id", "user_id", "created_at", "kyc_level_at_transaction",
                    "current_kyc_level"))


# --- pricing and enrichment -----------------------------------------------

def asof_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """USD rate of each transaction's source currency from the latest closed candle."""
    _ready(spark)
    priced = asof_rate_join(_staged_tx(spark, base_dir), _staged_rates(spark, base_dir))
    return priced.select("transaction_id", "source_currency", "created_at", "close_rate_to_usd",
                         "rate_close_time")


def _same_day(spark, base_dir, match):
    joined = value_in_usd(sdj(_staged_tx(spark, base_dir), _staged_rates(spark, base_dir), match=match))
    return joined.select("transaction_id", "source_currency", "created_at", "close_time",
                         "close_rate_to_usd", "amount_usd")


def same_day_rate_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Literal same-day pricing with its fan-out, codes matched to pair bases."""
    _ready(spark)
    return _same_day(spark, base_dir, "base")


def same_day_rate_join_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Literal same-day pricing on the original key (code against full symbol)."""
    _ready(spark)
    return _same_day(spark, base_dir, "symbol")


def enriched_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged transaction with level at transaction time and USD value."""
    _ready(spark)
    return silver_from_dir(spark, base_dir).enriched


def completed_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The completed-transaction fact, written as a month-partitioned table."""
    _ready(spark)
    return store_fact(fact_of(spark, base_dir), new_run_dir(spark, "fact_transactions"))


def usd_value_literal_float(spark: SparkSession, base_dir: str) -> DataFrame:
    """The completed fact with amounts, rates and USD values as 32-bit floats."""
    _ready(spark)
    fact = fact_of(spark, base_dir)
    src, rate = F.col("source_amount").cast("float"), F.col("close_rate_to_usd").cast("float")
    return fact.select("transaction_id", "transaction_date", src.alias("source_amount"),
                       F.col("destination_amount").cast("float").alias("destination_amount"),
                       rate.alias("close_rate_to_usd"), (src * rate).cast("float").alias("amount_usd"))


def rows_after_high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows later than the newest time loaded before 2025 (and what it loses)."""
    _ready(spark)
    raw = tables.raw_transactions(spark, base_dir)
    target = stage_transactions(raw.where(F.col("landed_at") < F.lit(HIGH_WATER_TARGET_LANDED_BEFORE)
                                          .cast("timestamp")))
    return hwm_filter(stage_transactions(raw), target).select(*STAGED_TRANSACTION_COLUMNS)


# --- marts ----------------------------------------------------------------

def daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed count and USD volume per user, level and day (stored)."""
    _ready(spark)
    return write_parquet(marts.daily_volume(fact_of(spark, base_dir)), new_run_dir(spark, "daily_volume"))


def monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed count and USD volume per user, level and month (stored)."""
    _ready(spark)
    return write_parquet(marts.monthly_volume(fact_of(spark, base_dir)),
                         new_run_dir(spark, "monthly_volume"))


def quarterly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed count and USD volume per user, level and quarter (stored)."""
    _ready(spark)
    return write_parquet(marts.quarterly_volume(fact_of(spark, base_dir)),
                         new_run_dir(spark, "quarterly_volume"))


def daily_volume_instant_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    """The original daily rollup, grouped by the full timestamp."""
    _ready(spark)
    return marts.daily_volume(fact_of(spark, base_dir), grain="instant")


def total_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed count and USD volume per day, month and quarter in one result."""
    _ready(spark)
    return marts.total_volume(fact_of(spark, base_dir))


def volume_by_kyc_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed count, distinct users and USD volume per level at transaction time."""
    _ready(spark)
    return marts.volume_by_kyc_level(fact_of(spark, base_dir))


def pair_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily completed volume per currency pair."""
    _ready(spark)
    return marts.pair_daily_volume(fact_of(spark, base_dir))


def top_users_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 users by completed USD volume per month."""
    _ready(spark)
    return marts.top_users_by_month(fact_of(spark, base_dir), k=10)


def monthly_active_users_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct active users per month and level at transaction time."""
    _ready(spark)
    return marts.monthly_active_users_by_level(fact_of(spark, base_dir))


def status_mix_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily count of staged transactions per status spelling."""
    _ready(spark)
    return marts.status_mix_daily(_staged_tx(spark, base_dir))


def latest_transactions_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most recent completed transactions, numbered."""
    _ready(spark)
    return marts.latest_transactions(fact_of(spark, base_dir), 10)


def approx_distinct_users_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based distinct active users per month."""
    _ready(spark)
    return marts.approx_distinct_users_monthly(fact_of(spark, base_dir))


def approx_usd_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of completed USD values per month."""
    _ready(spark)
    return marts.approx_usd_amount_quantiles(fact_of(spark, base_dir))


# --- checks ---------------------------------------------------------------

def null_key_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows whose txn_id is missing."""
    _ready(spark)
    return (quality.check_not_null(tables.raw_transactions(spark, base_dir), "txn_id")
            .select("user_id", "created_at", "status", "landed_at", "source_file"))


def repeated_key_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each repeated staged transaction id and its row count."""
    _ready(spark)
    return quality.check_unique(_staged_tx(spark, base_dir), "transaction_id")


def unaccepted_status_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each status spelling outside the accepted values, with its row count."""
    _ready(spark)
    return quality.check_accepted_values(_staged_tx(spark, base_dir), "status", quality.ACCEPTED_STATUSES)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eleven declared checks reduced to failures and verdicts (stored).

    The run is recorded, as failed if an error-severity check has failures, and
    the report is returned whatever the verdicts.
    """
    _ready(spark)
    silver = silver_from_dir(spark, base_dir)
    run = new_run_dir(spark, "quality_report")
    fact = store_fact(marts.completed_fact(silver.enriched), f"{run}/fact_transactions")
    daily = marts.daily_volume(fact)
    checks = declared_checks(silver.staged_users, silver.staged_tx, silver.enriched, fact, daily)
    report = write_parquet(quality.quality_report(checks), f"{run}/check_report")
    record_run(report, "quality_report")
    return report


def orphan_user_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction user ids with no user row."""
    _ready(spark)
    return quality.check_relationship(_staged_tx(spark, base_dir), "user_id",
                                      _staged_users(spark, base_dir), "user_id")


def unpriced_currencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source currencies with no USDT candle pair."""
    _ready(spark)
    return reports.unpriced_currencies(_staged_tx(spark, base_dir), _staged_rates(spark, base_dir))


def stale_rate_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs whose newest candle is more than a day old at the check time."""
    _ready(spark)
    return quality.check_freshness(_staged_rates(spark, base_dir), AS_OF, 24)


def daily_rollup_grain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user, level, day) keys repeated in the literal daily rollup."""
    _ready(spark)
    literal = marts.daily_volume(fact_of(spark, base_dir), grain="instant")
    return quality.check_grain(literal, ["user_id", "kyc_level_at_transaction", "day"])


def kyc_level_value_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned KYC levels that are missing or not L0, L1 or L2."""
    _ready(spark)
    return quality.check_level_values(_staged_users(spark, base_dir))


def rescued_transaction_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows with rescued fields and the rescued key names."""
    _ready(spark)
    return quality.rescued_rows(tables.raw_transactions(spark, base_dir))


def duplicate_transaction_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction ids landed more than once: rows, versions and kind."""
    _ready(spark)
    return quality.duplicate_transactions(tables.raw_transactions(spark, base_dir))


def transaction_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected landed rows, one per broken rule (stored)."""
    _ready(spark)
    return write_parquet(quality.quarantine_transactions(tables.raw_transactions(spark, base_dir)),
                         new_run_dir(spark, "transaction_quarantine"))


def candle_gap_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours without a candle inside each pair's covered range."""
    _ready(spark)
    return reports.candle_gap_hours(_staged_rates(spark, base_dir))


# --- reports --------------------------------------------------------------

def kyc_level_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions and seconds each user held each level, up to the check time."""
    _ready(spark)
    return reports.kyc_level_durations(_history(spark, base_dir), AS_OF)


def users_by_level_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per KYC level at the end of each day of the transaction span."""
    _ready(spark)
    return reports.users_by_level_daily(_history(spark, base_dir), CENSUS_FIRST_DAY, CENSUS_LAST_DAY)


def unpriced_transactions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpriced completed transactions per month, currency and reason."""
    _ready(spark)
    silver = silver_from_dir(spark, base_dir)
    return reports.unpriced_transactions_report(marts.completed_fact(silver.enriched), silver.staged_rates)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing delays per month of transaction time."""
    _ready(spark)
    return reports.late_arrival_report(tables.raw_transactions(spark, base_dir))


def level_mismatch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed transactions per (level then, level now)."""
    _ready(spark)
    history = _history(spark, base_dir)
    tx = _staged_tx(spark, base_dir)
    both = hist.current_level_join(hist.point_in_time_join(tx, history), history)
    return reports.level_mismatch_report(both)


def rate_coverage_by_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of transactions priced, per source currency."""
    _ready(spark)
    priced = asof_rate_join(_staged_tx(spark, base_dir), _staged_rates(spark, base_dir))
    return reports.rate_coverage_by_currency(priced)


def price_staleness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age of the candles used for pricing, per currency and month."""
    _ready(spark)
    priced = asof_rate_join(_staged_tx(spark, base_dir), _staged_rates(spark, base_dir))
    return reports.price_staleness_report(priced)


def kyc_transitions_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """KYC level moves (from, to) per month, from the level history."""
    _ready(spark)
    return reports.kyc_transitions_monthly(_history(spark, base_dir))


def month_close_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's completed volume as known when it closed and as known now."""
    _ready(spark)
    return restatement.month_close_restatement(tables.raw_transactions(spark, base_dir), _staged_rates(spark, base_dir))


def kyc_change_volume_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed volume in the 30 days before and after changes of KYC level."""
    _ready(spark)
    return restatement.kyc_change_volume_effect(fact_of(spark, base_dir), _history(spark, base_dir), *VOLUME_EFFECT_CHANGES)


def user_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active users and volume per month, by month of first completed transaction."""
    _ready(spark)
    return restatement.user_cohort_retention(fact_of(spark, base_dir))


# --- rate acquisition -----------------------------------------------------

def distinct_currencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every currency code in transactions, exactly as written."""
    _ready(spark)
    return rates.distinct_currencies(tables.raw_transactions(spark, base_dir))


def hourly_time_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch window: earliest transaction hour to latest, ceiled."""
    _ready(spark)
    return rates.hourly_time_range(tables.raw_transactions(spark, base_dir))


def trading_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """USDT pairs to fetch for the transaction currencies."""
    _ready(spark)
    return rates.trading_pairs(tables.raw_transactions(spark, base_dir))


def rate_fetch_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request pages of at most 1,000 hours per pair."""
    _ready(spark)
    raw = tables.raw_transactions(spark, base_dir)
    return rates.split_rate_pages(rates.trading_pairs(raw), rates.hourly_time_range(raw))


def rate_refetch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request pages for just the hours that each pair still lacks."""
    _ready(spark)
    raw = tables.raw_transactions(spark, base_dir)
    return rates.plan_refetch(rates.trading_pairs(raw), rates.hourly_time_range(raw), _staged_rates(spark, base_dir))


def rate_fetch_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final outcome of each fetched page and whether its pair succeeded."""
    _ready(spark)
    return rates.fetch_outcomes(tables.rate_pages(spark, base_dir)).select(*rates.OUTCOME_COLUMNS)


def decoded_rate_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed candles decoded from successful fetch pages."""
    _ready(spark)
    return rates.decode_candles(rates.fetch_outcomes(tables.rate_pages(spark, base_dir)))


def combined_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored and freshly decoded candles unioned by column name, repeats kept."""
    _ready(spark)
    decoded = rates.decode_candles(rates.fetch_outcomes(tables.rate_pages(spark, base_dir)))
    return rates.union_candles([tables.rate_candles(spark, base_dir), decoded])


def candle_refresh_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the latest fetch's candles into the stored candles (stored, with a failure report)."""
    _ready(spark)
    run = new_run_dir(spark, "candle_refresh_merge")
    outcomes = rates.fetch_outcomes(tables.rate_pages(spark, base_dir))
    write_parquet(outcomes.where(~F.col("pair_ok")).select(*rates.OUTCOME_COLUMNS), f"{run}/fetch_failures")
    merged = rates.merge_candles(tables.rate_candles(spark, base_dir), rates.decode_candles(outcomes))
    return write_parquet(merged, f"{run}/rate_candles")


# --- batch I/O ------------------------------------------------------------

def candles_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candles written as headed CSV per pair, read back from the files."""
    _ready(spark)
    path = new_run_dir(spark, "candles_csv")
    sinks.export_csv_by_symbol(tables.rate_candles(spark, base_dir), path)
    return sinks.read_csv_by_symbol(spark, path)


def external_rates_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rates saved to a folder and registered as a table over it."""
    _ready(spark)
    return sinks.save_external_table(tables.rate_candles(spark, base_dir),
                                     table_dir(spark, "combine_raw_rates"), "combine_raw_rates")


def raw_transactions_batch_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction drop loaded into the named raw table (overwrite)."""
    _ready(spark)
    return sinks.save_table(tables.raw_transactions(spark, base_dir), "raw_transactions",
                            path=table_dir(spark, "raw_transactions"))


def raw_users_batch_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user extracts loaded into the named raw table (overwrite)."""
    _ready(spark)
    return sinks.save_table(tables.user_extracts(spark, base_dir), "raw_users",
                            path=table_dir(spark, "raw_users"))


def published_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged and enriched results as SQL views that follow the raw tables; returns stg_transactions."""
    _ready(spark)
    publish_views(spark, *[parquet_relation(base_dir, name) for name in ("raw_transactions", "user_extracts", "rate_candles")])
    return spark.sql("SELECT * FROM stg_transactions")


def named_warehouse_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the raw tables under their names, build all layers from names, and return the stored rollups."""
    _ready(spark)
    load_raw_tables(tables.raw_transactions(spark, base_dir), tables.user_extracts(spark, base_dir), tables.rate_candles(spark, base_dir))
    build_named_tables(spark)
    return all_rollups(spark)


def late_data_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correct the stored fact after late KYC states and refetched candles; returns the corrections."""
    _ready(spark)
    refetched = rates.decode_candles(rates.fetch_outcomes(tables.rate_pages(spark, base_dir)))
    repair = repair_late_data(tables.raw_transactions(spark, base_dir), tables.user_extracts(spark, base_dir),
                              tables.rate_candles(spark, base_dir), refetched, new_run_dir(spark, "late_data_repair"))
    return repair.corrections


def warehouse_incremental_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-by-day upsert of landed transactions into the fact; returns the final fact.

    History and pricing intervals are built once and stored beside the state;
    every landing day is then one upsert batch.
    """
    _ready(spark)
    state = new_run_dir(spark, "incremental")
    history = write_parquet(_history(spark, base_dir), f"{state}/kyc_history")
    intervals = write_parquet(rate_intervals(_staged_rates(spark, base_dir)), f"{state}/rate_intervals")
    refresh = IncrementalRefresh(spark, state, history, intervals)
    refresh.run(tables.raw_transactions(spark, base_dir))
    return refresh.current_fact()


def warehouse_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole warehouse run; returns the stored completed fact.

    The run is recorded, as failed if an error-severity check has failures; the
    stored fact is returned either way, as the built result.
    """
    _ready(spark)
    return warehouse_build_from_dir(spark, base_dir, fail_on_error=False).fact
