"""The warehouse build: staging, history, enrichment, fact, rollups and checks."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import utc_day
from ledgerlake.operators import marts, quality
from ledgerlake.operators.history import scd2_from_changes
from ledgerlake.operators.pricing import enrich_transactions
from ledgerlake.operators.staging import stage_rates, stage_transactions, stage_users
from ledgerlake.session import new_run_dir, table_dir
from ledgerlake.sources import tables
from ledgerlake.sources.sinks import publish_view


# Where runs of the data checks are recorded.
CHECK_RUNS = "check_runs"


@dataclass
class Silver:
    """Staged inputs, KYC history and the enriched transactions (all lazy)."""
    staged_tx: DataFrame
    staged_users: DataFrame
    staged_rates: DataFrame
    history: DataFrame
    enriched: DataFrame


def build_silver(raw_tx: DataFrame, raw_users: DataFrame, raw_candles: DataFrame,
                 pricing: str = "asof") -> Silver:
    staged_tx = stage_transactions(raw_tx)
    staged_users = stage_users(raw_users)
    staged_rates = stage_rates(raw_candles)
    history = scd2_from_changes(staged_users)
    enriched = enrich_transactions(staged_tx, history, staged_rates, pricing=pricing)
    return Silver(staged_tx, staged_users, staged_rates, history, enriched)


def silver_from_dir(spark: SparkSession, base_dir: str, pricing: str = "asof") -> Silver:
    return build_silver(tables.raw_transactions(spark, base_dir), tables.user_extracts(spark, base_dir),
                        tables.rate_candles(spark, base_dir), pricing=pricing)


def fact_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.completed_fact(silver_from_dir(spark, base_dir).enriched)


def declared_checks(staged_users: DataFrame, staged_tx: DataFrame, enriched: DataFrame,
                    fact: DataFrame, daily: DataFrame) -> list[quality.Check]:
    """The eleven declared checks on the built tables, with their severities.

    Keys must be present (error) and should be unique (warn); transaction
    statuses must be accepted values (error).
    """
    q = quality
    checks = [*q.key_checks(staged_users, "user_id", "stg_users"),
              *q.key_checks(staged_tx, "transaction_id", "stg_transactions")]
    checks.append(q.Check("accepted_values_stg_transactions_status",
                          q.check_accepted_values(staged_tx, "status", q.ACCEPTED_STATUSES), "error"))
    checks += [*q.key_checks(enriched, "transaction_id", "int_transactions_enriched"),
               *q.key_checks(fact, "transaction_id", "fact_transactions"),
               *q.key_checks(daily, "user_id", "agg_transactions_daily")]
    return checks


def write_parquet(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Write ``df`` to a new folder and return the stored table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def store_fact(fact: DataFrame, path: str) -> DataFrame:
    """Store the fact partitioned by UTC month of the transaction, for period pruning.

    Rows are gathered by month first, so that files do not grow as tasks times
    months; Spark splits large months and merges small ones.  Sorting by time
    inside each task gives every file a narrow time range, which Parquet min/max
    statistics turn into skipped row groups.
    """
    keyed = fact.withColumn("fact_month", F.trunc(utc_day("transaction_date"), "month").cast("string"))
    stored = write_parquet(keyed.hint("rebalance", "fact_month").sortWithinPartitions("fact_month", "transaction_date"), path, ["fact_month"])
    return stored.select(*marts.FACT_COLUMNS)


def record_run(report: DataFrame, job: str) -> list:
    """Add a run and the checks that it failed to the table of check runs; returns the report's rows.

    The run counts as failed if a check of error severity has failures, which is logged as well.
    """
    spark = report.sparkSession
    rows = report.collect()  # one row per check
    failed = quality.failed_errors(rows)
    run = spark.createDataFrame([(job, "failed" if failed else "passed", failed)], "job string, outcome string, failed_checks array<string>")
    run.withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(table_dir(spark, CHECK_RUNS))
    if failed:
        logging.getLogger(__name__).error("%s failed its checks: %s", job, ", ".join(failed))
    return rows


def check_runs(spark: SparkSession) -> DataFrame:
    """All recorded runs: job, outcome, failed checks and when it finished."""
    return spark.read.parquet(table_dir(spark, CHECK_RUNS))


@dataclass
class BuildResult:
    out_dir: str
    fact: DataFrame
    report: DataFrame
    report_rows: list


def run_warehouse(raw_tx: DataFrame, raw_users: DataFrame, raw_candles: DataFrame, out_dir: str,
                  fail_on_error: bool = True) -> BuildResult:
    """Stage, build history, enrich, write the fact, rollups and check report.

    Staged and enriched results are published as views (stg_users,
    stg_transactions, stg_rates, int_transactions_enriched).  The history, the
    enriched transactions, the fact and the rollups are written under ``out_dir``,
    and each reads the stored one before it, so nothing is computed twice.  An error-severity failure raises
    after the report is written.
    """
    staged_tx, staged_users, staged_rates = stage_transactions(raw_tx), stage_users(raw_users), stage_rates(raw_candles)
    publish_view(staged_users, "stg_users")
    publish_view(staged_tx, "stg_transactions")
    publish_view(staged_rates, "stg_rates")
    history = write_parquet(scd2_from_changes(staged_users), f"{out_dir}/kyc_history")
    enriched = write_parquet(enrich_transactions(staged_tx, history, staged_rates), f"{out_dir}/int_transactions_enriched")
    publish_view(enriched, "int_transactions_enriched")
    fact = store_fact(marts.completed_fact(enriched), f"{out_dir}/fact_transactions")
    daily = write_parquet(marts.daily_volume(fact), f"{out_dir}/agg_transactions_daily")
    write_parquet(marts.monthly_volume(fact), f"{out_dir}/agg_transactions_monthly")
    write_parquet(marts.quarterly_volume(fact), f"{out_dir}/agg_transactions_quarterly")
    checks = declared_checks(staged_users, staged_tx, enriched, fact, daily)
    report = write_parquet(quality.quality_report(checks), f"{out_dir}/check_report")
    rows = record_run(report, "warehouse")
    result = BuildResult(out_dir, fact, report, rows)
    if fail_on_error:
        quality.raise_on_errors(rows, result)
    return result


def warehouse_build_from_dir(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             fail_on_error: bool = True) -> BuildResult:
    out = out_dir or new_run_dir(spark, "warehouse")
    return run_warehouse(tables.raw_transactions(spark, base_dir), tables.user_extracts(spark, base_dir),
                         tables.rate_candles(spark, base_dir), out, fail_on_error)
