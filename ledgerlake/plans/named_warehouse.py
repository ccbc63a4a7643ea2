"""The warehouse as named tables: every layer reads names only, and results keep their names between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import marts
from ledgerlake.operators.pricing import enrich_transactions
from ledgerlake.plans.views import publish_views
from ledgerlake.session import table_dir
from ledgerlake.sources.sinks import save_table
from ledgerlake.sources.tables import scan_table

RAW_TABLES = ("raw_transactions", "raw_users", "combine_raw_rates")
ROLLUP_TABLES = {"agg_transactions_daily": "day", "agg_transactions_monthly": "month", "agg_transactions_quarterly": "quarter"}


def load_raw_tables(raw_tx: DataFrame, raw_users: DataFrame, raw_candles: DataFrame) -> None:
    """Replace the three named raw tables."""
    for name, rows in zip(RAW_TABLES, (raw_tx, raw_users, raw_candles)):
        save_table(rows, name, path=table_dir(rows.sparkSession, name))


def build_named_tables(spark: SparkSession) -> None:
    """Build all layers from the named raw tables and replace ``kyc_users``, the fact and its rollups.

    The staged layers are views, so other users' queries follow the raw tables as well.  Each table lives in one folder
    of its own, so a rerun leaves a single copy.
    """
    publish_views(spark, *RAW_TABLES)

    def store(rows: DataFrame, name: str) -> None:
        save_table(rows, name, path=table_dir(spark, name))

    store(scan_table(spark, "kyc_history"), "kyc_users")
    enriched = enrich_transactions(scan_table(spark, "stg_transactions"), scan_table(spark, "kyc_users"), scan_table(spark, "stg_rates"))
    store(marts.completed_fact(enriched), "fact_transactions")
    for name, period in ROLLUP_TABLES.items():
        store(marts.volume_rollup(scan_table(spark, "fact_transactions"), period), name)


def all_rollups(spark: SparkSession) -> DataFrame:
    """The rows of the three rollups, read by name, with the start of their period as a time."""
    parts = []
    for name, period in ROLLUP_TABLES.items():
        start = F.timestamp_seconds(F.unix_date(period).cast("long") * 86_400) if period == "day" else F.col(period)
        parts.append(scan_table(spark, name).select(F.lit(name).alias("table_name"), "user_id", "kyc_level_at_transaction",
                                                    start.alias("period_start"), "num_transactions", "total_amount_usd"))
    return parts[0].union(parts[1]).union(parts[2])
