"""Gold marts: the completed fact and its volume rollups.

Every rollup is a plain ``groupBy``: Spark aggregates partially on the map
side, so a busy user or day is combined before the shuffle and never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import clean_code, month_start, quarter_start, utc_day
from ledgerlake.functions.timecols import day_start
from ledgerlake.schemas import TOTAL

FACT_COLUMNS = [
    "transaction_id", "user_id", "source_amount", "destination_amount", "source_currency",
    "currency", "close_rate_to_usd", "amount_usd", "status", "transaction_date",
    "kyc_level_at_transaction",
]

COMPLETED = "completed"


def completed_fact(enriched: DataFrame) -> DataFrame:
    """Completed transactions only; ``status`` must be exactly 'completed'."""
    return (enriched.where(F.col("status") == F.lit(COMPLETED))
            .withColumnRenamed("destination_currency", "currency")
            .select(*FACT_COLUMNS))


def _usd_total(c: str = "amount_usd") -> F.Column:
    return F.sum(c).cast(TOTAL)


PERIODS = {
    "day": lambda ts: utc_day(ts),
    "month": lambda ts: month_start(ts),
    "quarter": lambda ts: quarter_start(ts),
}


def volume_rollup(fact: DataFrame, period: str, grain: str = "period") -> DataFrame:
    """Count and USD total per user, level at transaction time and period.

    ``grain="period"`` groups by the period itself.  ``grain="instant"`` is the
    original model's grouping: by the full timestamp, labelled with the period,
    so several rows may share user, level and period.
    """
    label = PERIODS[period]("transaction_date").alias(period)
    if grain == "period":
        return (fact.groupBy("user_id", "kyc_level_at_transaction", label)
                .agg(F.count(F.lit(1)).alias("num_transactions"),
                     _usd_total().alias("total_amount_usd"))
                .select("user_id", "kyc_level_at_transaction", period, "num_transactions",
                        "total_amount_usd"))
    if grain == "instant":
        return (fact.groupBy("user_id", "kyc_level_at_transaction", "transaction_date")
                .agg(F.count(F.lit(1)).alias("num_transactions"),
                     _usd_total().alias("total_amount_usd"))
                .select("user_id", "num_transactions", PERIODS[period]("transaction_date").alias(period),
                        "total_amount_usd", "kyc_level_at_transaction"))
    raise ValueError(f"grain must be 'period' or 'instant', not {grain!r}")


def daily_volume(fact: DataFrame, grain: str = "period") -> DataFrame:
    return volume_rollup(fact, "day", grain)


def monthly_volume(fact: DataFrame, grain: str = "period") -> DataFrame:
    return volume_rollup(fact, "month", grain)


def quarterly_volume(fact: DataFrame, grain: str = "period") -> DataFrame:
    return volume_rollup(fact, "quarter", grain)


def total_volume(fact: DataFrame) -> DataFrame:
    """Count and USD total across all users per day, month and quarter, in one pass.

    The three period starts are computed per row, the rows are grouped by the
    grouping sets {day}, {month}, {quarter}, and ``grouping_id`` labels the grain.
    """
    t = "transaction_date"
    periods = fact.select(day_start(t).alias("p_day"), month_start(t).alias("p_month"),
                          quarter_start(t).alias("p_quarter"), "amount_usd")
    sets = (periods.groupingSets([["p_day"], ["p_month"], ["p_quarter"]], "p_day", "p_month", "p_quarter")
            .agg(F.count(F.lit(1)).alias("num_transactions"), _usd_total().alias("total_amount_usd"),
                 F.grouping_id().alias("gid")))
    # grouping_id bit order follows the grouping columns: day, month, quarter.
    grain = (F.when(F.col("gid") == 3, "day").when(F.col("gid") == 5, "month")
             .when(F.col("gid") == 6, "quarter"))
    start = F.coalesce("p_day", "p_month", "p_quarter")
    return sets.select(grain.alias("grain"), start.alias("period_start"), "num_transactions",
                       "total_amount_usd")


def volume_by_kyc_level(fact: DataFrame) -> DataFrame:
    """Completed count, distinct users and USD total per level at transaction time."""
    return (fact.groupBy("kyc_level_at_transaction")
            .agg(F.count(F.lit(1)).alias("num_transactions"),
                 F.countDistinct("user_id").alias("num_users"),
                 _usd_total().alias("total_amount_usd")))


def pair_daily_volume(fact: DataFrame) -> DataFrame:
    """Daily count, source amount and USD value per cleaned currency pair."""
    return (fact.groupBy(utc_day("transaction_date").alias("day"),
                         clean_code("source_currency").alias("source_currency"),
                         clean_code("currency").alias("currency"))
            .agg(F.count(F.lit(1)).alias("num_transactions"),
                 F.sum("source_amount").cast(TOTAL).alias("total_source_amount"),
                 _usd_total().alias("total_amount_usd")))


def top_users_by_month(fact: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """Top ``k`` users by USD volume in each calendar month (ties by user id).

    Users are first summed per month, then ranked in two steps: the top ``k``
    inside each of ``salt_buckets`` hash buckets of users, then the top ``k``
    of those per month.  The global top ``k`` is always among the bucket
    winners, so the result is exact while no task ever ranks a whole month.
    """
    rows = fact.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull()
                      & F.col("amount_usd").isNotNull())
    per_user = (rows.groupBy(month_start("transaction_date").alias("month"), "user_id")
                .agg(_usd_total().alias("total_amount_usd"),
                     F.count(F.lit(1)).alias("num_transactions")))
    order = [F.col("total_amount_usd").desc(), F.col("user_id").asc()]
    bucketed = per_user.withColumn("_bucket", F.pmod(F.xxhash64("user_id"), F.lit(salt_buckets)))
    local = (bucketed.withColumn("_r", F.row_number().over(
        Window.partitionBy("month", "_bucket").orderBy(*order))).where(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)))
    return (ranked.where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int").alias("rank"), "user_id",
                    "total_amount_usd", "num_transactions"))


def monthly_active_users_by_level(fact: DataFrame) -> DataFrame:
    """Distinct users with a completed transaction per month and level held."""
    rows = fact.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
    return (rows.groupBy(month_start("transaction_date").alias("month"), "kyc_level_at_transaction")
            .agg(F.countDistinct("user_id").alias("num_users")))


def status_mix_daily(staged_tx: DataFrame) -> DataFrame:
    """Daily count of staged transactions per status, spelled as written."""
    return (staged_tx.groupBy(utc_day("created_at").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("num_transactions")))


def preview(df: DataFrame, n: int, order_by: list | None = None) -> DataFrame:
    """First ``n`` rows; with ``order_by`` a checkable top-n (per-partition top-n, then merge)."""
    return df.limit(n) if order_by is None else df.orderBy(*order_by).limit(n)


def latest_transactions(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent completed transactions, numbered in a checkable order."""
    order = [F.col("transaction_date").desc(), F.col("transaction_id").asc_nulls_last(),
             F.col("source_amount").desc_nulls_last()]
    cols = ["transaction_id", "user_id", "transaction_date", "source_amount", "amount_usd",
            "kyc_level_at_transaction"]
    top = preview(fact.where(F.col("transaction_date").isNotNull()).select(*cols), n, order)
    # The top rows are at most n, so numbering them in one window partition is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *cols)


# Sketch sizes for the approximate marts.  A theta sketch with 2^14 nominal
# entries is exact up to that many distinct users and has about 0.8% relative
# standard error beyond, well inside a 5% budget.
THETA_LG_NOM_ENTRIES = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_monthly(fact: DataFrame,
                                  lg_nom_entries: int = THETA_LG_NOM_ENTRIES) -> DataFrame:
    """Estimated distinct users per month from mergeable theta sketches."""
    rows = fact.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
    return (rows.groupBy(month_start("transaction_date").alias("month"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_nom_entries))
                 .cast("double").alias("approx_users")))


def approx_usd_amount_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, p90 and p99 of USD values per month (bounded rank error)."""
    rows = fact.where(F.col("amount_usd").isNotNull() & F.col("transaction_date").isNotNull())
    q = F.percentile_approx(F.col("amount_usd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy(month_start("transaction_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
            .select("month", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
