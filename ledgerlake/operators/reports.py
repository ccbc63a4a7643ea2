"""Operational reports over history, transactions and candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import clean_code, month_start, seconds_between, utc_day
from ledgerlake.functions.timecols import MICROS_PER_HOUR
from ledgerlake.operators.pricing import QUOTE, USD_CODES, base_currency


def kyc_level_durations(history: DataFrame, as_of) -> DataFrame:
    """Versions and whole seconds held per (user, level), open versions running to ``as_of``.

    A version starting at or after ``as_of`` lasts 0; each length is rounded
    down to whole seconds before summing.
    """
    as_of_col = F.lit(as_of).cast("timestamp")
    end = F.coalesce("valid_to", as_of_col)
    length = F.when(F.col("valid_from") >= as_of_col, F.lit(0)).otherwise(
        seconds_between(end, "valid_from"))
    return (history.groupBy("user_id", "kyc_level")
            .agg(F.count(F.lit(1)).alias("num_versions"), F.sum(length).cast("bigint").alias("total_seconds")))


def users_by_level_daily(history: DataFrame, first_day, last_day) -> DataFrame:
    """Users per level at the end of every day from ``first_day`` to ``last_day``.

    A version counts on day D when it is valid at 23:59:59.999999 of D, that is
    for D from its start day to the day before its end day.  Instead of listing
    every user on every day, each version adds +1 on its first day and -1 on
    its end day; a running sum per level over the (few) event days gives the
    count, and each running value is spread over the days until the next event.
    """
    first = F.lit(first_day).cast("date")
    last = F.lit(last_day).cast("date")
    starts = history.select("kyc_level", F.greatest(utc_day("valid_from"), first).alias("day"),
                            F.lit(1).alias("delta"))
    ends = (history.where(F.col("valid_to").isNotNull())
            .select("kyc_level", F.greatest(utc_day("valid_to"), first).alias("day"),
                    F.lit(-1).alias("delta")))
    events = (starts.unionByName(ends).where(F.col("day") <= last)
              .groupBy("kyc_level", "day").agg(F.sum("delta").alias("delta")))
    w = Window.partitionBy("kyc_level").orderBy("day")
    running = events.select(
        "kyc_level", "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("num_users"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), last).alias("until"))
    return (running.where(F.col("num_users") > 0)
            .select(F.explode(F.sequence("day", "until")).alias("day"), "kyc_level",
                    F.col("num_users").cast("bigint").alias("num_users")))


def pair_currencies(staged_rates: DataFrame) -> DataFrame:
    """Distinct currency codes that have a ``<code>USDT`` candle pair."""
    return (staged_rates.where(F.col("symbol").endswith(QUOTE))
            .select(base_currency("symbol").alias("pair_currency")).distinct())


def unpriced_currencies(staged_tx: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Cleaned source codes (not empty, USD or USDT) with no USDT pair, with row counts."""
    codes = (staged_tx.select(clean_code("source_currency").alias("currency"))
             .where(F.col("currency").isNotNull() & (F.col("currency") != "")
                    & ~F.col("currency").isin(*USD_CODES))
             .groupBy("currency").agg(F.count(F.lit(1)).alias("n_transactions")))
    pairs = pair_currencies(staged_rates)
    return codes.join(pairs, F.col("currency") == F.col("pair_currency"), "left_anti")


def unpriced_transactions_report(fact: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Unpriced completed transactions per month, cleaned currency and reason."""
    pairs = pair_currencies(staged_rates)
    rows = (fact.where(F.col("amount_usd").isNull())
            .select(month_start("transaction_date").alias("month"),
                    clean_code("source_currency").alias("source_currency"), "source_amount"))
    joined = rows.join(pairs, F.col("source_currency") == F.col("pair_currency"), "left")
    listed = ((F.col("source_currency") != "") & ~F.col("source_currency").isin(*USD_CODES)
              & F.col("pair_currency").isNull())
    reason = (F.when(F.col("source_amount").isNull(), "no_amount")
              .when(F.col("source_currency").isNull() | listed, "no_pair")
              .otherwise("no_recent_candle"))
    return (joined.groupBy("month", "source_currency", reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("num_transactions")))


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """How late rows land after their transaction time, per month of that time."""
    rows = raw.where(F.col("created_at").isNotNull())
    delay = F.unix_micros("landed_at") - F.unix_micros("created_at")
    return (rows.groupBy(month_start("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(delay > F.lit(24 * MICROS_PER_HOUR), 1)).alias("n_late_1d"),
                 F.count(F.when(month_start("landed_at") > month_start("created_at"), 1))
                 .alias("n_after_month"),
                 F.count(F.when(F.col("landed_at") < F.col("created_at"), 1)).alias("n_before_created"),
                 F.max(seconds_between("landed_at", "created_at")).alias("max_delay_seconds")))


def level_mismatch_report(with_current: DataFrame) -> DataFrame:
    """Completed transactions per (level at transaction time, current level)."""
    return (with_current.where(F.col("status") == "completed")
            .groupBy("kyc_level_at_transaction", "current_kyc_level")
            .agg(F.count(F.lit(1)).alias("num_transactions")))


def rate_coverage_by_currency(enriched: DataFrame) -> DataFrame:
    """Rows, priced rows and priced share per cleaned source currency."""
    return (enriched.groupBy(clean_code("source_currency").alias("source_currency"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count("close_rate_to_usd").alias("n_priced"))
            .withColumn("priced_share", F.col("n_priced") / F.col("n_rows")))


def candle_gap_hours(staged_rates: DataFrame) -> DataFrame:
    """Whole hours inside each pair's covered range with no candle opening at them."""
    opens = staged_rates.select("symbol", F.unix_micros("open_time").alias("open_micros"))
    span = opens.groupBy("symbol").agg(F.min("open_micros").alias("lo"), F.max("open_micros").alias("hi"))
    first = F.col("lo") - F.pmod(F.col("lo"), F.lit(MICROS_PER_HOUR))
    hours = span.select("symbol", F.explode(F.sequence(
        F.when(first < F.col("lo"), first + F.lit(MICROS_PER_HOUR)).otherwise(first),
        F.col("hi"), F.lit(MICROS_PER_HOUR))).alias("hour_micros"))
    present = opens.select("symbol", F.col("open_micros").alias("hour_micros")).distinct()
    return (hours.join(present, ["symbol", "hour_micros"], "left_anti")
            .select("symbol", F.timestamp_micros("hour_micros").alias("missing_open_time")))


def price_staleness_report(priced: DataFrame) -> DataFrame:
    """Age of the candle that priced each transaction, per cleaned currency and month.

    Over transactions priced from a candle (rate 1 codes have no candle): the
    count, and the mean and greatest age in whole seconds.  It shows how much
    of the pricing tolerance is used, per currency.
    """
    rows = priced.where(F.col("rate_close_time").isNotNull())
    age = seconds_between("created_at", "rate_close_time")
    return (rows.groupBy(month_start("created_at").alias("month"),
                         clean_code("source_currency").alias("source_currency"))
            .agg(F.count(F.lit(1)).alias("n_priced"), F.avg(age).alias("avg_age_seconds"),
                 F.max(age).alias("max_age_seconds")))


def kyc_transitions_monthly(history: DataFrame) -> DataFrame:
    """Users per month who moved from one level to another, each counted once a month and move.

    A move lies between consecutive versions; a version that repeats its predecessor's level is not a move.  The month
    is that of the new version's start.  Versions per user are few, so the
    per-user window is small.
    """
    w = Window.partitionBy("user_id").orderBy("valid_from")
    moves = (history.withColumn("from_level", F.lag("kyc_level").over(w))
             .withColumn("first", F.row_number().over(w) == 1)
             .where(~F.col("first") & ~F.col("from_level").eqNullSafe(F.col("kyc_level"))))
    return (moves.groupBy(month_start("valid_from").alias("month"), "from_level",
                          F.col("kyc_level").alias("to_level"))
            .agg(F.count_distinct("user_id").alias("n_users")))
