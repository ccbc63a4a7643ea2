"""USD pricing of transactions from hourly candles.

The default is an as-of join: each transaction takes the latest candle that
closed at or before it, at most ``tolerance`` old.  Spark has no as-of join, and
the usual union-and-window approach would sort every transaction of a busy
currency in one task.  Instead only the small candle table is windowed: each
candle becomes the interval of transaction times it prices, the interval is
spread over the hour buckets it touches, and transactions join on
``(currency, hour)`` with the interval as a residual condition.  That is an
ordinary equi-join, so it partitions by currency *and* hour and never fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import clean_code, hour_floor, utc_day
from ledgerlake.functions.timecols import MICROS_PER_HOUR
from ledgerlake.operators.history import point_in_time_join
from ledgerlake.operators.joins import small_side_join
from ledgerlake.schemas import PRICE, USD

QUOTE = "USDT"
# Codes worth one US dollar by definition: the dollar and the USDT stablecoin.
USD_CODES = ("USD", "USDT")

DEFAULT_TOLERANCE_HOURS = 24
# A rate table up to this many rows is broadcast to the transaction join;
# beyond it the join shuffles on (currency, hour) with salting.
BROADCAST_RATE_ROWS = 2_000_000


def base_currency(symbol) -> F.Column:
    """The currency code of a ``<code>USDT`` pair, NULL for other symbols."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.when(s.endswith(QUOTE), F.regexp_extract(s, r"^(.*)USDT$", 1))


def rate_intervals(staged_rates: DataFrame,
                   tolerance_hours: int = DEFAULT_TOLERANCE_HOURS) -> DataFrame:
    """Candles as pricing intervals spread over hour buckets.

    One candle per (symbol, close_time); a tie takes the greatest close.  A
    candle prices times ``t`` with ``close_time <= t < next_close_time`` and
    ``t <= close_time + tolerance``.  Each interval is listed once per hour
    bucket it touches, so it can be joined on ``(currency, hour)``.
    """
    tol = tolerance_hours * MICROS_PER_HOUR
    candles = (staged_rates.where(F.col("symbol").endswith(QUOTE))
               .groupBy("symbol", "close_time").agg(F.max("close_price").alias("close_price")))
    w = Window.partitionBy("symbol").orderBy("close_time")
    start = F.unix_micros("close_time")
    last_micros = F.least(
        F.coalesce(F.unix_micros(F.lead("close_time").over(w)) - 1, start + F.lit(tol)),
        start + F.lit(tol))
    spans = candles.select(
        base_currency("symbol").alias("rate_currency"), "close_time", "close_price",
        F.lead("close_time").over(w).alias("next_close_time"),
        (start - F.pmod(start, F.lit(MICROS_PER_HOUR))).alias("first_hour"),
        last_micros.alias("last_micros"))
    last_hour = F.col("last_micros") - F.pmod(F.col("last_micros"), F.lit(MICROS_PER_HOUR))
    return spans.select(
        "rate_currency", "close_time", "close_price", "next_close_time",
        F.explode(F.sequence(F.col("first_hour"), last_hour, F.lit(MICROS_PER_HOUR)))
        .alias("hour_micros"))


def asof_rate_join(tx: DataFrame, staged_rates: DataFrame, currency: str = "source_currency",
                   ts: str = "created_at", tolerance_hours: int = DEFAULT_TOLERANCE_HOURS,
                   strategy: str = "auto", broadcast_rows: int = BROADCAST_RATE_ROWS,
                   counted: DataFrame | None = None) -> DataFrame:
    """Add ``close_rate_to_usd`` and ``rate_close_time`` without changing the row count.

    The code is trimmed and upper-cased; USD and USDT get rate 1 and no candle
    time.  Other codes take the latest ``<code>USDT`` candle with
    ``ts - tolerance <= close_time <= ts``.  Future candles are never used.
    ``counted`` may hold the same transactions before other joins, to count busy hours there.
    """
    return asof_join_intervals(tx, rate_intervals(staged_rates, tolerance_hours), currency, ts,
                               tolerance_hours, strategy, broadcast_rows, counted)


def asof_join_intervals(tx: DataFrame, intervals: DataFrame, currency: str = "source_currency",
                        ts: str = "created_at", tolerance_hours: int = DEFAULT_TOLERANCE_HOURS,
                        strategy: str = "auto", broadcast_rows: int = BROADCAST_RATE_ROWS,
                        counted: DataFrame | None = None) -> DataFrame:
    """The as-of join against prepared ``rate_intervals`` (built once, reused by many batches).

    Intervals checked to be small are broadcast; more are joined by a shuffle that
    spreads a busy (currency, hour) over tasks by the transaction time.
    ``strategy`` ('auto', 'broadcast', 'salted') lets a caller that joins the
    same intervals to many batches decide once.
    """
    tol = tolerance_hours * MICROS_PER_HOUR
    hour = {"_code": clean_code(currency), "_hour": F.unix_micros(hour_floor(ts))}
    cond = ((F.col("close_time") <= F.col(ts))
            & (F.col("next_close_time").isNull() | (F.col(ts) < F.col("next_close_time")))
            & (F.unix_micros(ts) <= F.unix_micros("close_time") + F.lit(tol)))
    joined = small_side_join(tx.withColumns(hour), intervals, {"_code": "rate_currency", "_hour": "hour_micros"},
                             "left", F.col(ts), cond, strategy, broadcast_rows,
                             counted=None if counted is None else counted.withColumns(hour))
    is_usd = F.col("_code").isin(*USD_CODES)
    return (joined
            .withColumn("close_rate_to_usd",
                        F.when(is_usd, F.lit(1).cast(PRICE)).otherwise(F.col("close_price")))
            .withColumn("rate_close_time", F.when(~is_usd, F.col("close_time")))
            .drop("_code", "_hour", "rate_currency", "close_time", "close_price",
                  "next_close_time", "hour_micros"))


def same_day_rate_join(tx: DataFrame, staged_rates: DataFrame, match: str = "base",
                       currency: str = "source_currency", ts: str = "created_at",
                       strategy: str = "auto", broadcast_rows: int = BROADCAST_RATE_ROWS) -> DataFrame:
    """Literal pricing: every candle of the currency closing on the transaction's UTC day.

    ``match="base"`` compares the code with the symbol minus its trailing USDT;
    ``match="symbol"`` compares it with the full symbol, the original key,
    which leaves coin codes unpriced.  Codes are compared exactly.  One row
    per matching candle (fan-out kept); no match gives one row of NULLs.
    """
    if match == "base":
        key = base_currency("symbol")
    elif match == "symbol":
        key = F.col("symbol")
    else:
        raise ValueError(f"match must be 'base' or 'symbol', not {match!r}")
    rates = staged_rates.select(key.alias("_r_code"), utc_day("close_time").alias("_r_day"),
                                F.col("close_time"), F.col("close_price").alias("close_rate_to_usd"))
    keyed = tx.withColumn("_day", utc_day(ts))
    joined = small_side_join(keyed, rates, {currency: "_r_code", "_day": "_r_day"}, "left", F.col(ts),
                             strategy=strategy, max_rows=broadcast_rows)
    return joined.drop("_r_code", "_r_day", "_day")


def value_in_usd(priced: DataFrame, amount: str = "source_amount",
                 rate: str = "close_rate_to_usd") -> DataFrame:
    """``amount_usd`` = amount x rate, exact, rounded half-up to 8 decimals."""
    return priced.withColumn("amount_usd", (F.col(amount) * F.col(rate)).cast(USD))


ENRICHED_COLUMNS = [
    "transaction_id", "user_id", "source_currency", "destination_currency", "source_amount",
    "destination_amount", "close_rate_to_usd", "amount_usd", "status", "transaction_date",
    "kyc_level_at_transaction",
]


def enrich_transactions(staged_tx: DataFrame, history: DataFrame, staged_rates: DataFrame,
                        pricing: str = "asof") -> DataFrame:
    """Silver result: every staged transaction with its level and USD value at that time.

    ``pricing="asof"`` (default) keeps one row per transaction;
    ``pricing="same_day"`` is the literal same-day join with its fan-out.
    """
    with_level = point_in_time_join(staged_tx, history)
    if pricing == "asof":
        priced = asof_rate_join(with_level, staged_rates, counted=staged_tx)
    elif pricing == "same_day":
        priced = same_day_rate_join(with_level, staged_rates)
    else:
        raise ValueError(f"pricing must be 'asof' or 'same_day', not {pricing!r}")
    return (value_in_usd(priced)
            .withColumnRenamed("created_at", "transaction_date")
            .select(*ENRICHED_COLUMNS))
