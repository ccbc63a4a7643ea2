"""Rate acquisition: scope, page, fetch, resolve and decode hourly candles.

Scoping and paging are plain DataFrame work.  Fetching is the one place that
runs Python on executors: pages are spread over a bounded number of tasks and
each task calls an injected ``fetch_page`` function, so the request rate stays
bounded and no response passes through the driver.  The fetch log has the
same shape as the stored ``rate_pages`` table, and decoding works from it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions import clean_code, hour_ceil, hour_floor
from ledgerlake.functions.text import DECIMAL_TEXT
from ledgerlake.operators.pricing import QUOTE, USD_CODES
from ledgerlake.session import ship_code

MS_PER_HOUR = 3_600_000
PAGE_LIMIT = 1000          # most candles per request
MAX_ATTEMPTS = 5           # attempts per page
REQUEST_TIMEOUT_S = 20     # per request
PAGE_PAUSE_S = 0.5         # pause after each page, per task


def distinct_currencies(tx: DataFrame, columns=("source_currency", "destination_currency")) -> DataFrame:
    """Every distinct non-null code in the given columns, exactly as written."""
    return (tx.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("currency"))
            .where(F.col("currency").isNotNull()).distinct())


def hourly_time_range(tx: DataFrame, ts: str = "created_at", lookback_hours: int = 0) -> DataFrame:
    """One row: earliest time floored and latest ceiled to the hour, also in epoch ms.

    ``lookback_hours`` moves the start back so the first transaction has a
    closed candle before it.
    """
    bounds = tx.where(F.col(ts).isNotNull()).agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"))
    start = hour_floor("lo")
    if lookback_hours:
        start = F.timestamp_micros(F.unix_micros(start) - F.lit(lookback_hours * MS_PER_HOUR * 1000))
    return (bounds.select(start.alias("start_time"), hour_ceil("hi").alias("end_time"))
            .select("start_time", "end_time", F.unix_millis("start_time").alias("start_ms"),
                    F.unix_millis("end_time").alias("end_ms")))


def trading_pairs(tx: DataFrame, columns=("source_currency", "destination_currency"),
                  quote: str = QUOTE) -> DataFrame:
    """Cleaned codes (not empty, USD or USDT) and their ``<code>USDT`` symbols."""
    codes = (tx.select(F.explode(F.array(*[clean_code(c) for c in columns])).alias("currency"))
             .where(F.col("currency").isNotNull() & (F.col("currency") != "")
                    & ~F.col("currency").isin(*USD_CODES))
             .distinct())
    return codes.select("currency", F.concat("currency", F.lit(quote)).alias("symbol"))


def split_rate_pages(pairs: DataFrame, time_range: DataFrame, limit: int = PAGE_LIMIT) -> DataFrame:
    """Pages of at most ``limit`` hourly opens covering ``[start_ms, end_ms]`` per pair.

    The range is a one-row aggregate, read as scalar subqueries.
    """
    start = time_range.select("start_ms").scalar()
    end = time_range.select("end_ms").scalar()
    step = limit * MS_PER_HOUR
    pages = pairs.select("symbol", F.explode(F.sequence(start, end, F.lit(step))).alias("page_start_ms"),
                         end.alias("_end"))
    page_end = F.least(F.col("page_start_ms") + F.lit((limit - 1) * MS_PER_HOUR), F.col("_end"))
    return pages.select(
        "symbol", "page_start_ms", page_end.alias("page_end_ms"),
        ((page_end - F.col("page_start_ms")) / F.lit(MS_PER_HOUR) + 1).cast("int").alias("n_hours"))


def plan_refetch(pairs: DataFrame, time_range: DataFrame, staged_rates: DataFrame, limit: int = PAGE_LIMIT) -> DataFrame:
    """Pages that cover just the hours of ``[start_ms, end_ms]`` for which a pair has no candle.

    Each run of missing hours is cut into pages of ``limit`` hourly opens.  Runs are what lies between two stored
    opens, so hours that need no fetch are never listed.  The result goes to ``fetch_rate_pages``.
    """
    start, end = time_range.select("start_ms").scalar(), time_range.select("end_ms").scalar()
    hour = F.lit(MS_PER_HOUR).cast("long")
    micros = F.unix_micros("open_time")
    opens = (staged_rates.where(F.pmod(micros, hour * 1000) == 0).select("symbol", F.unix_millis("open_time").alias("at"))
             .where((F.col("at") >= start) & (F.col("at") <= end)).distinct())
    stored = opens.join(pairs.select("symbol"), "symbol", "left_semi").union(pairs.select("symbol", (start - hour).alias("at")))
    following = F.lead("at").over(Window.partitionBy("symbol").orderBy("at"))
    runs = (stored.select("symbol", (F.col("at") + hour).alias("first"), F.coalesce(following, end + hour).alias("until"))
            .where(F.col("first") < F.col("until")))
    pages = runs.select("symbol", "until", F.explode(F.sequence("first", F.col("until") - hour, hour * limit)).alias("page_start_ms"))
    page_end = F.least(F.col("page_start_ms") + hour * (limit - 1), F.col("until") - hour)
    return pages.select("symbol", "page_start_ms", page_end.alias("page_end_ms"),
                        ((page_end - F.col("page_start_ms")) / hour + 1).cast("int").alias("n_hours"))


def fetch_outcomes(pages_log: DataFrame) -> DataFrame:
    """Final outcome of each (symbol, start_time_ms) page after retries, and pair success."""
    last = F.max(F.struct(
        F.col("attempt").alias("attempt"), F.col("http_status").alias("http_status"),
        F.col("body").alias("body"), F.col("error").alias("error"),
        F.col("requested_at").alias("requested_at")))
    per_page = (pages_log.groupBy("symbol", "start_time_ms").agg(last.alias("l"))
                .select("symbol", "start_time_ms", F.col("l.attempt").cast("int").alias("attempts"),
                        F.col("l.http_status").alias("final_status"), F.col("l.body").alias("body"),
                        F.col("l.error").alias("_error"), F.col("l.requested_at").alias("requested_at")))
    ok = F.coalesce(F.col("final_status") == 200, F.lit(False))
    out = per_page.select(
        "symbol", "start_time_ms", "attempts", "final_status", ok.alias("ok"),
        F.when(ok, F.json_array_length("body")).cast("int").alias("n_candles"),
        F.coalesce(F.col("_error"), F.when(F.col("final_status") != 200, F.col("body"))).alias("error"),
        "body", "requested_at")
    pair_ok = F.min(F.col("ok").cast("int")).over(Window.partitionBy("symbol")) == 1
    return out.withColumn("pair_ok", pair_ok)


OUTCOME_COLUMNS = ["symbol", "start_time_ms", "attempts", "final_status", "ok", "n_candles",
                   "error", "pair_ok"]

CANDLE_ELEMENT = "array<array<string>>"


def _number(e, i: int) -> F.Column:
    text = e[i]
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def decode_candles(outcomes: DataFrame) -> DataFrame:
    """Typed candle rows from the last successful attempt of pages of fully fetched pairs.

    When two pages hold the same (symbol, open_time), the later-requested page wins.
    """
    good = outcomes.where(F.col("pair_ok"))
    elems = good.select("symbol", "requested_at",
                        F.explode(F.from_json("body", CANDLE_ELEMENT)).alias("e"))
    e = F.col("e")
    rows = elems.select(
        "symbol", "requested_at",
        F.timestamp_millis(e[0].try_cast("bigint")).alias("open_time"),
        _number(e, 1).alias("open"), _number(e, 2).alias("high"), _number(e, 3).alias("low"),
        _number(e, 4).alias("close"), _number(e, 5).alias("volume"),
        F.timestamp_millis(e[6].try_cast("bigint")).alias("close_time"),
        _number(e, 7).alias("quote_asset_volume"), e[8].try_cast("bigint").alias("num_trades"),
        _number(e, 9).alias("taker_buy_base"), _number(e, 10).alias("taker_buy_quote"))
    value_cols = [c for c in schemas.CANDLE_COLUMNS if c not in ("symbol", "open_time")]
    newest = F.max(F.struct(F.col("requested_at").alias("_req"), *[F.col(c) for c in value_cols]))
    return (rows.groupBy("symbol", "open_time").agg(newest.alias("n"))
            .select("symbol", "open_time", *[F.col(f"n.{c}").alias(c) for c in value_cols])
            .select(*schemas.CANDLE_COLUMNS))


def union_candles(frames: list[DataFrame]) -> DataFrame:
    """Union candle sets by column name, keeping repeats; missing columns are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def latest_candle_per_hour(candles: DataFrame) -> DataFrame:
    """One candle per (symbol, open_time): the greatest by (close_time, close, volume), NULLs lowest."""
    rest = [c for c in schemas.CANDLE_COLUMNS if c not in ("symbol", "open_time", "close_time",
                                                           "close", "volume")]
    best = F.max(F.struct(F.col("close_time"), F.col("close"), F.col("volume"), *[F.col(c) for c in rest]))
    return (candles.where(F.col("symbol").isNotNull()).groupBy("symbol", "open_time")
            .agg(best.alias("b"))
            .select("symbol", "open_time", *[F.col(f"b.{c}").alias(c) for c in
                                             ["close_time", "close", "volume", *rest]])
            .select(*schemas.CANDLE_COLUMNS))


def merge_candles(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert fresh candles into stored ones by (symbol, open_time); fresh rows win."""
    old = latest_candle_per_hour(stored.select(*schemas.CANDLE_COLUMNS))
    new = fresh.select(*schemas.CANDLE_COLUMNS)
    kept = old.join(new.select("symbol", "open_time"), ["symbol", "open_time"], "left_anti")
    return new.unionByName(kept)


# --- fetching -------------------------------------------------------------

FetchPage = Callable[[str, int, int, int], tuple]
"""``fetch_page(symbol, start_ms, end_ms, limit) -> (http_status, body, error)``.

``http_status`` is None when there was no response, with the client error in
``error``.  The function must be importable on executors."""


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _fetch_with_retries(fetch_page: FetchPage, symbol: str, start_ms: int, end_ms: int, limit: int,
                        sleep: Callable[[float], None], max_attempts: int) -> list[dict]:
    """Attempts of one page: retried after 429 or no response, waiting 2^attempt s."""
    log = []
    for attempt in range(1, max_attempts + 1):
        requested_at = _now()
        try:
            status, body, error = fetch_page(symbol, start_ms, end_ms, limit)
        except Exception as exc:  # a client failure is recorded, then retried
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        log.append({"symbol": symbol, "start_time_ms": start_ms, "end_time_ms": end_ms,
                    "row_limit": limit, "attempt": attempt, "requested_at": requested_at,
                    "http_status": status, "body": body, "error": error})
        if status == 200:
            break
        if status is None or status == 429:
            sleep(2 ** attempt)
        else:
            sleep(1)
    return log


def fetch_rate_pages(pages: DataFrame, fetch_page: FetchPage, parallelism: int = 4,
                     sleep: Callable[[float], None] = time.sleep, max_attempts: int = MAX_ATTEMPTS,
                     limit: int = PAGE_LIMIT, pause_s: float = PAGE_PAUSE_S) -> DataFrame:
    """Fetch planned pages (``split_rate_pages``) on at most ``parallelism`` tasks.

    Returns the fetch log, one row per attempt, shaped like ``rate_pages``.
    Pages of one pair go to the same task; each task pauses after every page.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                yield _log_frame(_fetch_with_retries(fetch_page, r.symbol, int(r.page_start_ms),
                                                     int(r.page_end_ms), limit, sleep, max_attempts))
                sleep(pause_s)

    ship_code(pages.sparkSession, "ledgerlake", fetch_page.__class__.__module__
              if not callable(getattr(fetch_page, "__code__", None)) else fetch_page.__module__)
    spread = pages.select("symbol", "page_start_ms", "page_end_ms").repartition(parallelism, "symbol")
    return spread.mapInPandas(run, schemas.RATE_PAGES)


def _log_frame(rows: list[dict]) -> pd.DataFrame:
    cols = [f.name for f in schemas.RATE_PAGES.fields]
    pdf = pd.DataFrame(rows, columns=cols)
    for c in ("start_time_ms", "end_time_ms"):
        pdf[c] = pdf[c].astype("int64")
    for c in ("row_limit", "attempt"):
        pdf[c] = pdf[c].astype("int32")
    pdf["http_status"] = pdf["http_status"].astype("Int32")
    pdf["requested_at"] = pd.to_datetime(pdf["requested_at"], utc=True)
    return pdf
