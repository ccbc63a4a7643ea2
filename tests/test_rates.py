"""Rate acquisition: scoping, paging, retries and decoding, with an injected fetch."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import rates


def tx_frame(spark, rows):
    full = [(f"t{i}", "u", s, d, "1", "1", c, "completed", c, "f", None) for i, (s, d, c) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.RAW_TRANSACTIONS)


def test_time_range_floors_and_ceils(spark):
    t = dt.datetime
    exact = tx_frame(spark, [("BTC", "USDT", t(2024, 3, 31, 10, 15)), ("BTC", "USDT", t(2024, 3, 31, 12))])
    r = rates.hourly_time_range(exact).first()
    assert (r.start_time, r.end_time) == (t(2024, 3, 31, 10), t(2024, 3, 31, 12))
    assert r.end_ms - r.start_ms == 2 * 3_600_000
    later = tx_frame(spark, [("BTC", "USDT", t(2024, 3, 31, 10, 15)),
                             ("BTC", "USDT", t(2024, 3, 31, 12, 0, 1))])
    assert rates.hourly_time_range(later).first().end_time == t(2024, 3, 31, 13)


def test_pairs_clean_codes_and_skip_dollars(spark):
    c = dt.datetime(2024, 1, 1)
    df = tx_frame(spark, [(" btc", "BTC", c), ("usd", "USDT", c), (None, "USD", c)])
    assert [tuple(r) for r in rates.trading_pairs(df).collect()] == [("BTC", "BTCUSDT")]
    assert {r.currency for r in rates.distinct_currencies(df).collect()} == {" btc", "BTC", "usd", "USDT",
                                                                              "USD"}


def test_pages_cover_the_range_without_gaps(spark):
    pairs = spark.createDataFrame([("BTC", "BTCUSDT")], "currency string, symbol string")
    start = 1_700_000_000_000 - 1_700_000_000_000 % 3_600_000
    rng = spark.createDataFrame([(start, start + 2499 * 3_600_000)], "start_ms long, end_ms long")
    pages = sorted(rates.split_rate_pages(pairs, rng).collect(), key=lambda r: r.page_start_ms)
    assert [p.n_hours for p in pages] == [1000, 1000, 500]
    for a, b in zip(pages, pages[1:]):
        assert b.page_start_ms == a.page_end_ms + 3_600_000


def candle(open_ms, close="1.5"):
    return [open_ms, "1", "2", "0.5", close, "10", open_ms + 3_599_999, "15", 7, "5", "7.5", "0"]


class FlakyExchange:
    """Made-up exchange: BADUSDT is unknown; other pairs are throttled twice per page."""

    def __init__(self):
        self.calls = {}

    def __call__(self, symbol, start_ms, end_ms, limit):
        if symbol == "BADUSDT":
            return 400, json.dumps({"msg": "Invalid symbol."}), None
        n = self.calls[(symbol, start_ms)] = self.calls.get((symbol, start_ms), 0) + 1
        if n <= 2:
            return 429, "{}", None
        return 200, json.dumps([candle(start_ms), candle(start_ms + 3_600_000, "n/a")]), None


def test_fetch_retries_then_decodes_and_skips_failed_pairs(spark):
    pages = spark.createDataFrame([("BTCUSDT", 0, 7_200_000), ("BADUSDT", 0, 7_200_000)],
                                  "symbol string, page_start_ms long, page_end_ms long")
    waits = []
    log = rates.fetch_rate_pages(pages, FlakyExchange(), parallelism=2, sleep=waits.append, pause_s=0).cache()
    outcomes = {r.symbol: r for r in rates.fetch_outcomes(log).collect()}
    assert (outcomes["BTCUSDT"].attempts, outcomes["BTCUSDT"].ok, outcomes["BTCUSDT"].n_candles) == (3, True, 2)
    assert (outcomes["BADUSDT"].attempts, outcomes["BADUSDT"].pair_ok) == (5, False)
    decoded = rates.decode_candles(rates.fetch_outcomes(log)).orderBy("open_time").collect()
    assert [r.symbol for r in decoded] == ["BTCUSDT", "BTCUSDT"]
    assert decoded[0].close == 1.5 and decoded[1].close is None

