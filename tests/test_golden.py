"""A hand-built case covering interval edges, stale prices, NULLs and cleaning.

All rows are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import history as hist
from ledgerlake.operators import reports
from ledgerlake.operators.pricing import enrich_transactions, same_day_rate_join
from ledgerlake.operators.staging import stage_rates, stage_transactions, stage_users
from ledgerlake.plans import jobs
from ledgerlake.plans.warehouse import check_runs


def ts(month, day, h=0, m=0, s=0):
    return dt.datetime(2024, month, day, h, m, s)


@pytest.fixture(scope="module")
def users(spark):
    rows = [  # (user, level, created, updated, extract)
        ("u1", " l0 ", ts(1, 1), ts(1, 1), dt.date(2024, 1, 1)),
        ("u2", "L1", ts(1, 1), ts(3, 31, 10, 30), dt.date(2024, 1, 1)),
        ("u3", "L0", ts(1, 1), ts(1, 1), dt.date(2024, 1, 1)),
        (None, "L2", ts(1, 1), ts(1, 1), dt.date(2024, 1, 1)),
        ("u1", "L1", ts(1, 1), ts(3, 31, 10, 30), dt.date(2024, 4, 1)),
        ("u2", "L2", ts(1, 1), ts(3, 31, 10, 30), dt.date(2024, 4, 1)),
        ("u4", "L2", ts(4, 1), ts(4, 1), dt.date(2024, 4, 1)),
    ]
    return stage_users(spark.createDataFrame(rows, schemas.USER_EXTRACTS))


@pytest.fixture(scope="module")
def candles(spark):
    rows = []
    for hour, close in [(9, 100.0), (10, 110.0), (11, 120.0)]:
        rows.append(("BTCUSDT", ts(3, 31, hour), close, close, close, close, 1.0,
                     ts(3, 31, hour, 59, 59) + dt.timedelta(microseconds=999000), 1.0, 1, 1.0, 1.0, "0"))
    return stage_rates(spark.createDataFrame(rows, schemas.RATE_CANDLES))


@pytest.fixture(scope="module")
def txs(spark):
    def tx(tid, user, amount, cur, created, status="completed"):
        return (tid, user, cur, "USDT", amount, "1", created, status, created, "f", None)
    rows = [
        tx("t1", "u1", "2", "BTC", ts(3, 31, 10, 29, 59)),
        tx("t2", "u1", "1", "BTC", ts(3, 31, 10, 30)),
        tx("t3", "u1", "0.5", "BTC", ts(3, 31, 11)),
        tx("t4", "u2", "50", "USDT", ts(3, 31, 9)),
        tx("t5", "u4", "1", "BTC", ts(4, 1, 6)),
        tx("t6", "u3", "1", "BTC", ts(4, 2)),
        tx("t7", "u9", "25000000001", "VND", ts(3, 31, 12)),
        tx("t8", "u1", "1", "BTC", ts(3, 31, 12), "canceled"),
        tx("t9", "u1", "1", "BTC", ts(3, 31, 12), "COMPLETED"),
    ]
    return stage_transactions(spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS))


def as_dicts(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_snapshot_history_from_two_extracts(users):
    first = users.where(F.col("extract_date") == "2024-01-01")
    second = users.where(F.col("extract_date") == "2024-04-01")
    folded = hist.scd2_snapshot(hist.scd2_snapshot(None, first), second)
    got = sorted((r.user_id, r.kyc_level, r.valid_from, r.valid_to) for r in folded.collect())
    assert got == [
        ("u1", "L0", ts(1, 1), ts(3, 31, 10, 30)),
        ("u1", "L1", ts(3, 31, 10, 30), None),
        ("u2", "L1", ts(3, 31, 10, 30), None),
        ("u3", "L0", ts(1, 1), None),
        ("u4", "L2", ts(4, 1), None),
    ]
    # Replaying an extract changes nothing.
    again = hist.scd2_snapshot(folded, second)
    assert sorted(again.collect()) == sorted(folded.collect())
    # The closed form over all extracts gives the same history.
    closed = hist.scd2_snapshot_history(users).select(*hist.HISTORY_COLUMNS)
    assert sorted(closed.collect()) == sorted(folded.collect())


def test_enrichment_levels_and_prices(users, candles, txs):
    history = hist.scd2_from_changes(users)
    enriched = as_dicts(enrich_transactions(txs, history, candles), "transaction_id")
    expect = {  # level, rate, usd
        "t1": ("L0", "100", "200"), "t2": ("L1", "100", "100"), "t3": ("L1", "110", "55"),
        "t4": (None, "1", "50"), "t5": ("L2", "120", "120"), "t6": ("L0", None, None),
        "t7": (None, None, None), "t8": ("L1", "120", "120"), "t9": ("L1", "120", "120"),
    }
    for tid, (level, rate, usd) in expect.items():
        row = enriched[tid]
        assert row["kyc_level_at_transaction"] == level, tid
        assert row["close_rate_to_usd"] == (None if rate is None else Decimal(rate)), tid
        assert row["amount_usd"] == (None if usd is None else Decimal(usd)), tid


def test_same_day_join_fans_out(txs, candles):
    base = same_day_rate_join(txs.where(F.col("status") == "completed"), candles, match="base")
    assert base.count() == 13
    literal = same_day_rate_join(txs.where(F.col("status") == "completed"), candles, match="symbol")
    assert literal.count() == 7 and literal.where(F.col("close_rate_to_usd").isNotNull()).count() == 0


def test_transitions_count_a_user_once_per_month_and_move(spark):
    # Made-up history: one user moves from L0 to L1 twice in March, another once.
    rows = [("u1", "L0", "2024-03-01"), ("u1", "L1", "2024-03-05"), ("u1", "L0", "2024-03-09"), ("u1", "L1", "2024-03-12"),
            ("u2", "L0", "2024-02-01"), ("u2", "L1", "2024-03-02"), ("u2", "L1", "2024-03-03")]
    history = (spark.createDataFrame(rows, "user_id string, kyc_level string, valid_from string")
               .withColumn("valid_from", F.to_timestamp("valid_from")))
    got = {(r.from_level, r.to_level): r.n_users for r in reports.kyc_transitions_monthly(history).collect()}
    assert got == {("L0", "L1"): 2, ("L1", "L0"): 1}


def test_failed_runs_are_recorded(spark, small_dir):
    report = jobs.quality_report(spark, small_dir).collect()
    last = check_runs(spark).where("job = 'quality_report'").orderBy(F.desc("finished_at")).first()
    assert last.outcome == "failed" and last.failed_checks == sorted(r.check_name for r in report if r.verdict == "error")
