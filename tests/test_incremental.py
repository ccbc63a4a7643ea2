"""The day-by-day refresh: restart mid-way, final state equals a rebuild with upserts."""

import uuid
from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.operators import marts
from ledgerlake.operators import incremental
from ledgerlake.operators.incremental import latest_per_key, latest_per_rarely_repeated_key, rows_after_high_water_mark
from ledgerlake.operators.pricing import rate_intervals
from ledgerlake.plans import jobs, reference_sql
from ledgerlake.plans.incremental import IncrementalRefresh
from ledgerlake.session import shared_root
from ledgerlake.sources import tables
from tests.compare import assert_same, duck


def test_restart_resumes_and_matches_rebuild(spark, small_dir):
    state = f"{shared_root(spark)}/tests/incremental/{uuid.uuid4().hex}"
    history = jobs.write_parquet(jobs._history(spark, small_dir), f"{state}/h")
    intervals = jobs.write_parquet(rate_intervals(jobs._staged_rates(spark, small_dir)), f"{state}/iv")
    raw = tables.raw_transactions(spark, small_dir)
    first = IncrementalRefresh(spark, state, history, intervals, compact_every=20)
    total = len(first.pending_days(raw))
    assert first.run(raw, max_days=45, days_per_job=10) == 45
    # A new process picks up where the stopped one left off.
    second = IncrementalRefresh(spark, state, history, intervals, compact_every=20)
    assert len(second.pending_days(raw)) == total - 45
    second.run(raw, days_per_job=25)
    assert second.pending_days(raw) == []
    fact = second.current_fact()
    assert_same(fact, duck(small_dir), reference_sql.WAREHOUSE_INCREMENTAL_REFRESH, "incremental")
    for grain, rollup in [("day", marts.daily_volume), ("month", marts.monthly_volume),
                          ("quarter", marts.quarterly_volume)]:
        want = rollup(fact).withColumnRenamed(grain, "period_start")
        if grain == "day":
            want = want.withColumn("period_start", F.col("period_start").cast("timestamp"))
        got = second.current_rollup(grain)
        assert Counter(got.collect()) == Counter(want.select(*got.columns).collect()), grain


def test_rows_that_land_later_on_a_processed_day_are_kept(spark, small_dir):
    state = f"{shared_root(spark)}/tests/incremental/{uuid.uuid4().hex}"
    history = jobs.write_parquet(jobs._history(spark, small_dir), f"{state}/h")
    intervals = jobs.write_parquet(rate_intervals(jobs._staged_rates(spark, small_dir)), f"{state}/iv")
    raw = tables.raw_transactions(spark, small_dir).where("landed_at < '2024-01-12'")
    noon = "landed_at < '2024-01-10 12:00:00'"
    stages = [raw.where(f"{noon} and not (landed_at between '2024-01-05 06:00:00' and '2024-01-05 18:00:00')"),
              raw.where("landed_at < '2024-01-11'"),  # the rest of the day, and of an older one
              raw]
    for stage in stages:  # each in a new process
        refresh = IncrementalRefresh(spark, state, history, intervals, compact_every=3)
        assert refresh.run(stage, days_per_job=4) > 0
    assert refresh.pending_days(raw) == []
    once = IncrementalRefresh(spark, f"{state}/once", history, intervals)
    once.run(raw)
    assert Counter(refresh.current_fact().collect()) == Counter(once.current_fact().collect())
    for grain in ("day", "month", "quarter"):
        assert Counter(refresh.current_rollup(grain).collect()) == Counter(once.current_rollup(grain).collect()), grain


def test_compactions_grow_apart(spark, small_dir):
    state = f"{shared_root(spark)}/tests/incremental/{uuid.uuid4().hex}"
    history = jobs.write_parquet(jobs._history(spark, small_dir), f"{state}/h")
    intervals = jobs.write_parquet(rate_intervals(jobs._staged_rates(spark, small_dir)), f"{state}/iv")
    refresh = IncrementalRefresh(spark, state, history, intervals, compact_every=2)
    refresh.run(tables.raw_transactions(spark, small_dir), max_days=12, days_per_job=2)
    days = sorted(refresh._marks)
    bases = spark.read.parquet(f"{state}/base").select("base_day").distinct().collect()
    assert sorted(b.base_day for b in bases) == [days[1], days[3], days[7]]


def test_only_rows_of_repeated_keys_are_shuffled(spark, monkeypatch):
    rows = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y"), ("b", 2, "z"), ("b", 2, "w"), (None, 3, "v"), ("c", None, None)],
                                 "k string, at int, v string")
    want = Counter(latest_per_key(rows, "k", ["at"]).collect())
    assert Counter(latest_per_rarely_repeated_key(rows, "k", ["at"]).collect()) == want
    repeated = incremental.repeated_keys(rows.where("k is not null"), ["k"])
    assert {r.k for r in incremental.with_keys(rows, ["k"], repeated).collect()} == {"b"}
    stored = spark.createDataFrame([("a",), ("d",), ("d",)], "k string")
    repeated = incremental.repeated_keys(rows.where("k is not null"), ["k"], stored)
    assert {r.k for r in incremental.with_keys(rows, ["k"], repeated).collect()} == {"a", "b"}
    monkeypatch.setattr(incremental, "MAX_REPEATED", 0)
    assert incremental.repeated_keys(rows, ["k"]) is None
    assert Counter(latest_per_rarely_repeated_key(rows, "k", ["at"]).collect()) == want


def test_high_water_mark_keeps_only_strictly_later_rows(spark):
    # Made-up target and source times.
    target = spark.createDataFrame([("a", "2024-01-02 00:00:00")], "id string, created_at string") \
        .withColumn("created_at", F.to_timestamp("created_at"))
    source = spark.createDataFrame([("b", "2024-01-02 00:00:00"), ("c", "2024-01-01 00:00:00"),
                                    ("d", "2024-01-03 00:00:00"), ("e", None)], "id string, created_at string") \
        .withColumn("created_at", F.to_timestamp("created_at"))
    assert [r.id for r in rows_after_high_water_mark(source, target).collect()] == ["d"]
    empty = target.where(F.lit(False))
    assert sorted(r.id for r in rows_after_high_water_mark(source, empty).collect()) == ["b", "c", "d"]
