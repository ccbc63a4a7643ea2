"""Laws the jobs must keep on the given tables and on the odd copy."""

import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators import history as hist
from ledgerlake.operators import marts
from ledgerlake.plans import jobs

DIRS = ["small_dir", "odd_dir"]


@pytest.fixture(scope="module", params=DIRS)
def base(request):
    return request.getfixturevalue(request.param)


def test_joins_preserve_row_count(spark, base):
    staged = jobs.staged_transactions(spark, base).count()
    assert jobs.point_in_time_kyc(spark, base).count() == staged
    assert jobs.asof_rates(spark, base).count() == staged
    assert jobs.enriched_transactions(spark, base).count() == staged


@pytest.mark.parametrize("builder", ["kyc_history_backfill", "kyc_history_snapshot"])
def test_history_intervals_are_contiguous_with_one_open_version(spark, base, builder):
    h = getattr(jobs, builder)(spark, base)
    w = Window.partitionBy("user_id").orderBy("valid_from")
    chained = h.withColumn("next_from", F.lead("valid_from").over(w))
    assert chained.where(~F.col("valid_to").eqNullSafe(F.col("next_from"))).count() == 0
    open_per_user = h.groupBy("user_id").agg(F.count(F.when(F.col("valid_to").isNull(), 1)).alias("n"))
    assert open_per_user.where(F.col("n") != 1).count() == 0
    assert h.where(F.col("valid_to") <= F.col("valid_from")).count() == 0


def test_snapshot_fold_equals_applying_extracts_in_order(spark, base):
    users = jobs.staged_users(spark, base)
    dates = sorted(r[0] for r in users.select("extract_date").distinct().collect())
    state = None
    # Apply a few batches of whole extracts, oldest first.
    step = max(1, math.ceil(len(dates) / 6))
    for i in range(0, len(dates), step):
        chunk = users.where(F.col("extract_date").isin(dates[i:i + step]))
        state = hist.apply_extracts(state, chunk).checkpoint()
    closed = jobs.kyc_history_snapshot(spark, base)
    assert Counter(state.collect()) == Counter(closed.collect())


def test_daily_apply_equals_full_snapshot(spark, base):
    assert Counter(jobs.kyc_history_daily_apply(spark, base).collect()) == \
        Counter(jobs.kyc_history_snapshot(spark, base).collect())


def test_rollups_sum_to_the_fact(spark, base):
    fact = jobs.completed_fact(spark, base)
    n, usd = fact.agg(F.count(F.lit(1)), F.sum("amount_usd")).first()
    for name in ["daily_volume", "monthly_volume", "quarterly_volume", "daily_volume_instant_grain"]:
        got = getattr(jobs, name)(spark, base).agg(F.sum("num_transactions"), F.sum("total_amount_usd")).first()
        assert (got[0], got[1]) == (n, usd), name
    per_grain = jobs.total_volume(spark, base).groupBy("grain").agg(
        F.sum("num_transactions").alias("n"), F.sum("total_amount_usd").alias("usd")).collect()
    assert {(r.grain, r.n, r.usd) for r in per_grain} == {(g, n, usd) for g in ("day", "month", "quarter")}


def test_approx_distinct_users_within_bounds(spark, base):
    fact = jobs.completed_fact(spark, base).where(
        F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
    exact = {r.month: r.n for r in fact.groupBy(marts.month_start("transaction_date").alias("month"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    approx = {r.month: r.approx_users for r in jobs.approx_distinct_users_monthly(spark, base).collect()}
    assert set(exact) == set(approx)
    for m, n in exact.items():
        if n <= 100:
            assert approx[m] == n
        else:
            assert abs(approx[m] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bounds(spark, base):
    fact = jobs.completed_fact(spark, base).where(
        F.col("amount_usd").isNotNull() & F.col("transaction_date").isNotNull())
    values = {}
    for r in fact.select(marts.month_start("transaction_date").alias("m"),
                         F.col("amount_usd").cast("double").alias("v")).collect():
        values.setdefault(r.m, []).append(r.v)
    for r in jobs.approx_usd_amount_quantiles(spark, base).collect():
        vals = sorted(values[r.month])
        n = len(vals)
        assert r.n_values == n
        for p, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (r.month, p, got)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (r.month, p)


def test_top_users_match_a_plain_ranking(spark, base):
    fact = jobs.completed_fact(spark, base).where(
        F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull() & F.col("amount_usd").isNotNull())
    per = fact.groupBy(marts.month_start("transaction_date").alias("month"), "user_id").agg(
        F.sum("amount_usd").alias("t"))
    w = Window.partitionBy("month").orderBy(F.col("t").desc(), F.col("user_id"))
    plain = {(r.month, r.r, r.user_id) for r in per.withColumn("r", F.row_number().over(w))
             .where("r <= 10").collect()}
    got = {(r.month, r.rank, r.user_id) for r in jobs.top_users_monthly(spark, base).collect()}
    assert got == plain


def test_salted_joins_equal_broadcast_joins(spark, odd_dir):
    from ledgerlake.operators.pricing import asof_rate_join
    tx = jobs.staged_transactions(spark, odd_dir)
    history = jobs.kyc_history_backfill(spark, odd_dir)
    rates = jobs.staged_rates(spark, odd_dir)
    for join in (lambda s: hist.point_in_time_join(tx, history, strategy=s),
                 lambda s: asof_rate_join(tx, rates, strategy=s)):
        assert Counter(join("salted").collect()) == Counter(join("broadcast").collect())


def test_deduplicate_latest_agrees_with_latest_state(spark, small_dir):
    users = jobs.staged_users(spark, small_dir).withColumn(
        "effective_at", F.coalesce("updated_at", "created_at"))
    order = [F.col("effective_at").desc_nulls_last(), F.col("extract_date").desc(),
             F.col("kyc_level").desc_nulls_last(), F.col("created_at").desc_nulls_last()]
    window_way = hist.deduplicate_latest(users, ["user_id"], order).select(
        "user_id", "kyc_level", "created_at", F.col("effective_at").alias("updated_at"))
    assert Counter(window_way.collect()) == Counter(jobs.latest_user_state(spark, small_dir).collect())


def test_prices_are_never_stale_or_from_the_future(spark, base):
    ages = jobs.price_staleness_report(spark, base).agg(F.min("max_age_seconds"), F.max("max_age_seconds")).first()
    assert ages[0] >= 0 and ages[1] <= 24 * 3600
