"""Physical plans: filters reach the scans, joins are equi-joins, no Python in batch jobs."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import history as hist
from ledgerlake.operators.joins import fits, hot_keys, small_side_join
from ledgerlake.operators.pricing import asof_rate_join
from ledgerlake.plans import jobs
from ledgerlake.plans.warehouse import fact_of


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_completed_filter_and_pruning_reach_the_transaction_scan(spark, small_dir):
    plan = plan_of(fact_of(spark, small_dir))
    scan = [block for block in plan.split("\n\n") if "raw_transactions.parquet" in block][0]
    assert "EqualTo(status,completed)" in scan
    assert "landed_at" not in scan and "rescued_data" not in scan


@pytest.mark.parametrize("strategy", ["broadcast", "salted"])
def test_point_in_time_and_asof_joins_are_equi_joins(spark, small_dir, strategy):
    tx = jobs.staged_transactions(spark, small_dir)
    for df in (hist.point_in_time_join(tx, jobs.kyc_history_backfill(spark, small_dir), strategy=strategy),
               asof_rate_join(tx, jobs.staged_rates(spark, small_dir), strategy=strategy)):
        plan = plan_of(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert ("BroadcastHashJoin" in plan) == (strategy == "broadcast")


@pytest.mark.parametrize("name", ["completed_fact", "daily_volume", "total_volume", "top_users_monthly",
                                  "kyc_history_snapshot", "users_by_level_daily", "quality_report",
                                  "decoded_rate_pages", "candle_gap_hours"])
def test_batch_jobs_run_no_python_on_executors(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_broadcast_is_bounded_in_rows_and_bytes(spark):
    small = spark.range(100).select("id", F.repeat(F.lit("x"), 1000).alias("text"), F.lit(None).cast("string").alias("none"))
    assert fits(small, 100) and not fits(small, 99)
    assert fits(small, 100, 110_000) and not fits(small, 100, 100_000)
    assert fits(small.limit(0), 0)


def test_hot_keys_are_spread_evenly_and_lose_no_row(spark):
    # A third of the facts belong to key 0 and a tenth have no key; the small side holds key 0 twice.
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 10 == 1, None).otherwise(F.col("id"))
    facts = spark.range(30_000).select("id", key.alias("key"), (F.col("id") % 2).alias("half"))
    small = spark.range(0, 30_000, 2).select(F.col("id").alias("k"), F.lit("x").alias("x")).union(
        spark.createDataFrame([(0, "y"), (None, "z")], "k long, x string"))
    hot = {row._hot0: row._buckets for row in hot_keys(facts, ["key"], 500).collect()}
    assert hot == {0: 20, None: 4}
    assert hot_keys(facts, ["key"], 10_000) is None

    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = small_side_join(facts, small, {"key": "k"}, "left", F.col("id"), F.col("half") < 2, "salted", hot_rows=500)
        sizes = [row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()]
        plain = small_side_join(facts, small, {"key": "k"}, "left", F.col("id"), strategy="broadcast")
        assert sorted(joined.collect(), key=str) == sorted(plain.collect(), key=str)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 40_000 and max(sizes) < 0.15 * sum(sizes)
