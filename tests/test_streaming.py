"""Streams over file drops: restart without repeats or loss, equal to the batch jobs."""

import json
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from ledgerlake.operators.pricing import rate_intervals
from ledgerlake.plans import jobs
from ledgerlake.session import shared_root
from ledgerlake.sources import tables
from ledgerlake.streaming import jobs as sj

CUT = "2024-12-01 00:00:00+00:00"


def fresh(spark, name):
    return f"{shared_root(spark)}/tests/{name}/{uuid.uuid4().hex}"


def two_drops(df, root, split, fmt="parquet"):
    """Write the rows before ``split`` as drop 1 and the rest as drop 2; return writers."""
    def write(i, part):
        w = part.write.format(fmt)
        if fmt == "csv":
            w = w.options(**tables.CSV_OPTIONS)
        w.save(f"{root}/landing/drop-{i}")
    return [lambda: write(1, df.where(split)), lambda: write(2, df.where(~split | split.isNull()))]


def run_phases(drops, once):
    drops[0]()
    once()
    drops[1]()
    once()
    once()  # nothing new


@pytest.fixture(scope="module")
def static_inputs(spark, odd_dir):
    root = fresh(spark, "static")
    history = jobs.write_parquet(jobs._history(spark, odd_dir), f"{root}/h")
    intervals = jobs.write_parquet(rate_intervals(jobs._staged_rates(spark, odd_dir)), f"{root}/iv")
    return history, intervals


def parquet_phases(spark, odd_dir, name):
    raw = tables.raw_transactions(spark, odd_dir)
    root = fresh(spark, name)
    return root, two_drops(raw, root, F.col("landed_at") < F.lit(CUT).cast("timestamp"))


def test_only_rates_of_a_batch_are_sent_to_its_tasks(spark, odd_dir, static_inputs, monkeypatch):
    history, intervals = static_inputs
    raw = tables.raw_transactions(spark, odd_dir)
    day = raw.where("status = 'completed'").selectExpr("date(min(created_at))").first()[0]
    batch, sent, join = raw.where(F.col("created_at").cast("date") == day), [], sj.asof_join_intervals
    monkeypatch.setattr(sj, "asof_join_intervals", lambda tx, rates, **more: sent.append(rates) or join(tx, rates, **more))
    rows = sj.enrich_completed(batch, history, intervals, ("broadcast", "broadcast"))
    assert sent[0].select("hour_micros").distinct().count() <= 24 < intervals.select("hour_micros").distinct().count()
    want = jobs.completed_fact(spark, odd_dir).where(F.col("transaction_date").cast("date") == day)
    assert Counter(rows.collect()) == Counter(want.collect())
