"""Late data: what was known when, repair of the stored fact, and results that follow their tables."""

import datetime as dt
import uuid
from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.operators import history as hist, marts, rates
from ledgerlake.operators.knowledge import knowledge_history
from ledgerlake.plans import jobs, named_warehouse, repair, views
from ledgerlake.plans.warehouse import build_silver
from ledgerlake.session import shared_root
from ledgerlake.sources import tables


def fresh(spark, name):
    return f"{shared_root(spark)}/tests/{name}/{uuid.uuid4().hex}"


def test_knowledge_history_equals_a_history_per_extract(spark):
    # Made-up states: some arrive long after newer ones, and one is sent again.
    day = dt.date(2024, 1, 1)
    states = [("u1", "L0", 1, 1), ("u1", "L1", 9, 10), ("u1", "L2", 20, 21), ("u1", "L1", 5, 22), ("u1", "L0", 3, 15), ("u1", "L2", 9, 23),
              ("u1", "L0", 30, 31), ("u1", "L1", 25, 40), ("u1", "L2", 27, 35), ("u2", None, 4, 4), ("u2", "L1", 2, 30), ("u2", "L1", 8, 30)]
    rows = [(user, level, None, dt.datetime(2024, 1, 1) + dt.timedelta(days=at), day + dt.timedelta(days=sent)) for user, level, at, sent in states]
    users = spark.createDataFrame(rows, "user_id string, kyc_level string, created_at timestamp, updated_at timestamp, extract_date date")
    known = knowledge_history(users).collect()
    for sent in sorted({row[3] for row in states} | {0, 50}):
        extract = day + dt.timedelta(days=sent)
        then = hist.scd2_from_changes(users.where(F.col("extract_date") <= extract)).collect()
        want = Counter((r.user_id, r.kyc_level, r.valid_from, r.valid_to) for r in then)
        got = Counter((r.user_id, r.kyc_level, r.valid_from, r.valid_to) for r in known
                      if r.known_from <= extract and (r.known_until is None or extract < r.known_until))
        assert got == want, extract


def test_repaired_fact_and_rollups_equal_a_rebuild(spark, odd_dir):
    raw, users, candles = (read(spark, odd_dir) for read in (tables.raw_transactions, tables.user_extracts, tables.rate_candles))
    refetched = rates.decode_candles(rates.fetch_outcomes(tables.rate_pages(spark, odd_dir)))
    done = repair.repair_late_data(raw, users, candles, refetched, fresh(spark, "repair"))
    rebuilt = marts.completed_fact(build_silver(raw, users, repair.replace_candles(candles, refetched)).enriched)
    assert 0 < done.corrections.count() < done.fact.count()
    assert Counter(done.fact.collect()) == Counter(rebuilt.collect())
    for period, rollup in done.rollups.items():
        assert Counter(rollup.collect()) == Counter(marts.volume_rollup(rebuilt, period).collect())


def test_planned_and_stored_hours_cover_the_range_once(spark, odd_dir):
    raw, staged = tables.raw_transactions(spark, odd_dir), jobs.staged_rates(spark, odd_dir)
    span = rates.hourly_time_range(raw).first()
    hours = range(span.start_ms, span.end_ms + 1, 3_600_000)
    planned = Counter()
    for page in rates.plan_refetch(rates.trading_pairs(raw), rates.hourly_time_range(raw), staged, limit=7).collect():
        assert 1 <= page.n_hours <= 7
        planned.update((page.symbol, at) for at in range(page.page_start_ms, page.page_end_ms + 1, 3_600_000))
    stored = {(r.symbol, r.at) for r in staged.select("symbol", F.unix_millis("open_time").alias("at")).collect()}
    pairs = [r.symbol for r in rates.trading_pairs(raw).collect()]
    assert planned == Counter((symbol, at) for symbol in pairs for at in hours if (symbol, at) not in stored)


def test_views_show_rows_appended_later(spark, odd_dir):
    # A folder with a character that needs quoting, filled twice.
    folder = fresh(spark, "views-a b")
    for name in ("raw_transactions", "user_extracts", "rate_candles"):
        tables.read_raw(spark, odd_dir, name).write.parquet(tables.table_path(folder, name))
    views.publish_views(spark, *[views.parquet_relation(folder, name) for name in ("raw_transactions", "user_extracts", "rate_candles")])
    first = spark.table("stg_transactions").count()
    enriched = Counter(spark.table("int_transactions_enriched").collect())
    assert enriched == Counter(jobs.enriched_transactions(spark, odd_dir).collect())
    for read, view in ((jobs.staged_users, "stg_users"), (jobs.staged_rates, "stg_rates"), (jobs.kyc_history_backfill, "kyc_history")):
        assert Counter(spark.table(view).collect()) == Counter(read(spark, odd_dir).collect())
    tables.raw_transactions(spark, odd_dir).write.mode("append").parquet(tables.table_path(folder, "raw_transactions"))
    assert spark.table("stg_transactions").count() == 2 * first == spark.table("int_transactions_enriched").count()


def test_named_tables_are_replaced(spark, odd_dir):
    again = [Counter(jobs.named_warehouse_run(spark, odd_dir).collect()) for _ in range(2)]
    assert again[0] == again[1] and again[0]
    users, candles = tables.user_extracts(spark, odd_dir), tables.rate_candles(spark, odd_dir)
    named_warehouse.load_raw_tables(tables.raw_transactions(spark, odd_dir).where("status = 'completed'").limit(3), users, candles)
    named_warehouse.build_named_tables(spark)
    assert spark.table("fact_transactions").count() == spark.sql("SELECT sum(num_transactions) FROM agg_transactions_daily").first()[0] <= 3
