"""Round trips through files, named tables and views."""

import datetime as dt
import uuid
from collections import Counter

import pytest

from ledgerlake import schemas
from ledgerlake.plans import jobs
from ledgerlake.session import shared_root, table_dir
from ledgerlake.sources import tables


def fresh(spark, name):
    return f"{shared_root(spark)}/tests/{name}/{uuid.uuid4().hex}"


def test_csv_export_reads_back_the_same_candles(spark, odd_dir):
    back = jobs.candles_csv_export(spark, odd_dir)
    assert back.columns == schemas.RATE_CANDLES.fieldNames()
    assert Counter(back.collect()) == Counter(tables.rate_candles(spark, odd_dir).collect())


def test_csv_keeps_awkward_text(spark):
    # Made-up values with padding, tabs, quotes, commas, an empty string and NULLs.
    rows = [("A B ", " x\t", 'say "hi", ok', "", None, dt.datetime(2024, 1, 1, 0, 0, 0, 123456))]
    schema = "a string, b string, c string, d string, e string, t timestamp"
    df = spark.createDataFrame(rows, schema)
    path = fresh(spark, "csv")
    df.write.options(**tables.CSV_OPTIONS).csv(path)
    back = tables.scan_csv(spark, path, df.schema)
    assert back.collect() == df.collect()


@pytest.mark.parametrize("job,name,read", [
    (jobs.raw_transactions_batch_load, "raw_transactions", tables.raw_transactions),
    (jobs.raw_users_batch_load, "raw_users", tables.user_extracts),
    (jobs.external_rates_table, "combine_raw_rates", tables.rate_candles)])
def test_loading_twice_leaves_one_copy(spark, small_dir, job, name, read):
    job(spark, small_dir)
    want = Counter(read(spark, small_dir).collect())
    assert Counter(job(spark, small_dir).collect()) == want
    assert Counter(spark.table(name).collect()) == want
    assert spark.read.parquet(table_dir(spark, name)).count() == sum(want.values())


def test_published_views_reflect_staging(spark, small_dir):
    out = jobs.published_views(spark, small_dir)
    assert Counter(out.collect()) == Counter(jobs.staged_transactions(spark, small_dir).collect())
    for view in ["stg_users", "stg_transactions", "stg_rates", "int_transactions_enriched"]:
        assert spark.catalog.tableExists(view)
    assert spark.table("int_transactions_enriched").count() == out.count()
