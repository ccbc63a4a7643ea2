"""Helpers to compare Spark results with DuckDB reference results as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("raw_transactions", "user_extracts", "rate_candles", "rate_pages")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()))
    if isinstance(v, float):
        return ("num", f"{v:.10g}")
    if isinstance(v, int):
        return ("num", f"{float(v):.10g}") if abs(v) < 2 ** 53 else ("int", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, con, sql, label=""):
    cols_duck = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert spark_df.columns == cols_duck, f"{label}: columns {spark_df.columns} != {cols_duck}"
    got, want = Counter(rows_of_spark(spark_df)), Counter(rows_of_duck(con, sql))
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(want.values())};"
                             f"\n only in Spark: {extra}\n only in SQL: {missing}")
