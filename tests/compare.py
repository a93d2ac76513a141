"""Multiset comparison of Spark results with DuckDB expected SQL."""

from __future__ import annotations

import collections
import datetime
import decimal
import json
import math

import duckdb

INPUT_TABLES = [
    "visit_actions", "user_profiles", "product_catalog",
    "start_log_lines", "event_log_lines", "log_feed",
]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in INPUT_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _parsed(text):
    if text is None:
        return None
    return _norm(json.loads(text))


def rows_of(records, columns: list[str], parsed: list[str]) -> collections.Counter:
    idx = [columns.index(c) for c in parsed]
    out = collections.Counter()
    for r in records:
        r = list(r)
        for i in idx:
            r[i] = ("json", _parsed(r[i]))
        out[tuple(_norm(v) for v in r)] += 1
    return out


def assert_same(spark_df, con, sql: str, parsed: list[str] | None = None) -> None:
    parsed = parsed or []
    columns = spark_df.columns
    got = rows_of(spark_df.collect(), columns, parsed)
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    assert want_cols == columns, (want_cols, columns)
    want = rows_of(cur.fetchall(), columns, parsed)
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    assert got == want, f"extra={extra} missing={missing}"
