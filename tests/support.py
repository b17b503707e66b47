"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import inspect
from collections import Counter

import duckdb

from supplylens import jobs, streaming
from supplylens.sources import RAW_COLUMNS, raw_path

CHECK_AS_OF = "2024-12-31"


def normalize(value):
    """A comparable form of one value: numbers rounded to 6 places, dates and times as ISO text."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (decimal.Decimal, float)):
        return round(float(value), 6)
    if isinstance(value, int):
        return float(value)
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return value


def normalized_rows(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_rows(source_dir: str, sql: str):
    """Run ``sql`` in DuckDB over the raw feeds of ``source_dir`` registered as views."""
    con = duckdb.connect()
    for name in RAW_COLUMNS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{raw_path(source_dir, name)}')")
    result = con.execute(sql)
    columns = [c[0] for c in result.description]
    return columns, result.fetchall()


def run_job(spark, name: str, source_dir: str):
    """Run the library job of that name on ``source_dir``, at the checks' reporting date if it takes one."""
    fn = getattr(jobs, name, None) or getattr(streaming, name)
    if "as_of" in inspect.signature(fn).parameters:
        return fn(spark, source_dir, as_of=CHECK_AS_OF)
    return fn(spark, source_dir)


def differences(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing {len(list((expected - actual).elements()))}: {missing}\nextra {len(list((actual - expected).elements()))}: {extra}"
