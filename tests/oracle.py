"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ["locations", "raw_weather_actual", "raw_weather_forecast", "actual_payloads", "forecast_payloads",
          "landed_files"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(records, places=6):
    return sorted(repr(tuple(_norm(x, places) for x in r)) for r in records)


def assert_matches(df, sql: str, folder: str, places: int = 6):
    con = duck(folder)
    result = con.execute(sql)
    columns = [c[0] for c in result.description]
    expected = rows_of(result.fetchall(), places)
    actual = rows_of(df.collect(), places)
    assert df.columns == columns
    assert len(actual) == len(expected)
    missing = sorted(set(expected) - set(actual))[:3]
    extra = sorted(set(actual) - set(expected))[:3]
    assert actual == expected, f"missing {missing} extra {extra}"
