"""Compare a Spark result with rows from independent DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

LANDED = ("sensor_readings", "event_docs", "courier_event_docs", "session_docs", "ticket_docs", "route_docs",
          "review_docs", "pet_docs", "food_docs", "roster_docs")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LANDED:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Row):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    got = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in got), key=_key)


def assert_same(df, con, sql: str) -> None:
    expected = sql_rows(con, sql, df.columns)
    actual = rows_of(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)
