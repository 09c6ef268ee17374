"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

RAW = (
    "products order_headers order_details stock_moves persons accounts payments trips bookings "
    "publishers titles class_records account_balances trip_capacities"
).split()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def canon(v):
    """A comparable form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, Decimal):
        return f"{v:.6f}"
    if isinstance(v, float):
        return f"{v:.6f}"
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return f"{v:.6f}"
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def rows_of_spark(df):
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((tuple(canon(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql, columns=True):
    expected_cols = [d[0] for d in con.execute(sql).description]
    if columns:
        assert df.columns == expected_cols, (df.columns, expected_cols)
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
