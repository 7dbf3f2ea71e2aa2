"""Helpers to compare Spark results with DuckDB or pandas results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from ledgerwise.sources.schema import ALL_TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return str(decimal.Decimal(v).normalize()) if decimal.Decimal(v) != 0 else "0"
    if isinstance(v, float):
        return repr(round(v, 9))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return str(v)


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck(path: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*ALL_TABLES, "instant_transfers"):
        f = os.path.join(path, f"{t}.parquet")
        if os.path.exists(f):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{f}')")
    return con


def rows_of_duck(con, sql: str):
    out = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in out), key=repr)
