"""Helpers for comparing Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import duckdb

TABLES = ("sightings", "zones", "checklists", "taxonomy", "events", "part", "nation")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only spark ({sum((a - b).values())}): {only_a}\nonly oracle ({sum((b - a).values())}): {only_b}"
