"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "audit_log",
    "users",
    "user_details",
    "registration_requests",
    "token_requests",
    "token_attempts",
    "login_attempts",
    "logout_requests",
    "timed_logins",
    "issued_tokens",
    "account_commands",
    "log_export_lines",
]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)):
        try:
            return int(v) if float(v).is_integer() else round(float(v), 6)
        except (TypeError, ValueError):
            return str(v)
    return v


def rows_of_spark(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql):
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5):
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return only_a, only_b
