"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["web_requests", "request_messages", "request_lines", "flag_writes", "hash_writes", "ip_reviews"]


def duckdb_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        # Spark returns naive datetimes in the local zone, DuckDB aware ones;
        # both map to the same instant through timestamp().
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, bool):
        return ("b", v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(spark_counter: Counter, duck_counter: Counter, limit: int = 5) -> str:
    extra = spark_counter - duck_counter
    missing = duck_counter - spark_counter
    if not extra and not missing:
        return ""
    return (f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:limit]}; "
            f"{sum(missing.values())} rows only in DuckDB, e.g. {list(missing)[:limit]}")
