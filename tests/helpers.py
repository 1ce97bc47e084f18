"""Small-table builders for tests."""

from __future__ import annotations

import datetime as dt

from botsieve.schema import FLAG_WRITES, HASH_WRITES, REQUEST_LINES, REQUEST_MESSAGES, WEB_REQUESTS

UTC = dt.timezone.utc


def ts(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, tz=UTC)


def write_tables(spark, folder: str, **tables) -> str:
    """Write small tables as ``<folder>/<name>.parquet`` and return the folder."""
    schemas = {"web_requests": WEB_REQUESTS, "request_messages": REQUEST_MESSAGES,
               "request_lines": REQUEST_LINES, "flag_writes": FLAG_WRITES, "hash_writes": HASH_WRITES}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def request(ip, event_time, event_type="view", url="https://example.com/post/3000", received=None):
    return (ip, event_time, event_type, url, ts(received if received is not None else event_time + 1))
