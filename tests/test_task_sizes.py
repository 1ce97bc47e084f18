"""What one task holds stays the same however large the tables are."""

import json

import pytest
from helpers import request, ts, write_tables
from pyspark.sql import functions as F

from botsieve.operators import cover, joins, label, parse, windows
from botsieve.plans import streams
from botsieve.sources import tables
from botsieve.streaming import jobs

ROWS = 1000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 50)


def largest_part(df) -> int:
    """Rows in the fullest partition: about 50 when dealt evenly, at least 125 with the session's 8 partitions."""
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def messages(copies: int = 1) -> list[tuple]:
    """Made-up requests of different addresses, each stored ``copies`` times."""
    payload = lambda n: json.dumps({"eventTime": 1000 + n, "eventType": "view", "ip": f"ip{n}", "url": "u"}).encode()
    return [(n % 6, n * copies + c, ts(2000 + n), payload(n)) for n in range(ROWS) for c in range(copies)]


@pytest.mark.parametrize("query", [
    streams.parse_message_stream,
    streams.per_batch_filter,
    streams.shared_timer_filter,
    streams.event_time_filter,
    streams.late_dropping_filter,
    streams.filter_blocklist,
])
def test_micro_batch_is_kept_in_small_parts(spark, scratch, monkeypatch, query):
    base, parts = write_tables(spark, scratch, request_messages=messages()), []

    def watched(parsed, *args):
        parts.append(largest_part(parsed))
        return parse.rows_where(parsed, *args)

    monkeypatch.setattr(jobs, "rows_where", watched)
    query(spark, base)
    assert parts and max(parts) < 100


@pytest.mark.parametrize("query", [
    streams.event_time_filter,
    streams.late_dropping_filter,
    streams.shared_timer_filter,
])
def test_labels_meet_many_corrections_in_small_parts(spark, scratch, monkeypatch, query):
    monkeypatch.setattr(joins, "SHIPPED_ROWS", -1)
    labels = query(spark, write_tables(spark, scratch, request_messages=messages()))
    assert labels.count() == ROWS
    assert largest_part(labels) < 100


def test_shared_blocklist_lookup_does_not_grow_with_its_lifetime(spark, scratch, monkeypatch):
    # Made-up bursts: 20 addresses at once, then one address that keeps the whole list alive for 40 times its time-to-live.
    bursts = [(f"ip{n}", 1000) for n in range(20)] + [("last", 1000 + 590 * k) for k in range(40)]
    payload = lambda ip, t: json.dumps({"eventTime": t, "eventType": "view", "ip": ip, "url": "u"}).encode()
    records = [(0, 21 * n + k, ts(t), payload(ip, t)) for n, (ip, t) in enumerate(bursts) for k in range(21)]
    base, sizes = write_tables(spark, scratch, request_messages=records), []

    def counted(lookup, *args):
        sizes.append(lookup.count())
        return joins.broadcast_if_small(lookup, *args)

    for module in (cover, label, jobs):
        monkeypatch.setattr(module, "broadcast_if_small", counted, raising=False)
    assert streams.shared_timer_filter(spark, base).where("is_bot").count() == len(records)
    assert 0 < max(sizes) < 100


@pytest.mark.parametrize("query", [streams.per_batch_filter, streams.shared_timer_filter])
def test_new_records_are_counted_without_a_shuffle_by_arrival(spark, scratch, monkeypatch, capsys, query):
    base, plans, detect = write_tables(spark, scratch, request_messages=messages()), [], windows.detect_per_batch

    def watched(rows, *args):
        capsys.readouterr()
        rows.explain()
        plans.append(capsys.readouterr().out)
        return detect(rows, *args)

    monkeypatch.setattr(windows, "detect_per_batch", watched)
    assert query(spark, base).count() == ROWS
    assert plans and "Scan parquet" in plans[0].replace("FileScan", "Scan") and "hashpartitioning" not in plans[0]


def test_rows_stay_in_place_when_joined_with_a_small_lookup(spark):
    rows = spark.range(ROWS).withColumn("part", F.spark_partition_id())
    joined = joins.join_lookup(rows, spark.range(0, ROWS, 2).withColumn("even", F.lit(True)), ["id"])
    assert joined.where("even").count() == ROWS / 2
    assert joined.where(F.col("part") != F.spark_partition_id()).isEmpty()


def test_windows_of_several_sizes_are_counted_in_small_parts(spark, scratch):
    rows = [request(f"ip{n}", 1000 + n) for n in range(ROWS)]
    counts = windows.window_counts_by_size(tables.read_table(spark, write_tables(spark, scratch, web_requests=rows), "web_requests"), (10, 15))
    assert counts.agg(F.sum("requests")).first()[0] == 2 * ROWS
    assert largest_part(counts) < 2 * 100


def test_anchored_windows_are_counted_in_small_parts(spark, scratch):
    rows = [request(f"ip{n}", 1000 + n) for n in range(ROWS)]
    counts = windows.anchored_window_counts(tables.read_table(spark, write_tables(spark, scratch, web_requests=rows), "web_requests"))
    assert counts.count() == ROWS
    assert largest_part(counts) < 100
