"""Streaming jobs: results equal the table jobs whatever the batching, and a
restart or a retried batch adds no duplicate rows."""

import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from botsieve.config import DetectionParams
from botsieve.operators.label import label_asof
from botsieve.plans import streams
from botsieve.schema import REQUEST_MESSAGES
from botsieve.streaming import jobs as J
from botsieve.streaming.event_filter import FilterStore, blocklist, labelled_requests
from compare import diff, spark_rows
from helpers import ts, write_tables

PARAMS = DetectionParams()


def split_feed(spark, base, folder, table, order, pieces):
    """Copy ``table`` into ``pieces`` files of ``folder``, in ``order``, oldest first."""
    df = spark.read.parquet(f"{base}/{table}.parquet")
    chunked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(*order)))
    os.makedirs(f"{folder}/{table}.parquet")
    paths = []
    for i in range(1, pieces + 1):
        tmp = f"{folder}/_tmp{i}"
        chunked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(tmp)
        part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        dst = f"{folder}/{table}.parquet/piece-{i:03d}.parquet"
        paths.append((f"{tmp}/{part}", dst))
    return paths


def publish(paths, upto):
    for i, (src, dst) in enumerate(paths[:upto]):
        if not os.path.exists(dst):
            os.rename(src, dst)
            os.utime(dst, (1_000_000 + i, 1_000_000 + i))


def test_retried_batch_replaces_itself(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    paths = J.StreamPaths(f"{scratch}/retry")
    batch = spark.read.parquet(f"{base}/request_messages.parquet")
    J._event_time_batch(batch, 0, paths, PARAMS)
    first = spark_rows(J.labelled_report(spark, paths.root))
    J._event_time_batch(batch, 0, paths, PARAMS)
    assert spark_rows(J.labelled_report(spark, paths.root)) == first
    stored = spark.read.parquet(paths.table("report"))
    assert stored.count() == stored.select("topic_partition", "msg_offset").distinct().count()


def test_live_registry_labels_use_writes_before_arrival(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    J.start_live_registry_labeller(spark, base, f"{scratch}/live").awaitTermination()
    got = J.live_labels(spark, f"{scratch}/live")
    requests = spark.read.parquet(f"{base}/web_requests.parquet")
    assert got.count() == requests.count()
    writes = [(r.ip, int(r.written_at.timestamp())) for r in spark.read.parquet(f"{base}/flag_writes.parquet").collect()]
    for r in got.collect():
        a = int(r.received_at.timestamp() // 1)
        assert r.is_bot == any(ip == r.ip and f <= a < f + 600 for ip, f in writes)


def spool_stream_via_table(spark, base):
    from botsieve.plans import streams
    return streams.spool_ingest_stream(spark, base)


def test_window_counter_watermark_and_update_mode(spark, scratch):
    from botsieve.schema import WEB_REQUESTS
    from helpers import request

    feed = f"{scratch}/feed/web_requests.parquet"
    os.makedirs(feed)
    root = f"{scratch}/counter"
    steps = [[100] * 19, [101], [119], [102], [120], [103], [111], [200]]
    want = [[(100, 19)], [(100, 20)], [(110, 1)], [(100, 21)], [(120, 1)], [], [(110, 2)], [(200, 1)]]
    query = None
    try:
        for i, times in enumerate(steps):
            tmp = f"{scratch}/tmp{i}"
            spark.createDataFrame([request("10.0.0.1", t) for t in times], WEB_REQUESTS) \
                .coalesce(1).write.parquet(tmp)
            part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
            os.rename(f"{tmp}/{part}", f"{feed}/step-{i:02d}.parquet")
            if query is None:
                query = J.start_window_counter(spark, f"{scratch}/feed", root, PARAMS,
                                               available_now=False, interval_seconds=1)
            query.processAllAvailable()
    finally:
        if query is not None:
            query.stop()
    updates = J.window_updates(spark, root).collect()
    by_batch = {}
    for r in updates:
        by_batch.setdefault(r.batch, []).append((r.window_start, r.requests))
    emitted = [sorted(v) for _, v in sorted(by_batch.items())]
    assert emitted == [w for w in want if w]


def messages_of(times_by_ip):
    """Made-up broker records: one view for each (address, second)."""
    rows = sorted((t, ip) for ip, times in times_by_ip.items() for t in times)
    return [(0, i, ts(t), (f'{{"eventTime": {t}, "eventType": "view", "ip": "{ip}", '
                           '"url": "https://example.com/post/1"}').encode()) for i, (t, ip) in enumerate(rows)]


def test_racing_labeller_sees_flags_of_earlier_slices(spark, scratch):
    base = write_tables(spark, f"{scratch}/in", request_messages=messages_of({
        "192.0.2.1": [1000] * 25 + [1900, 4000], "192.0.2.2": [1000, 2500, 4000]}))
    got = streams.registry_race_labels(spark, base).collect()
    assert len(got) == 30 and len({r.id for r in got}) == 30
    assert {r.is_bot for r in got if r.ip == "192.0.2.1" and r.event_time > 1000} == {True}
    assert {r.is_bot for r in got if r.ip == "192.0.2.2"} == {False}


def test_late_records_correct_labels_and_the_live_view(spark, scratch):
    """Nineteen requests are no bot's; a late twentieth relabels those at and after it."""
    feed = write_tables(spark, f"{scratch}/in", request_messages=messages_of({
        "192.0.2.1": [1000] * 19 + [1005, 1300], "192.0.2.2": [1001]})[:-2])
    root = f"{scratch}/filter"
    run = lambda: J.start_event_time_filter(spark, feed, root, PARAMS).awaitTermination()
    labels = lambda: sorted((r.event_time, r.is_bot) for r in J.labelled_report(spark, root).collect())
    run()
    assert labels() == [(1000, False)] * 19 + [(1001, False)]
    assert blocklist(spark, FilterStore(root), 1005).count() == 0
    late = [(1, i, when, body) for i, (_, _, when, body) in enumerate(messages_of({"192.0.2.1": [1005, 1300]}))]
    spark.createDataFrame(late, REQUEST_MESSAGES).coalesce(1).write.mode("append").parquet(f"{feed}/request_messages.parquet")
    run()
    assert labels() == [(1000, False)] * 19 + [(1001, False), (1005, True), (1300, True)]
    earlier = [(2, 0, when, body) for _, _, when, body in messages_of({"192.0.2.1": [1000]})]
    spark.createDataFrame(earlier, REQUEST_MESSAGES).coalesce(1).write.mode("append").parquet(f"{feed}/request_messages.parquet")
    run()
    assert labels() == [(1000, True)] * 20 + [(1001, False), (1005, True), (1300, True)]
    live = lambda *clock: [tuple(r) for r in blocklist(spark, FilterStore(root), *clock).collect()]
    assert live(999) == [] and live(1605) == []
    assert live(1000) == live(1004) == [("192.0.2.1", 1000, 1010, 20, 0, 20, 1000, 1600)]
    assert live() == live(1604) == [("192.0.2.1", 1000, 1010, 21, 0, 21, 1005, 1605)]


def test_traffic_without_bots_gives_no_corrections(spark, scratch):
    store = FilterStore(f"{scratch}/filter")
    quiet = messages_of({f"192.0.2.{k}": range(1000, 1600, 35) for k in range(8)})
    for number in range(3):
        J._event_time_batch(spark.createDataFrame(quiet[number::3], REQUEST_MESSAGES), number, J.StreamPaths(store.root), PARAMS)
    assert {r.kind for r in store.read_report(spark).select("kind").collect()} == {"first"}
    assert blocklist(spark, store).count() == 0


def test_blocklist_at_any_clock_agrees_with_labels(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    J.start_event_time_filter(spark, base, f"{scratch}/filter", PARAMS).awaitTermination()
    store = FilterStore(f"{scratch}/filter")
    report = [(r.ip, r.event_time, r.event_type, r.is_bot) for r in labelled_requests(spark, store).collect()]
    flagged = sorted(t for _, t, _, bot in report if bot)
    for clock in (None, flagged[0], flagged[len(flagged) // 2], flagged[-1] + 599):
        listed = {r.ip: r for r in blocklist(spark, store, clock).collect()}
        clock = clock or max(r.last_write for r in listed.values())
        assert {ip for ip, t, _, bot in report if t == clock and bot} == {ip for ip, t, _, _ in report if t == clock} & set(listed)
        for r in listed.values():
            own = [kind for ip, t, kind, _ in report if ip == r.ip and r.window_start <= t <= min(clock, r.window_end - 1)]
            assert (r.requests, r.clicks, r.transitions) == (len(own), own.count("click"), len(own) - own.count("click"))
            assert clock < r.expires_at == r.last_write + 600 and r.requests >= 20


def shared_timer_labels(records):
    """(ip, event second, broker second) records labelled by the rule itself."""
    batches = {}
    for i, (ip, t, b) in enumerate(records):
        batches.setdefault(b // 10, []).append((i, ip, t))
    listed, last, labels = set(), None, {}
    for batch, rows in sorted(batches.items()):
        start = min(t for _, _, t in rows)
        buckets = Counter((ip, (t - start) // 10) for _, ip, t in rows)
        flagged = {ip for (ip, _), n in buckets.items() if n > 20}
        if last is not None and batch - last >= 60:
            listed = set()
        if flagged:
            listed, last = listed | flagged, batch
        labels |= {i: ip in listed for i, ip, _ in rows}
    return labels


@pytest.mark.parametrize("order", [0, 1, 2])
def test_shared_timer_does_not_depend_on_batching(spark, scratch, order):
    """Late flags join runs, and a late early event takes a flag back; a retry changes nothing."""
    burst = lambda ip, at: [(ip, at, at + 1)] * 21
    records = burst("a", 1000) + burst("b", 1500) + burst("c", 2050) + [("a", t, t + 1) for t in range(1005, 3500, 95)]
    records += burst("d", 5000) + [("d", 5100, 5101)] + burst("a", 8000) + [("e", t, t + 1) for t in (1001, 5101, 8001)]
    # The batch of 12000 holds 21 requests in two buckets once the late record of 11991 is known.
    records += [("f", 12000 + k % 5, 12005) for k in range(21)] + [("g", 11997, 12003), ("f", 12100, 12101)]
    rows = [(0, i, ts(b), f'{{"eventTime": {t}, "eventType": "view", "ip": "{ip}", "url": "https://example.com/post/1"}}'.encode())
            for i, (ip, t, b) in enumerate(records)]
    feeds = [[rows], [rows[::3], rows[1::3], rows[2::3]], [rows[60:-2] + rows[-1:], rows[:25], rows[25:60] + rows[-2:-1]]][order]
    paths = J.StreamPaths(f"{scratch}/filter")
    for number, feed in enumerate(feeds):
        J._shared_timer_batch(spark.createDataFrame(feed, REQUEST_MESSAGES), number, paths, PARAMS)
    J._shared_timer_batch(spark.createDataFrame(feeds[-1], REQUEST_MESSAGES), len(feeds) - 1, paths, PARAMS)
    found = J.labelled_report(spark, paths.root).collect()
    assert {r.msg_offset: r.is_bot for r in found} == shared_timer_labels(records) and len(found) == len(records)
