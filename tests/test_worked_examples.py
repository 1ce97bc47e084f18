"""Reports over one small set of tables, with every expected row worked out by hand.

One address sends 21 requests in the window from 1000 to 1010, the twentieth
at 1003, and one at 900 that arrives late. An IPv6 address appears in two
spellings, once with an invalid time.
"""

import tempfile

import pytest

from botsieve.plans import detection as D
from botsieve.plans import registry, traffic
from helpers import request, ts, write_tables

BUSY, SIX, SIX_UPPER, ABSENT = "192.0.2.1", "2001:db8::1", "2001:DB8::1", "203.0.113.9"


@pytest.fixture(scope="module")
def base(spark):
    folder = write_tables(
        spark, tempfile.mkdtemp(prefix="run-"),
        web_requests=[request(BUSY, 1000)] * 19 + [
            request(BUSY, 1003, "Click"), request(BUSY, 1009, "click", None),
            request(BUSY, 900, url="https://example.com/", received=2000),
            request(SIX, 1000, None), request(SIX, -5), request(SIX_UPPER, 989, received=1010)],
        flag_writes=[(BUSY, None, 0, 20, 20, ts(1000.5)), (BUSY, None, 0, 20, 20, ts(1000)), (SIX, None, 0, 30, 30, ts(1100))],
        hash_writes=[(SIX_UPPER, "", ts(300)), (BUSY, "", ts(1000)), ("2001", "", ts(1010))],
        request_messages=[(0, 5, ts(7), None), (0, 9, ts(3), b"x"), (1, 0, ts(4), b"")])
    spark.createDataFrame(
        [(BUSY, True, ts(5)), (BUSY, False, ts(6)), (BUSY, True, ts(6)), (SIX, False, ts(5)), (ABSENT, True, ts(5))],
        "ip STRING, is_bot BOOLEAN, reviewed_at TIMESTAMP").write.parquet(f"{folder}/ip_reviews.parquet")
    return folder


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def test_flag_log_and_latency(spark, base):
    assert rows(D.flag_log(spark, base)) == [(BUSY, 1000, 1010, 21, 1, 20, 1003, 1009, 1609)]
    assert rows(D.first_flag_latency(spark, base)) == [(BUSY, 900, 1003, 103, 20)]


def test_window_grid(spark, base):
    assert rows(D.window_threshold_grid(spark, base)) == [
        (size, threshold, n, n) for size in (5, 10, 30, 60) for threshold, n in ((10, 1), (20, 1), (50, 0), (100, 0))]


def test_analysts_verdicts(spark, base):
    assert rows(D.review_agreement(spark, base)) == [
        (BUSY, True, 3, 22, 1, "caught"), (SIX, False, 1, 1, 0, "clear"), (ABSENT, True, 1, 0, 0, "missed")]
    assert rows(D.threshold_sweep(spark, base)) == (
        [(1, 3, 1, 1, 1)] + [(k, 1, 1, 0, 1) for k in range(2, 22)] + [(k, 0, 0, 0, 2) for k in range(22, 101)])
    best = D.fit_request_threshold(spark, base).first()
    assert (best.threshold, best.precision, best.recall) == (2, 1.0, 0.5)


def test_labels_by_list(spark, base):
    labelled = lambda df: {(r.ip, r.is_bot): r["count"] for r in df.groupBy("ip", "is_bot").count().collect()}
    assert labelled(D.ever_flagged_labels(spark, base)) == {(BUSY, True): 22, (SIX, False): 1, (SIX_UPPER, False): 1}
    assert labelled(D.snapshot_labels(spark, base)) == {(BUSY, True): 22, (SIX, True): 2, (SIX_UPPER, False): 1}
    assert labelled(D.hash_registry_labels(spark, base)) == {(BUSY, True): 22, (SIX, False): 2, (SIX_UPPER, False): 1}


def test_policy_totals(spark, base):
    """The late request arrives after every timer has run out, so both replays leave it unlabelled."""
    totals = {r.policy: (r["rows"], r.bot_rows, r.bot_ips) for r in D.label_policy_totals(spark, base).collect()}
    assert totals == {"label_snapshot": (25, 24, 2), "label_by_hash_registry": (25, 22, 1), "label_ever_flagged": (24, 22, 1),
                      "label_asof": (24, 2, 1), "label_replay": (24, 0, 0), "label_replay_shared_ttl": (24, 0, 0)}


def test_registry_size(spark, base):
    live = [1, 1] + [2] * 8 + [1, 1, 0]
    writes = [2, 0, 1] + [0] * 10
    assert rows(registry.registry_size_series(spark, base)) == [
        (1020 + 60 * i, n, w) for i, (n, w) in enumerate(zip(live, writes, strict=True))]


def test_lateness(spark, base):
    """A row that arrives at the same instant does not advance the watermark."""
    assert rows(traffic.watermark_late_rows(spark, base), "ip", "event_time", "window_end", "watermark") == [
        (BUSY, 900, 910, 999), (SIX_UPPER, 989, 990, 993)]
    assert rows(traffic.late_arrival_profile(spark, base)) == [
        ("0-2s", 22, 2, 1.0), ("10-60min", 1, 1, 1100.0), ("10-60s", 1, 1, 21.0)]


def test_traffic_per_address(spark, base):
    assert rows(traffic.ip_traffic_profile(spark, base)) == [
        (BUSY, 22, 1, 21, 2, 900, 1009, 2, 21), (SIX_UPPER, 1, 0, 1, 1, 989, 989, 1, 1), (SIX, 1, 0, 1, 1, 1000, 1000, 1, 1)]
    assert rows(traffic.hot_key_report(spark, base)) == [
        (BUSY, 22, 22 / 25, 4), (SIX_UPPER, 1, 1 / 25, 1), (SIX, 2, 2 / 25, 2)]
    assert rows(traffic.ip_case_variants(spark, base)) == [("2001:db8::1", 2, 3)]
