"""Bad clocks, the shared timer, and what counts as a copy, with results worked out in plain Python."""

import json
import os
import shutil
from collections import Counter, defaultdict

import pytest
from botsieve.operators import label as L
from botsieve.operators import parse as P
from botsieve.plans import detection
from botsieve.schema import REQUEST_MESSAGES, WEB_REQUESTS
from helpers import request, ts, write_tables

T0 = 1_700_000_000
A, B = "192.0.2.1", "192.0.2.2"


def as_of_labels(rows):
    """rows: (offset, ip, event time). True if the IP had its 20th request of a window less than 600 s before."""
    windows, qualified = defaultdict(list), defaultdict(set)
    for _, ip, time in rows:
        windows[ip, time // 10].append(time)
    for (ip, _), times in windows.items():
        qualified[ip] |= {t for t in times if sum(u <= t for u in times) >= 20}
    return {offset: any(q <= time < q + 600 for q in qualified[ip]) for offset, ip, time in rows}


def test_shared_timer_keeps_or_drops_the_whole_list(spark):
    flag = lambda ip, batch: [(ip, batch)] * 21
    rows = flag(A, 10) + [(A, 9), (A, 11), (B, 68), (A, 128), (A, 129)] + flag(B, 69) + flag(B, 189) + [(A, 190), (B, 190)]
    rows += [r for k in range(249, 3000, 59) for r in flag(B, k)] + [(B, 1500), (A, 1501)] + flag(A, 2000) + [(A, 2001), (A, 1999)]
    listed, last, want = set(), None, Counter()
    for batch in sorted({b for _, b in rows}):
        if last is not None and batch - last >= 60:
            listed = set()
        counts = Counter(ip for ip, b in rows if b == batch)
        if new := {ip for ip, n in counts.items() if n > 20}:
            listed, last = listed | new, batch
        for ip, n in counts.items():
            want[ip, batch, ip in listed] += n
    df = spark.createDataFrame([request(ip, 10 * b + 1, received=10 * b + 5) for ip, b in rows], WEB_REQUESTS)
    found = L.label_replay_shared(df).collect()
    assert Counter((r.ip, r.batch_id, r.is_bot) for r in found) == want


@pytest.mark.parametrize("number,reason", [
    ("1" * 46, "time_range"), ("12345678901234567890", "time_range"), ("-1", "time_range"), ("12345678901234567890.0", "bad_type"),
    ("5.0", "bad_type"), ("1e3", "bad_type"), ("1e400", None), ("7", "valid"),
])
def test_times_are_judged_as_written(spark, number, reason):
    payload = f'{{"eventTime": {number}, "eventType": "view", "ip": "{A}", "url": "u"}}'.encode()
    found = P.parsed_messages(spark.createDataFrame([(0, 0, ts(T0), payload)], REQUEST_MESSAGES)).select("p.reason").first()
    assert found.reason == reason or reason is None and found.reason != "valid"


def test_report_ids_survive_a_move_of_the_table(spark, scratch):
    write_tables(spark, f"{scratch}/one", web_requests=[request(A, T0 + k) for k in range(5)])
    shutil.copytree(f"{scratch}/one", f"{scratch}/two")
    ids = [sorted(r.id for r in detection.labelled_report(spark, f"{scratch}/{name}").collect()) for name in ("one", "two")]
    assert ids[0] == ids[1] and len(set(ids[0])) == 5
