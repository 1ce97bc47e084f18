"""Reader visits and the repair of stored labels, against plain versions of their rules."""

import random
from collections import defaultdict

import pytest

from botsieve.operators.runs import run_starts
from botsieve.operators.visits import reader_visits
from botsieve.schema import WEB_REQUESTS
from helpers import request


@pytest.mark.parametrize("span", [7, 100, 86_400])
def test_runs_stay_whole_across_slices(spark, span):
    draw = random.Random(span)
    times = [(k, draw.randrange(3000)) for k in ("a", "b", None) for _ in range(60)] + [("c", 5), ("c", 5), (None, None)]
    want = {}
    for key in ("a", "b", "c", None):
        start = last = None
        for t in sorted({t for k, t in times if k == key and t is not None}):
            start = t if last is None or t - last >= 50 else start
            want[key, t], last = start, t
    found = run_starts(spark.createDataFrame(times, "k string, t long"), ["k"], "t", 50, span).collect()
    assert {(r.k, r.t): r.run_start for r in found} == want and len(found) == len(want)


def test_visits_without_bot_traffic(spark):
    url = "https://example.com/post/"
    rows = [request("reader", t, kind, page) for t, kind, page in [
        (0, "click", url + "1"), (0, "click", url + "1"), (1799, "view", None), (3599, "Click", url + "1"), (5399, "view", url + "2"), (7198, None, url + "3")]]
    rows += [request("bot", t) for t in [100] * 20 + [699, 700, 90]] + [request("late", -1), request("late", 253402300800, received=5)]
    found = sorted(tuple(r) for r in reader_visits(spark.createDataFrame(rows, WEB_REQUESTS), span=1000).collect())
    assert found == [("bot", 90, 700, 2, 0, 1), ("reader", 0, 1799, 3, 2, 1), ("reader", 3599, 3599, 1, 0, 1), ("reader", 5399, 7198, 2, 0, 2)]


def exposure(records):
    """For each record, the least broker time at which its label is true, by the rule itself."""
    seen, exposed = [], [None] * len(records)
    for x in sorted({b for _, _, b in records}):
        seen = [(ip, t) for ip, t, b in records if b <= x]
        windows = defaultdict(list)
        for ip, t in seen:
            windows[ip, t // 10].append(t)
        qualified = {(ip, q) for (ip, _), own in windows.items() for q in own if sum(t <= q for t in own) >= 20}
        for i, (ip, t, _) in enumerate(records):
            if exposed[i] is None and any(a == ip and q <= t < q + 600 for a, q in qualified):
                exposed[i] = x
    return exposed
