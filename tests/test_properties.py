"""Labelling rules against plain-Python statements of them, on random inputs,
and independence from how the input is partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from botsieve.config import DetectionParams
from botsieve.operators import label as L
from botsieve.operators import windows as Wn
from botsieve.schema import WEB_REQUESTS
from helpers import request

PARAMS = DetectionParams(threshold=3, window_seconds=10, ttl_seconds=30, batch_seconds=5)
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "B"]), st.integers(0, 120), st.integers(0, 15)),
    min_size=1, max_size=45)


def asof_expected(rows, p):
    """Per row: does its IP have a qualifying row q with q <= t < q + ttl?"""
    qualifying = []
    for ip, t, _ in rows:
        w = t - t % p.window_seconds
        running = sum(1 for ip2, t2, _ in rows if ip2 == ip and w <= t2 <= t)
        if running >= p.threshold:
            qualifying.append((ip, t))
    return [any(q_ip == ip and q <= t < q + p.ttl_seconds for q_ip, q in qualifying) for ip, t, _ in rows]


def replay_expected(rows, p):
    """Per row: was its IP flagged in its arrival batch or within ttl batches before?"""
    batch = [(t + lag) // p.batch_seconds for _, t, lag in rows]
    origin = {}
    for (ip, t, _), b in zip(rows, batch):
        origin[b] = min(origin.get(b, t), t)
    counts = {}
    for (ip, t, _), b in zip(rows, batch):
        key = (b, ip, (t - origin[b]) // p.window_seconds)
        counts[key] = counts.get(key, 0) + 1
    flagged = {(ip, b) for (b, ip, _), n in counts.items() if n > p.threshold}
    return [any((ip, f) in flagged for f in range(b - p.ttl_batches + 1, b + 1))
            for (ip, t, _), b in zip(rows, batch)]


def frame(spark, rows, partitions=1):
    data = [request(ip, 1000 + t, received=1000 + t + lag) for ip, t, lag in rows]
    return spark.createDataFrame(data, WEB_REQUESTS).repartition(partitions)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, partitions=st.integers(1, 5))
def test_asof_and_replay_labels(spark, rows, partitions):
    shifted = [(ip, 1000 + t, lag) for ip, t, lag in rows]
    df = frame(spark, rows, partitions)
    got_asof = sorted((r.ip, r.event_time, r.is_bot) for r in L.label_asof(df, PARAMS).collect())
    want_asof = sorted((ip, t, bot) for (ip, t, _), bot in zip(shifted, asof_expected(shifted, PARAMS)))
    assert got_asof == want_asof
    got_replay = sorted((r.ip, r.event_time, r.is_bot) for r in L.label_replay(df, PARAMS).collect())
    want_replay = sorted((ip, t, bot) for (ip, t, _), bot in zip(shifted, replay_expected(shifted, PARAMS)))
    assert got_replay == want_replay


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_counts_do_not_depend_on_partitioning(spark, rows):
    one = sorted(map(tuple, Wn.anchored_window_counts(frame(spark, rows, 1), PARAMS).collect()))
    many = sorted(map(tuple, Wn.anchored_window_counts(frame(spark, rows, 4), PARAMS).collect()))
    assert one == many
    assert all(r[4] == r[5] + r[6] for r in one)
