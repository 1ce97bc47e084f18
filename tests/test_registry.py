"""Registry expiry under per-IP and shared timers, and merge properties."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from botsieve.operators import registry as R
from botsieve.operators.runs import run_starts
from botsieve.schema import FLAG_WRITES, HASH_WRITES
from helpers import ts

A, B = "10.0.0.1", "10.0.0.2"


def summary(ip, n=25):
    return f"{{ip: {ip}, clickRate: {n}, transitionsRate: 0, requestsCount: {n}}}"


@pytest.mark.parametrize("clock,per_ip,shared", [
    (599, {A, B}, {A, B}),
    (600, {B}, {A, B}),
    (1100, set(), set()),
])
def test_expiry_by_timer_kind(spark, clock, per_ip, shared):
    flags = spark.createDataFrame([
        (A, "{1970-01-01 00:00:00, 1970-01-01 00:00:10}", 0, 25, 25, ts(0)),
        (B, "{1970-01-01 00:08:20, 1970-01-01 00:08:30}", 0, 25, 25, ts(500)),
    ], FLAG_WRITES)
    hashes = spark.createDataFrame([(A, summary(A), ts(0)), (B, summary(B), ts(500))], HASH_WRITES)
    assert {r.ip for r in R.live_per_ip(flags, clock).collect()} == per_ip
    assert {r.field for r in R.live_shared(hashes, clock).collect()} == shared


def test_merge_latest_write_wins_and_ignores_order(spark):
    rows = [
        (A, "{2026-05-04 00:02:30, 2026-05-04 00:02:40}", 5, 20, 25, ts(1777852955.5)),
        (A, "{2026-05-04 00:02:30, 2026-05-04 00:02:40}", 7, 22, 29, ts(1777852965.25)),
        (A, "{2026-05-04 00:02:40, 2026-05-04 00:02:50}", 1, 21, 22, ts(1777852965.25)),
        (A, "not a window", 1, 30, 31, ts(1777852965.25)),
        (B, None, None, None, None, ts(1777852900)),
    ]
    want = {
        A: (A, 1777852960, 1777852970, 22, 21, 1, 1777852965, 1777853565),
        B: (B, None, None, None, None, None, 1777852900, 1777853500),
    }
    for order in (rows, rows[::-1], rows + rows):
        got = {r.ip: tuple(r) for r in R.merge_flag_writes(spark.createDataFrame(order, FLAG_WRITES)).collect()}
        assert got == want


def test_episodes_and_runs(spark):
    flags = spark.createDataFrame(
        [(A, None, None, None, None, ts(t)) for t in (0, 0, 599, 1198, 1798, 5000)], FLAG_WRITES)
    got = sorted(tuple(r) for r in R.flag_episodes(flags).collect())
    assert got == [(A, 0, 1798, 4), (A, 1798, 2398, 1), (A, 5000, 5600, 1)]
    hashes = spark.createDataFrame(
        [(A, summary(A), ts(t)) for t in (0, 10, 609)] + [("2001", summary("2001:db8::1"), ts(2000))], HASH_WRITES)
    runs = sorted(tuple(r) for r in R.shared_runs(hashes).collect())
    assert runs == [(0, 1209, 3, 3, 1), (2000, 2600, 1, 1, 1)]
    audit = [tuple(r) for r in R.field_audit(hashes).collect()]
    assert audit == [("2001", "2001:db8::1", 1, 2000, 2000)]



@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=st.lists(st.integers(0, 500), min_size=1, max_size=30), gap=st.integers(1, 60),
       span=st.integers(5, 80))
def test_keyless_runs_across_slices(spark, times, gap, span):
    df = spark.createDataFrame([(t,) for t in times], "t BIGINT")
    got = {r.t: r.run_start for r in run_starts(df, [], "t", gap, span=span).collect()}
    want, start, prev = {}, None, None
    for t in sorted(set(times)):
        if prev is None or t - prev >= gap:
            start = t
        want[t] = start
        prev = t
    assert got == want
