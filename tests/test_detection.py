"""Detection and labelling on small hand-built tables.

The first fixture is one busy address among twenty quiet ones, all in one
second: the busy one clicks 30 times, the others send one request each.
"""

from pyspark.sql import functions as F

from botsieve.config import DetectionParams
from botsieve.operators import label as L
from botsieve.operators import windows as Wn
from botsieve.operators.requests import classify_requests
from botsieve.schema import WEB_REQUESTS
from helpers import request

T0 = 1_700_000_007
HOT = "192.0.2.1"


def fixture_rows():
    quiet = [request(f"198.51.100.{k}", T0, "click" if k % 3 == 0 else "view") for k in range(20)]
    return [request(HOT, T0, "click") for _ in range(30)] + quiet


def test_hot_ip_fixture_both_policies(spark):
    df = spark.createDataFrame(fixture_rows(), WEB_REQUESTS)
    classified = classify_requests(df)
    assert classified.count() == 50
    assert classified.where(F.col("clicks") + F.col("transitions") != F.col("requests")).count() == 0

    windows = {r.ip: r for r in Wn.window_counts(df).collect()}
    assert len(windows) == 21
    hot = windows[HOT]
    assert (hot.window_start, hot.window_end) == (1_700_000_000, 1_700_000_010)
    assert (hot.requests, hot.clicks, hot.transitions) == (30, 30, 0)

    anchored = {r.ip: r for r in Wn.anchored_window_counts(df).collect()}
    assert len(anchored) == 21
    assert (anchored[HOT].window_start, anchored[HOT].window_end) == (1_700_000_007, 1_700_000_017)

    assert [r.ip for r in Wn.detect_event_time(df).collect()] == [HOT]
    per_batch = Wn.detect_per_batch(df).collect()
    assert [r.ip for r in per_batch] == [HOT]
    assert per_batch[0].summary == "{ip: 192.0.2.1, clickRate: 30, transitionsRate: 0, requestsCount: 30}"

    labels = L.label_asof(df).collect()
    assert sum(r.is_bot for r in labels) == 30 and len(labels) == 50
    assert all(r.is_bot == (r.ip == HOT) for r in labels)
    assert sum(r.is_bot for r in L.label_replay(df).collect()) == 30


def _flagged(spark, rows, policy):
    df = spark.createDataFrame(rows, WEB_REQUESTS)
    if policy == "event_time":
        return {r.ip for r in Wn.detect_event_time(df).collect()}
    return {r.ip for r in Wn.detect_per_batch(df).collect()}


def test_policy_differences(spark):
    a = "10.0.0.1"
    for n, et, pb in [(19, False, False), (20, True, False), (21, True, True)]:
        rows = [request(a, 100, received=105) for _ in range(n)]
        assert (a in _flagged(spark, rows, "event_time")) == et
        assert (a in _flagged(spark, rows, "per_batch")) == pb
    # 12 at t=108 and 12 at t=111, arriving in one batch: only the anchored window joins them.
    rows = [request(a, 108, received=115) for _ in range(12)] + [request(a, 111, received=115) for _ in range(12)]
    assert _flagged(spark, rows, "event_time") == set()
    assert _flagged(spark, rows, "per_batch") == {a}
    # Another IP at t=100 in the same batch moves the origin and splits them again.
    assert _flagged(spark, rows + [request("10.9.9.9", 100, received=115)], "per_batch") == set()
    # 12 + 12 in one event-time window, arriving in two batches.
    rows = [request(a, 101, received=105) for _ in range(12)] + [request(a, 102, received=115) for _ in range(12)]
    assert _flagged(spark, rows, "event_time") == {a}
    assert _flagged(spark, rows, "per_batch") == set()
    # An IPv6 address is flagged and labelled like any other.
    v6 = "2001:db8::1"
    rows = [request(v6, 100, received=105) for _ in range(21)]
    assert _flagged(spark, rows, "per_batch") == {v6}
    assert all(r.is_bot for r in L.label_replay(spark.createDataFrame(rows, WEB_REQUESTS)).collect())


def test_asof_label_window_and_ttl(spark):
    a = "10.0.0.1"
    params = DetectionParams()
    rows = [request(a, 1000, received=2000) for _ in range(19)]
    rows += [request(a, 1002, received=2000)]              # running count 20: qualifies
    rows += [request(a, 1003, received=2000)]              # running count 21: qualifies too
    rows += [request(a, 1602, received=2000), request(a, 1603, received=2000), request(a, 1604, received=2000)]
    rows += [request(a, 990, received=2000)]               # earlier window
    df = spark.createDataFrame(rows, WEB_REQUESTS)
    got = sorted((r.event_time, r.is_bot) for r in L.label_asof(df, params).collect())
    # Qualifying seconds are 1002 and 1003, so [1002, 1603) is covered.
    assert got == sorted([(1000, False)] * 19 + [(1002, True), (1003, True), (1602, True), (1603, False),
                                                  (1604, False), (990, False)])


def test_replay_ttl_boundary(spark):
    a = "10.0.0.1"
    flag = [request(a, 100, received=105) for _ in range(21)]          # batch 10 flags a
    later = [request(a, 100 + 10 * k, received=105 + 10 * k) for k in (1, 59, 60)]
    df = spark.createDataFrame(flag + later, WEB_REQUESTS)
    got = {(r.batch_id, r.is_bot) for r in L.label_replay(df).collect()}
    assert got == {(10, True), (11, True), (69, True), (70, False)}


def test_classifier_beats_majority_on_held_out(spark, data_root):
    from botsieve.plans import model

    base = f"{data_root}/sf0.1"
    scored, metrics = model.train_and_score(spark.read.parquet(f"{base}/web_requests.parquet"),
                                            spark.read.parquet(f"{base}/ip_reviews.parquet"))
    held = scored.where("verdict IS NOT NULL AND held_out").collect()
    majority = max(sum(r.verdict for r in held), sum(not r.verdict for r in held)) / len(held)
    assert metrics["accuracy"] >= majority
    bots = [r.bot_probability for r in held if r.verdict]
    humans = [r.bot_probability for r in held if not r.verdict]
    assert sum(bots) / len(bots) > sum(humans) / len(humans)
    assert scored.count() == scored.select("ip").distinct().count()
    assert scored.where("bot_probability < 0 OR bot_probability > 1").count() == 0
