"""The bot filter behind a watermark, against a plain version of its rule, in any order and batching."""

import random

import pytest

from botsieve.config import DetectionParams
from botsieve.streaming.event_filter import FilterStore
from botsieve.streaming.late_filter import label_batch_dropping_late, labels_with_late
from helpers import ts

SCHEMA = (
    "topic_partition int, msg_offset long, broker_time timestamp, ip string, event_time long, event_type string, url string")
PARAMS = DetectionParams(threshold=4)


def expected(records):
    """{offset: (dropped_late, is_bot)} by the rule itself; records are (offset, arrival, ip, event_time)."""
    late = {}
    for offset, arrival, _, t in records:
        seen = [u for _, b, _, u in records if b < arrival]
        late[offset] = bool(seen) and t - t % 10 + 10 <= max(seen) - 10
    kept = [(ip, t) for offset, _, ip, t in records if not late[offset]]
    flags = {(ip, q) for ip, q in kept if sum(a == ip and q - q % 10 <= t <= q for a, t in kept) >= PARAMS.threshold}
    return {offset: (late[offset], any(a == ip and q <= t < q + 600 for a, q in flags)) for offset, _, ip, t in records}


def traffic(seed):
    """Bursts of three addresses over three hours, some records delayed by seconds up to an hour."""
    draw = random.Random(seed)
    records = []
    for burst in range(30):
        start, ip = 7000 + draw.randrange(9000), f"192.0.2.{draw.randrange(3)}"
        for _ in range(draw.randrange(2, 8)):
            t = start + draw.randrange(12)
            delay = draw.choice([0, 0, 0.25, 1, 15, 30, 3600])
            records.append((len(records), t + delay, ip, t))
    return records


@pytest.mark.parametrize("seed, order, batches", [(1, "shuffled", 3), (2, "reversed", 2)])
def test_labels_do_not_depend_on_batches(spark, scratch, seed, order, batches):
    records = traffic(seed)
    want = expected(records)
    assert {late for late, _ in want.values()} == {bot for _, bot in want.values()} == {True, False}
    fed = sorted(records, key=lambda r: r[1])
    if order == "reversed":
        fed = fed[::-1]
    elif order == "shuffled":
        random.Random(5).shuffle(fed)
    store = FilterStore(scratch)
    size = -(-len(fed) // batches)
    for batch in range(batches):
        rows = [(0, o, ts(b), ip, t, "view", None) for o, b, ip, t in fed[batch * size:(batch + 1) * size]]
        for _ in range(1 + (batch == 1)):  # a finished batch that comes again adds nothing
            label_batch_dropping_late(spark.createDataFrame(rows, SCHEMA), batch, store, PARAMS)
    label_batch_dropping_late(spark.createDataFrame([], SCHEMA), batches, store, PARAMS)
    found = labels_with_late(spark, store).collect()
    assert {r.msg_offset: (r.dropped_late, r.is_bot) for r in found} == want
    assert len(found) == len({r.id for r in found}) == len(records)


def test_a_flag_is_taken_back(spark, scratch):
    """Four requests make a bot until an earlier arrival turns out to have put them behind the watermark."""
    store = FilterStore(scratch)
    burst = [(0, k, ts(200), "192.0.2.1", 100 + k, "click", None) for k in range(4)]
    read = lambda: {r.msg_offset: (r.dropped_late, r.is_bot) for r in labels_with_late(spark, store).collect()}
    label_batch_dropping_late(spark.createDataFrame(burst, SCHEMA), 0, store, PARAMS)
    assert read() == {0: (False, False), 1: (False, False), 2: (False, False), 3: (False, True)}
    label_batch_dropping_late(spark.createDataFrame([(0, 9, ts(150), "192.0.2.2", 120, "view", None)], SCHEMA), 1, store, PARAMS)
    assert read() == {**{k: (True, False) for k in range(4)}, 9: (False, False)}
