"""Window counts under both detection policies.

Event-time policy: tumbling windows aligned to the epoch, per IP, counts
carried over all input. Per-batch policy: within each arrival batch, windows
anchored at the batch's earliest event over all IPs; counts never cross
batches.

Most counts start with a map-side partial aggregation, so a hot IP is
reduced to one row per partition and window (or second) before any shuffle.
Where nearly every row has a key of its own, rows are dealt to tasks of bounded
size first, as such an aggregation would only hold them all.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.config import DEFAULTS, DetectionParams
from botsieve.functions.columns import aligned_start, click_flag, registry_summary
from botsieve.operators.joins import broadcast_if_small
from botsieve.operators.requests import valid_requests, with_arrival_batch
from botsieve.sources.tables import deal

WINDOW_COLUMNS = ["ip", "window_start", "window_end", "requests", "clicks", "transitions"]


def _counters(params: DetectionParams):
    clicks = F.sum(click_flag("event_type", params.click_type)).cast("long")
    return F.count(F.lit(1)).alias("requests"), clicks.alias("clicks")


def window_counts(requests: DataFrame, params: DetectionParams = DEFAULTS,
                  window_seconds: int | None = None) -> DataFrame:
    """Requests, clicks and transitions per IP and epoch-aligned window."""
    size = window_seconds or params.window_seconds
    valid = valid_requests(requests)
    counted = (valid.groupBy("ip", aligned_start("event_time", size).alias("window_start"))
                    .agg(*_counters(params)))
    return counted.select(
        "ip",
        "window_start",
        (F.col("window_start") + F.lit(size)).alias("window_end"),
        "requests",
        "clicks",
        (F.col("requests") - F.col("clicks")).alias("transitions"),
    )


def second_counts(requests: DataFrame, params: DetectionParams = DEFAULTS,
                  keys: tuple[str, ...] = ("ip",)) -> DataFrame:
    """Valid rows reduced to one row per key and event second: n and clicks."""
    valid = valid_requests(requests)
    return valid.groupBy(*keys, "event_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(click_flag("event_type", params.click_type)).cast("long").alias("c"),
    )


def window_counts_by_size(requests: DataFrame, window_sizes: tuple[int, ...],
                          params: DetectionParams = DEFAULTS) -> DataFrame:
    """Requests per IP and epoch-aligned window, for several window sizes at once.

    Rows are dealt to tasks by IP and a span of time that windows of every size
    divide evenly, so all windows of a span are counted in the task that has it.
    """
    spans = requests.withColumn("span", aligned_start("event_time", math.lcm(*window_sizes)))
    per_second = second_counts(deal(spans, "ip", "span"), params, keys=("ip", "span"))
    sizes = F.array(*[F.lit(w) for w in window_sizes])
    exploded = per_second.select("ip", "span", "event_time", "n", F.explode(sizes).alias("window_seconds"))
    counts = exploded.groupBy(
        "window_seconds", "ip", "span",
        (F.col("event_time") - F.pmod("event_time", "window_seconds")).alias("window_start"),
    ).agg(F.sum("n").alias("requests"))
    return counts.drop("span")


# Flagged windows whose keys are broadcast to pre-filter rows (about 60 bytes each).
FLAGGED_WINDOW_BROADCAST_ROWS = 2_000_000


def qualified_windows(requests: DataFrame, params: DetectionParams = DEFAULTS,
                      keys_broadcast_rows: int | None = FLAGGED_WINDOW_BROADCAST_ROWS) -> DataFrame:
    """Event-time windows that reach the threshold, with when they qualified.

    A request qualifies when its IP's valid rows in its window with event time
    not after its own (same-second ties included) number at least the
    threshold. Per flagged window: totals, ``flagged_at`` (the first
    qualifying second) and ``last_write`` (its last second; every further
    request rewrites the blocklist entry).

    Only windows whose total reaches the threshold can qualify, so windows
    are counted first (combined map-side), and the rows are semi-joined to the
    flagged windows' keys (broadcast after a size check) before any per-second
    work: rows of other windows never reach a shuffle. The running count then
    sorts at most one row per second inside one flagged window.
    """
    size = params.window_seconds
    valid = valid_requests(requests).withColumn("window_start", aligned_start("event_time", size))
    totals = valid.groupBy("ip", "window_start").agg(*_counters(params))
    # Materialised once (and broadcast when small): it feeds the row filter and
    # the final totals without being recounted.
    flagged = broadcast_if_small(totals.where(F.col("requests") >= params.threshold), keys_broadcast_rows)
    in_flagged = valid.join(flagged.select("ip", "window_start"), ["ip", "window_start"], "left_semi")
    per_second = in_flagged.groupBy("ip", "window_start", "event_time").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("ip", "window_start").orderBy("event_time")
    ranked = per_second.withColumn("running", F.sum("n").over(running))
    moments = ranked.groupBy("ip", "window_start").agg(
        F.min(F.when(F.col("running") >= params.threshold, F.col("event_time"))).alias("flagged_at"),
        F.max("event_time").alias("last_write"),
    )
    return flagged.join(moments, ["ip", "window_start"]).select(
        "ip",
        "window_start",
        (F.col("window_start") + F.lit(size)).alias("window_end"),
        "requests",
        "clicks",
        (F.col("requests") - F.col("clicks")).alias("transitions"),
        "flagged_at",
        "last_write",
    )


def detect_event_time(requests: DataFrame, params: DetectionParams = DEFAULTS,
                      inclusive: bool = True) -> DataFrame:
    """Flagged event-time windows: requests >= threshold (``>`` if not inclusive)."""
    counts = window_counts(requests, params)
    req = F.col("requests")
    cond = req >= params.threshold if inclusive else req > params.threshold
    return counts.where(cond)


# Arrival batches whose origins are broadcast (10 s batches over about 115 days).
ORIGIN_BROADCAST_ROWS = 1_000_000


def anchored_window_counts(requests: DataFrame, params: DetectionParams = DEFAULTS,
                           origin_broadcast_rows: int | None = ORIGIN_BROADCAST_ROWS,
                           min_batch_rows: int | None = None) -> DataFrame:
    """Per arrival batch, IP and batch-anchored window: the three counters.

    t0 is the least valid event time of the batch over all IPs; a row's window
    starts at ``t0 + W * ((event_time - t0) div W)``. The batch minimum is a
    one-row-per-batch aggregate joined back on the batch id; it is counted
    and broadcast under a bound. Rows are first reduced per batch, IP and
    second, so the join sees aggregated data. All rows of a batch and IP lie in
    one task, and a task gets a bounded number of rows.
    """
    size = params.window_seconds
    batched = with_arrival_batch(requests, params)
    if min_batch_rows is None:
        counted_rows = deal(batched, "batch_id", "ip")
    else:
        # Only windows of (batch, ip) pairs with at least this many rows are
        # wanted: the pairs are counted first and the rows semi-joined to the
        # busy ones, so other rows never reach a shuffle.
        busy = (valid_requests(batched).groupBy("batch_id", "ip").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_batch_rows).select("batch_id", "ip"))
        busy = broadcast_if_small(busy, FLAGGED_WINDOW_BROADCAST_ROWS)
        counted_rows = batched.join(busy, ["batch_id", "ip"], "left_semi")
    per_second = second_counts(counted_rows, params, keys=("batch_id", "ip"))
    # The origin is its own two-column aggregate (one row per batch and input
    # split reaches the shuffle). It is counted and broadcast below a bound, so
    # the per-second rows are never shuffled by batch alone, where one busy
    # batch would land in one task.
    origin = valid_requests(batched).groupBy("batch_id").agg(F.min("event_time").alias("t0"))
    origin = broadcast_if_small(origin, origin_broadcast_rows)
    anchored = per_second.join(origin, "batch_id").withColumn(
        "window_start",
        F.col("t0") + F.lit(size) * F.floor((F.col("event_time") - F.col("t0")) / F.lit(size)).cast("long"),
    )
    counted = anchored.groupBy("batch_id", "ip", "window_start").agg(
        F.sum("n").cast("long").alias("requests"),
        F.sum("c").cast("long").alias("clicks"),
    )
    return counted.select(
        "batch_id",
        "ip",
        "window_start",
        (F.col("window_start") + F.lit(size)).alias("window_end"),
        "requests",
        "clicks",
        (F.col("requests") - F.col("clicks")).alias("transitions"),
    )


def detect_per_batch(requests: DataFrame, params: DetectionParams = DEFAULTS,
                     inclusive: bool = False) -> DataFrame:
    """Flagged anchored windows (``> threshold`` by default), with the summary
    text the shared blocklist stores for each flagged IP."""
    least = params.threshold if inclusive else params.threshold + 1
    counts = anchored_window_counts(requests, params, min_batch_rows=least)
    req = F.col("requests")
    cond = req >= params.threshold if inclusive else req > params.threshold
    return counts.where(cond).withColumn(
        "summary", registry_summary("ip", "clicks", "transitions", "requests"))
