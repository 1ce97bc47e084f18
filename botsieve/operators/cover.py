"""Interval-cover lookup: does any interval of the same key contain a row's time?

This is the as-of lookup behind every time-to-live label ("was this IP
flagged less than ttl before this request?"). Spark has no range join, and a
per-key sort would put a hot IP's rows in one task, so the lookup is an
equi-join on (key, time bucket):

* The time axis is cut into buckets of width ``L``, no longer than the
  shortest interval. An interval starting in bucket ``j`` covers every time
  ``t >= start`` of bucket ``j`` (because ``end >= start + L``), so bucket
  ``j`` only needs the least start among intervals starting there.
* Intervals starting before bucket ``k`` that reach into it cover every time
  before the largest such end, so bucket ``k`` only needs that largest end.

Each interval is expanded to the buckets it overlaps (about ``length / L + 1``
rows), reduced to one row per key and bucket, and joined to the rows on
``(key, t div L)``. The right side is unique per join key, so no row is
multiplied, and the reduced table is counted before the join and broadcast when its size is
under a bound; above it, the join is a sort-merge join whose hot key is spread
over its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.columns import floor_div
from botsieve.operators.joins import broadcast_if_small


def interval_lookup(intervals: DataFrame, keys: Sequence[str], start: str, end: str,
                    bucket: int) -> DataFrame:
    """Reduce half-open intervals ``[start, end)`` to one row per key and bucket.

    Every interval must be at least ``bucket`` long; shorter ones are rejected
    by a runtime check rather than silently mislabelled.
    """
    keys = list(keys)
    iv = intervals.select(*keys, F.col(start).alias("_s"), F.col(end).alias("_e"))
    iv = iv.where(F.col("_s").isNotNull() & F.col("_e").isNotNull())
    iv = iv.withColumn(
        "_e",
        F.when(F.col("_e") - F.col("_s") >= F.lit(bucket), F.col("_e"))
         .otherwise(F.raise_error(F.lit("interval shorter than the lookup bucket"))),
    )
    iv = iv.withColumn("_first", floor_div("_s", bucket)).withColumn(
        "_last", floor_div(F.col("_e") - F.lit(1), bucket))
    # One pass over the intervals: each is exploded to the buckets it overlaps;
    # its own bucket gets its start, later buckets get its end.
    spread = iv.select(*keys, "_s", "_e", "_first",
                       F.explode(F.sequence(F.col("_first"), F.col("_last"))).alias("_bucket"))
    starts_here = F.col("_bucket") == F.col("_first")
    return spread.groupBy(*keys, "_bucket").agg(
        F.min(F.when(starts_here, F.col("_s"))).alias("_own_start"),
        F.max(F.when(~starts_here, F.col("_e"))).alias("_carry_end"),
    )


# Largest lookup (rows of key, bucket, two longs; about 60 bytes each) that is
# shipped to every task. A larger one is joined by a shuffle on (key, bucket),
# where adaptive execution splits a hot key's oversized partitions.
LOOKUP_BROADCAST_ROWS = 2_000_000


def label_covered(rows: DataFrame, intervals: DataFrame, keys: Sequence[str], time_col: str,
                  start: str, end: str, bucket: int, out_col: str,
                  broadcast_limit: int | None = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Add boolean ``out_col``: some interval of the row's key holds its time.

    Keeps every row (a left join on a right side unique per key and bucket),
    so copies stay copies; a row without a matching key is labelled false.

    With ``broadcast_limit`` (the default), the lookup is materialised in the
    checkpoint folder and counted first: at most that many rows, it is
    broadcast and the rows are never shuffled; above it, the join shuffles.
    Streaming inputs skip the check and leave the choice to the planner.
    """
    keys = list(keys)
    lookup = interval_lookup(intervals, keys, start, end, bucket)
    if not rows.isStreaming:
        lookup = broadcast_if_small(lookup, broadcast_limit)
    t = F.col(time_col)
    joined = rows.withColumn("_bucket", floor_div(t, bucket)).join(lookup, keys + ["_bucket"], "left")
    covered: Column = (
        F.coalesce(F.col("_own_start") <= t, F.lit(False))
        | F.coalesce(t < F.col("_carry_end"), F.lit(False))
    )
    return joined.withColumn(out_col, covered).drop("_bucket", "_own_start", "_carry_end")
