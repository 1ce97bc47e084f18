"""Runs of write times: gaps-and-islands for expiring blocklists.

A run is a maximal sequence of sorted write times in which each follows the
previous by less than ``gap``; a blocklist entry (or the whole shared hash)
lives from the run's first write until its last write plus the TTL.

Inputs are first reduced to distinct (key, time) pairs, so copies and a hot
key's repeated writes in one second collapse map-side before the sort. Times
are then ordered slice by slice, with one carried row per slice, so no task
holds all times of a busy key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _join_slices(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys``, where null equals null, with the right side's other columns."""
    renamed = right.select(*[F.col(k).alias(f"_right_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(renamed, same).drop(*[f"_right_{k}" for k in keys])


def run_starts(times: DataFrame, keys: Sequence[str], time_col: str, gap: int,
               span: int = 86_400) -> DataFrame:
    """Map each distinct (key, time) to the start of its run.

    Returns ``keys, time_col, run_start``. The distinct times of each key (of
    the whole table without keys) are cut into ``span``-long slices, a day of
    seconds by default. Each slice is ordered in its own task. What crosses
    slice boundaries (the previous time, the latest run start so far) is
    carried through a table with one row per key and slice, so runs that cross
    a boundary stay whole.
    """
    keys = list(keys)
    slice_keys = [*keys, "_slice"]
    distinct = times.select(*keys, time_col).where(F.col(time_col).isNotNull()).distinct()
    t = F.col(time_col)
    sliced = distinct.withColumn("_slice", F.floor(t / F.lit(span)).cast("long"))
    in_slice = Window.partitionBy(*slice_keys).orderBy(time_col)
    earlier_slices = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # Previous time: within the slice, else the last time of an earlier slice.
    last_before = (sliced.groupBy(*slice_keys).agg(F.max(time_col).alias("_last"))
                         .select(*slice_keys, F.max("_last").over(earlier_slices).alias("_carry_time")))
    with_prev = (_join_slices(sliced, last_before, slice_keys)
                 .withColumn("_prev", F.coalesce(F.lag(time_col).over(in_slice), F.col("_carry_time"))))
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (t - F.col("_prev") >= F.lit(gap)), t))
    # Run start: the latest start so far within the slice, else carried over.
    last_start = (starts.groupBy(*slice_keys).agg(F.max("_start").alias("_s"))
                        .select(*slice_keys, F.max("_s").over(earlier_slices).alias("_carry_start")))
    running = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (_join_slices(starts, last_start, slice_keys)
            .select(*keys, time_col, F.coalesce(F.max("_start").over(running), F.col("_carry_start")).alias("run_start")))
