"""Approximate aggregates with stated error bounds, mergeable across partitions.

Each estimate is one aggregation whose partial states (sketches) combine
map-side, so a pass over any volume ships only sketches through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.columns import aligned_start
from botsieve.operators.requests import valid_requests
from botsieve.operators.traffic import lateness

# HyperLogLog with 2^14 registers: relative standard error about 0.8%, so a
# 5% bound is over six standard errors; below a few thousand distinct values
# the sketch keeps exact coupon lists.
HLL_LG_K = 14


def approx_distinct_ips_per_hour(requests: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct IPs per hour of event time."""
    valid = valid_requests(requests)
    per = valid.groupBy(aligned_start("event_time", 3600).alias("hour_start")).agg(
        F.hll_sketch_agg("ip", lg_k).alias("sketch"))
    return per.select("hour_start", F.hll_sketch_estimate("sketch").cast("long").alias("approx_ips"))


# Quantiles of arrival lateness; accuracy 10,000 bounds the rank error by N / 10,000.
LATENESS_QUANTILES = [0.5, 0.9, 0.99, 0.999]
QUANTILE_ACCURACY = 10_000


def approx_lateness_quantiles(requests: DataFrame, quantiles: list[float] | None = None,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate lateness quantiles; each is a value that occurs in the data."""
    qs = quantiles or LATENESS_QUANTILES
    valid = valid_requests(requests).select(lateness().alias("lateness"))
    est = valid.agg(F.percentile_approx("lateness", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("lateness_seconds"))
    return est.select(F.inline(pairs)).select(
        F.col("quantile").cast("double"), F.col("lateness_seconds").cast("double"))


# Frequent-items sketch size: the sketch's count error is at most about
# 3.5 / map size of all rows, under 0.0003 N here.
TOP_K_TRACKED = 16_384


def heavy_hitter_ips(requests: DataFrame, floor: float = 0.01, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """IPs sending at least ``floor`` of valid requests, with estimated counts.

    One aggregation builds a mergeable frequent-items sketch per partition and
    merges them; at most ``1 / (floor / 2)`` IPs can hold half the floor, so
    the sketch reports that many candidates. An IP is kept when its estimate
    reaches three quarters of the floor, halfway between the share that must
    be reported and the share that must not.
    """
    valid = valid_requests(requests).select("ip")
    k = int(2 / floor) + 1
    summary = valid.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(ip, {k}, {tracked})").alias("top"),
    )
    items = summary.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.lit(0.75 * floor) * F.col("n")).select(
        F.col("t.item").alias("ip"), F.col("t.count").cast("long").alias("est_requests"))
