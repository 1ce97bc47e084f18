"""Labels that were right when stored, and what later arrivals made of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.config import DEFAULTS, DetectionParams
from botsieve.functions.columns import aligned_start, floor_div
from botsieve.session import checkpoint_root


def qualifying_moments(requests: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per address and qualifying second, the arrival (``known_at``) that made it qualify.

    A second qualifies once the window's requests up to it that have arrived
    number the threshold, one of its own among them. Of each second, only its
    first ``threshold`` arrivals can decide that, so no more are kept.
    """
    start = aligned_start("event_time", params.window_seconds).alias("window_start")
    rows = requests.select("ip", "event_time", "broker_time", start)
    busy = rows.groupBy("ip", "window_start").count().where(F.col("count") >= params.threshold)
    arrival = Window.partitionBy("ip", "window_start", "event_time").orderBy("broker_time")
    first = rows.join(busy, ["ip", "window_start"], "left_semi").withColumn("place", F.row_number().over(arrival)).where(
        F.col("place") <= params.threshold)
    seconds = first.groupBy("ip", "window_start", "event_time").agg(F.sort_array(F.collect_list("broker_time")).alias("arrivals"))
    windows = seconds.groupBy("ip", "window_start").agg(F.sort_array(F.collect_list(F.struct("event_time", "arrivals"))).alias("seconds"))
    each = windows.select("ip", "seconds", F.posexplode("seconds").alias("place", "own"))
    so_far = F.sort_array(F.flatten(F.transform(F.slice("seconds", 1, F.col("place") + 1), lambda s: s["arrivals"])))
    decisive = F.get(so_far, params.threshold - 1)
    return each.where(decisive.isNotNull()).select(
        "ip", F.col("own.event_time").alias("qualified"), F.greatest(decisive, F.get("own.arrivals", 0)).alias("known_at"))


def label_moments(requests: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """``requests`` (ip, event_time, broker_time and more) with ``exposed_at``: the arrival since which each is known to be a bot's.

    Null where that never happens. The lookup is an equi-join on address and
    second; its table holds only seconds of addresses that ever qualify.
    """
    checkpoint_root(requests.sparkSession)
    ttl = params.ttl_seconds
    bucket = floor_div("qualified", ttl)
    moments = qualifying_moments(requests, params).select(
        "ip", F.struct("qualified", "known_at").alias("m"), F.explode(F.array(bucket, bucket + 1)).alias("bucket"))
    lists = moments.groupBy("ip", "bucket").agg(F.collect_list("m").alias("moments"))
    seconds = requests.select("ip", "event_time", floor_div("event_time", ttl).alias("bucket")).distinct()
    t = F.col("event_time")
    reaching = lambda m: (m["qualified"] <= t) & (t < m["qualified"] + ttl)
    exposed = seconds.join(lists, ["ip", "bucket"]).select(
        "ip", "event_time", F.array_min(F.transform(F.filter("moments", reaching), lambda m: m["known_at"])).alias("exposed_at"))
    return requests.join(exposed, ["ip", "event_time"], "left")
