"""Traffic profiles and data-quality checks over stored requests.

All are aggregations that combine map-side before their shuffle, so a hot IP
or a large group of identical requests is reduced per partition first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.config import DEFAULTS, DetectionParams
from botsieve.functions.columns import (
    MAX_EVENT_TIME,
    MIN_EVENT_TIME,
    aligned_start,
    click_flag,
    epoch_seconds,
    epoch_seconds_exact,
)
from botsieve.operators.joins import broadcast_if_small
from botsieve.operators.requests import valid_requests
from botsieve.operators.windows import window_counts

# Address forms. IPv4: four decimal numbers 0-255 without signs or leading
# zeros. IPv6: hex groups of 1-4 digits, eight of them, or fewer with one "::".
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"
_HEXGROUPS = r"([0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4})*)?"
IPV6_FULL_PATTERN = r"^[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7}\z"
IPV6_COMPRESSED_PATTERN = rf"^{_HEXGROUPS}::{_HEXGROUPS}\z"


def ip_kind(ip: str = "ip"):
    c = F.col(ip)
    groups = F.size(F.filter(F.split(c, ":"), lambda g: g != ""))
    ipv6 = c.rlike(IPV6_FULL_PATTERN) | (c.rlike(IPV6_COMPRESSED_PATTERN) & (groups <= 7))
    return F.when(c.rlike(IPV4_PATTERN), "ipv4").when(ipv6, "ipv6").otherwise("other")


def ip_kind_counts(requests: DataFrame) -> DataFrame:
    """Rows and distinct addresses per address form (ipv4, ipv6, other)."""
    per_ip = requests.groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    return per_ip.groupBy(ip_kind().alias("kind")).agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("ips"))


def duplicate_requests(requests: DataFrame) -> DataFrame:
    """Identical requests (null equals null) seen at least twice, with the
    number of distinct arrival times among them."""
    keys = ["ip", "event_time", "event_type", "url"]
    per_arrival = requests.groupBy(*keys, "received_at").agg(F.count(F.lit(1)).alias("n"))
    groups = per_arrival.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("rows"), F.count("received_at").alias("arrivals"))
    return groups.where(F.col("rows") >= 2)


def clock_outliers(requests: DataFrame, ahead_seconds: int = 300,
                   stale_seconds: int = 86400) -> DataFrame:
    """Every row with its first clock problem (null when it has none)."""
    arrival = epoch_seconds_exact("received_at")
    t = F.col("event_time")
    reason = (F.when(t.isNull() | ~t.between(MIN_EVENT_TIME, MAX_EVENT_TIME), "out_of_range")
               .when(t > arrival + F.lit(ahead_seconds), "ahead")
               .when(t < arrival - F.lit(stale_seconds), "stale"))
    return requests.withColumn("reason", reason)


def traffic_per_minute(requests: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Requests, clicks, transitions and distinct IPs per minute of event time."""
    valid = valid_requests(requests)
    # Two levels: per minute and IP first (combined map-side), then per minute;
    # distinct IPs are then a plain count, with no row expansion.
    per_ip = valid.groupBy(aligned_start("event_time", 60).alias("minute_start"), "ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(click_flag("event_type", params.click_type)).alias("c"),
    )
    per = per_ip.groupBy("minute_start").agg(
        F.sum("n").cast("long").alias("requests"),
        F.sum("c").cast("long").alias("clicks"),
        F.count(F.lit(1)).alias("ips"),
    )
    return per.select("minute_start", "requests", "clicks",
                      (F.col("requests") - F.col("clicks")).alias("transitions"), "ips")


def ip_case_variants(requests: DataFrame) -> DataFrame:
    """Addresses sent in several spellings differing only in ASCII case."""
    lower = F.translate("ip", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    per_ip = requests.groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    per = per_ip.groupBy(lower.alias("ip_lower")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("long").alias("rows"))
    return per.where(F.col("spellings") >= 2)


def ip_traffic_profile(requests: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per IP: volume, click mix, distinct URLs, active span and busiest window."""
    valid = valid_requests(requests)
    per_url = valid.groupBy("ip", "url").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(click_flag("event_type", params.click_type)).alias("c"),
        F.min("event_time").alias("lo"),
        F.max("event_time").alias("hi"),
    )
    per_ip = per_url.groupBy("ip").agg(
        F.sum("n").cast("long").alias("requests"),
        F.sum("c").cast("long").alias("clicks"),
        F.count("url").alias("distinct_urls"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
    )
    windows = window_counts(requests, params).groupBy("ip").agg(
        F.count(F.lit(1)).alias("active_windows"),
        F.max("requests").alias("peak_window_requests"),
    )
    return per_ip.join(windows, "ip").select(
        "ip", "requests", "clicks", (F.col("requests") - F.col("clicks")).alias("transitions"),
        "distinct_urls", "first_seen", "last_seen", "active_windows", "peak_window_requests")


def top_ips(requests: DataFrame, k: int = 20) -> DataFrame:
    """The k IPs with the most valid requests (ties by IP, code-point order).

    Counting is a map-side-combined aggregation; the top k is taken per
    partition and merged, so only k rows per partition reach one task.
    """
    counts = valid_requests(requests).groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    top = counts.orderBy(F.col("requests").desc(), F.col("ip").asc()).limit(k)
    ranked = Window.orderBy(F.col("requests").desc(), F.col("ip").asc())
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), "ip", "requests")


def hot_keys(requests: DataFrame, floor: float = 0.01) -> DataFrame:
    """IPs carrying at least ``floor`` of all rows (valid or not).

    The total is a one-row aggregate computed first; the per-IP counts are then
    filtered against it as a literal.
    """
    total = requests.count()
    per_second = requests.groupBy("ip", "event_time").agg(F.count(F.lit(1)).alias("n"))
    per = per_second.groupBy("ip").agg(
        F.sum("n").cast("long").alias("rows"), F.count("event_time").alias("distinct_seconds"))
    share = F.col("rows") / F.lit(max(total, 1))
    return per.where(share >= F.lit(floor)).select(
        "ip", "rows", share.alias("share"), "distinct_seconds")


# Lateness bands: (name, lower bound inclusive or None, upper bound exclusive or None).
LATENESS_BANDS = [
    ("early", None, 0),
    ("0-2s", 0, 2),
    ("2-10s", 2, 10),
    ("10-60s", 10, 60),
    ("1-10min", 60, 600),
    ("10-60min", 600, 3600),
    ("1h+", 3600, None),
]


def lateness(received_at: str = "received_at", event_time: str = "event_time"):
    """Arrival minus event time, in seconds with microseconds kept."""
    return epoch_seconds_exact(received_at) - F.col(event_time).cast("double")


def late_arrival_profile(requests: DataFrame) -> DataFrame:
    """Rows, IPs and the largest lateness per lateness band."""
    late = lateness()
    band = None
    for name, lo, hi in LATENESS_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (late >= lo)
        if hi is not None:
            cond = cond & (late < hi)
        band = F.when(cond, name) if band is None else band.when(cond, name)
    valid = valid_requests(requests).withColumn("lateness", late)
    per_ip = valid.groupBy(band.alias("band"), "ip").agg(
        F.count(F.lit(1)).alias("n"), F.max("lateness").alias("m"))
    return per_ip.groupBy("band").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("ips"),
        F.max("m").alias("max_lateness"))


def event_type_profile(requests: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Every event type as sent (null included): volume, IPs, click or not."""
    per_ip = requests.groupBy("event_type", "ip").agg(F.count(F.lit(1)).alias("n"))
    per = per_ip.groupBy("event_type").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("ips"))
    return per.withColumn("is_click", click_flag("event_type", params.click_type) == 1)


# Most arrival seconds (three longs each, about three weeks) shipped to every task.
SECONDS_BROADCAST_ROWS = 2_000_000


def watermark_late_rows(requests: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Valid rows a watermark advanced by every earlier arrival would drop.

    The watermark of a row is the greatest valid event time among rows that
    arrived strictly earlier, minus the delay; the row is late when its
    window's end is at or below it. That is a running maximum in arrival
    order, computed as a three-level prefix over arrival time so that no task
    holds more than a bounded slice and every step is deterministic:

    1. rows collapse to one per arrival instant (copies included), keeping the
       greatest event time there;
    2. within each arrival second (at most 10^6 microsecond instants), a
       running maximum over the instants before each one;
    3. within each arrival hour (3,600 seconds), a running maximum over the
       earlier seconds; across hours (one row per hour), over earlier hours.

    The greatest watermark of an arrival second already rules out most rows;
    only those it leaves join back on their arrival instant.
    """
    valid = valid_requests(requests)
    delay, second = F.lit(params.watermark_seconds), epoch_seconds("received_at")
    instants = valid.groupBy("received_at").agg(F.max("event_time").alias("m")).withColumn("second", second)
    earlier = Window.unboundedPreceding, -1
    in_second = Window.partitionBy("second").orderBy("received_at").rowsBetween(*earlier)
    local = instants.withColumn("local", F.max("m").over(in_second))
    seconds = valid.groupBy(second.alias("second")).agg(F.max("event_time").alias("second_max")).withColumn(
        "hour", F.floor(F.col("second") / F.lit(3600)).cast("long"))
    in_hour = Window.partitionBy("hour").orderBy("second").rowsBetween(*earlier)
    seconds = seconds.withColumn("before_in_hour", F.max("second_max").over(in_hour))
    hours = seconds.groupBy("hour").agg(F.max("second_max").alias("hour_max"))
    across = Window.orderBy("hour").rowsBetween(*earlier)
    hours = hours.select("hour", F.max("hour_max").over(across).alias("before_hour"))
    before = broadcast_if_small(seconds.join(hours, "hour").select(
        "second", "second_max", F.greatest("before_in_hour", "before_hour").alias("before")), SECONDS_BROADCAST_ROWS)
    wm = local.join(before, "second").select("received_at", (F.greatest("local", "before") - delay).alias("watermark"))
    window_end = aligned_start("event_time", params.window_seconds) + F.lit(params.window_seconds)
    rows = valid.select("ip", "event_time", "received_at", window_end.alias("window_end"), second.alias("second"))
    maybe_late = rows.join(before, "second").where(F.col("window_end") <= F.greatest("second_max", "before") - delay)
    return (maybe_late.join(wm, "received_at")
                .where(F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark")))
                .select("ip", "event_time", "received_at", "window_end", "watermark"))
