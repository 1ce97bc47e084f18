"""Visits: a reader's requests with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.config import DEFAULTS, DetectionParams
from botsieve.functions.columns import click_flag
from botsieve.operators.label import label_asof
from botsieve.operators.runs import run_starts
from botsieve.session import checkpoint_root

VISIT_GAP = 1800


def reader_visits(requests: DataFrame, params: DetectionParams = DEFAULTS, gap_seconds: int = VISIT_GAP,
                  span: int = 86_400) -> DataFrame:
    """Visits of every address, without the requests that the as-of rule labels as a bot's.

    A visit ends where the next request comes ``gap_seconds`` or more later.
    Returns ip, visit_start, visit_end, requests (copies counted), clicks and
    distinct_urls (exact; a null url is none). Rows with impossible event times
    are skipped. Times are ordered in slices of ``span`` seconds, so an address
    that never pauses is no single task's work.
    """
    checkpoint_root(requests.sparkSession)
    human = label_asof(requests, params).where(~F.col("is_bot"))
    # One row per address, second and page feeds both steps below.
    pages = human.groupBy("ip", "event_time", "url").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(click_flag("event_type", params.click_type)).alias("clicks")).checkpoint()
    starts = run_starts(pages, ["ip"], "event_time", gap_seconds, span).withColumnRenamed("run_start", "visit_start")
    per_page = pages.join(starts, ["ip", "event_time"]).groupBy("ip", "visit_start", "url").agg(
        F.max("event_time").alias("visit_end"), F.sum("requests").alias("requests"), F.sum("clicks").alias("clicks"))
    return per_page.groupBy("ip", "visit_start").agg(
        F.max("visit_end").alias("visit_end"), F.sum("requests").alias("requests"), F.sum("clicks").alias("clicks"),
        F.count("url").alias("distinct_urls")).select("ip", "visit_start", "visit_end", "requests", "clicks", "distinct_urls")
