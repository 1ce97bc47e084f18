"""Request tables: validity and click classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.config import DEFAULTS, DetectionParams
from botsieve.functions.columns import arrival_batch, click_flag, valid_event_time


def valid_requests(requests: DataFrame) -> DataFrame:
    """Rows whose event time lies in the timestamp range; the rest are skipped."""
    return requests.where(valid_event_time("event_time"))


def with_click_counters(df: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Add clicks (exactly the click type), transitions (all else) and requests."""
    clicks = click_flag("event_type", params.click_type)
    return (df.withColumn("clicks", clicks)
              .withColumn("transitions", F.lit(1).cast("long") - F.col("clicks"))
              .withColumn("requests", F.lit(1).cast("long")))


def classify_requests(requests: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """One row per valid request with its event timestamp and 0/1 counters.

    This is the input of every detection step: clicks + transitions = requests.
    """
    valid = valid_requests(requests)
    return with_click_counters(valid, params).select(
        "ip",
        "event_time",
        F.timestamp_seconds("event_time").alias("event_ts"),
        "clicks",
        "transitions",
        "requests",
    )


def with_arrival_batch(df: DataFrame, params: DetectionParams = DEFAULTS,
                       received_col: str = "received_at") -> DataFrame:
    """Add ``batch_id``, the arrival batch of the per-batch policy."""
    return df.withColumn("batch_id", arrival_batch(received_col, params.batch_seconds))
