"""Streaming jobs run over a stored feed until it is drained.

Each function starts the streaming job with an ``availableNow`` trigger in a
new folder under the session's checkpoint root, waits for it to process every
record present, and returns what the job wrote. Live deployments call the
``botsieve.streaming.jobs`` starters with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import DEFAULTS, DetectionParams
from botsieve.session import apply_required_conf, job_folder
from botsieve.sources.tables import read_table
from botsieve.streaming import jobs as J
from botsieve.streaming.event_filter import LINE_KEY, FilterStore, blocklist, labelled_requests
from botsieve.streaming.late_filter import labels_with_late
from botsieve.streaming.store import BATCH_COLUMN, latest_versions


def _drain(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming job failed: {q.exception()}")


def parse_message_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broker records parsed into the requests table by a streaming job."""
    apply_required_conf(spark)
    root = job_folder(spark, "parse_messages")
    _drain(J.start_message_parser(spark, base_dir, root))
    return J.parsed_requests(spark, root)


def parse_line_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spool lines parsed by field name into the requests table by a streaming job."""
    apply_required_conf(spark)
    root = job_folder(spark, "parse_lines")
    _drain(J.start_spool_parser(spark, base_dir, root))
    return J.spool_parsed_requests(spark, root)


def event_time_filter(spark: SparkSession, base_dir: str,
                      params: DetectionParams = DEFAULTS) -> DataFrame:
    """The event-time bot filter's labelled report after the feed is drained."""
    apply_required_conf(spark)
    root = job_folder(spark, "event_time_filter")
    _drain(J.start_event_time_filter(spark, base_dir, root, params))
    return J.labelled_report(spark, root)


def late_dropping_filter(spark: SparkSession, base_dir: str, params: DetectionParams = DEFAULTS) -> DataFrame:
    """The event-time bot filter with late records left out of detection: shows what a watermark costs."""
    apply_required_conf(spark)
    root = job_folder(spark, "late_dropping_filter")
    _drain(J.start_event_time_filter(spark, base_dir, root, params, drop_late=True))
    return labels_with_late(spark, FilterStore(root))


def filter_blocklist(spark: SparkSession, base_dir: str, clock: int | None = None,
                     params: DetectionParams = DEFAULTS) -> DataFrame:
    """Who the event-time bot filter blocks at ``clock``, by its own registry."""
    apply_required_conf(spark)
    root = job_folder(spark, "event_time_filter")
    _drain(J.start_event_time_filter(spark, base_dir, root, params))
    return blocklist(spark, FilterStore(root), clock, params)


def spool_filter(spark: SparkSession, base_dir: str, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Requests of dropped log files with their labels: published, filtered and stored by two linked streams."""
    apply_required_conf(spark)
    root = job_folder(spark, "spool_filter")
    _drain(*J.start_spool_filter(spark, base_dir, root, params))
    return labelled_requests(spark, FilterStore(f"{root}/filter", LINE_KEY))


def per_batch_filter(spark: SparkSession, base_dir: str,
                     params: DetectionParams = DEFAULTS) -> DataFrame:
    """The per-batch bot filter's labelled report after the feed is drained."""
    apply_required_conf(spark)
    root = job_folder(spark, "per_batch_filter")
    _drain(J.start_per_batch_filter(spark, base_dir, root, params))
    return J.labelled_report(spark, root)


def shared_timer_filter(spark: SparkSession, base_dir: str,
                        params: DetectionParams = DEFAULTS) -> DataFrame:
    """The per-batch bot filter's report where one timer keeps or drops the whole blocklist."""
    apply_required_conf(spark)
    root = job_folder(spark, "shared_timer_filter")
    _drain(J.start_per_batch_filter(spark, base_dir, root, params, shared_timer=True))
    return J.labelled_report(spark, root)


def live_registry_labels(spark: SparkSession, base_dir: str,
                         params: DetectionParams = DEFAULTS) -> DataFrame:
    """Requests labelled on arrival against the per-IP registry."""
    root = job_folder(spark, "live_registry_labels")
    _drain(J.start_live_registry_labeller(spark, base_dir, root, params))
    return J.live_labels(spark, root)


def stream_window_counts(spark: SparkSession, base_dir: str,
                         params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per IP and window, the latest count the streaming counter emitted."""
    root = job_folder(spark, "window_counts")
    _drain(J.start_window_counter(spark, base_dir, root, params))
    updates = J.window_updates(spark, root)
    return latest_versions(updates, ["ip", "window_start"],
                           ["window_end", "requests", "clicks", "transitions"])


def stream_flag_writes(spark: SparkSession, base_dir: str,
                       params: DetectionParams = DEFAULTS) -> DataFrame:
    """Registry writes of the streaming event-time detector, one per changed
    flagged window and micro-batch."""
    apply_required_conf(spark)
    root = job_folder(spark, "detect_event_time")
    _drain(J.start_event_time_detector(spark, base_dir, root, params))
    return J.registry_writes(spark, root).withColumnRenamed(BATCH_COLUMN, "micro_batch")


def registry_race_labels(spark: SparkSession, base_dir: str, params: DetectionParams = DEFAULTS,
                         slices: int = 4) -> DataFrame:
    """Labels of the two-query job where labelling races detection.

    The stored feed is replayed in order of arrival, in slices of equal time.
    Both queries run at once over each slice before the next one arrives, so a
    slice is labelled by flags of earlier slices and by those of its own that
    detection happens to have written by then.
    """
    root = job_folder(spark, "registry_race")
    feed = f"{root}/feed/request_messages.parquet"
    messages = read_table(spark, base_dir, "request_messages")
    span = messages.agg(F.min("broker_time").alias("lo"), F.max("broker_time").alias("hi")).first()
    if span["lo"] is None:
        return J.labelled_report(spark, root)
    at = lambda time: F.unix_micros(F.coalesce(time, F.lit(span["lo"])))
    share = (at(F.col("broker_time")) - at(F.lit(span["lo"]))) / (at(F.lit(span["hi"])) - at(F.lit(span["lo"])) + 1)
    for number in range(slices):
        messages.where(F.floor(share * slices) == number).write.mode("append").parquet(feed)
        _drain(*J.start_registry_race(spark, f"{root}/feed", root, params))
    return J.labelled_report(spark, root)


def spool_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned non-empty spool lines published by the streaming ingest."""
    root = job_folder(spark, "spool_ingest")
    _drain(J.start_spool_ingest(spark, base_dir, root))
    return J.published_lines(spark, root)
