"""Traffic reports, data-quality checks and approximate summaries of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import DEFAULTS, DetectionParams
from botsieve.operators import approx as A
from botsieve.operators import networks as N
from botsieve.operators import traffic as T
from botsieve.operators import visits as V
from botsieve.sources.tables import read_table


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_requests")


def duplicate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests repeated with identical content, with their distinct arrivals."""
    return T.duplicate_requests(_requests(spark, base_dir))


def ip_kind_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and addresses per address form."""
    return T.ip_kind_counts(_requests(spark, base_dir))


def clock_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests whose event time cannot be right, with the reason."""
    marked = T.clock_outliers(_requests(spark, base_dir))
    return marked.where(F.col("reason").isNotNull()).select(
        "ip", "event_time", "event_type", "url", "received_at", "reason")


def reader_visits(spark: SparkSession, base_dir: str, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Visits of every reader, with bot traffic taken out."""
    return V.reader_visits(_requests(spark, base_dir), params)


def firewall_blocks(spark: SparkSession, base_dir: str, params: DetectionParams = DEFAULTS) -> DataFrame:
    """The fewest network blocks that cover exactly the flagged addresses."""
    return N.flagged_networks(_requests(spark, base_dir), params)


def traffic_per_minute(spark: SparkSession, base_dir: str,
                       params: DetectionParams = DEFAULTS) -> DataFrame:
    return T.traffic_per_minute(_requests(spark, base_dir), params)


def watermark_late_rows(spark: SparkSession, base_dir: str,
                        params: DetectionParams = DEFAULTS) -> DataFrame:
    return T.watermark_late_rows(_requests(spark, base_dir), params)


def ip_case_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.ip_case_variants(_requests(spark, base_dir))


def ip_traffic_profile(spark: SparkSession, base_dir: str,
                       params: DetectionParams = DEFAULTS) -> DataFrame:
    return T.ip_traffic_profile(_requests(spark, base_dir), params)


def top_ips(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return T.top_ips(_requests(spark, base_dir), k)


def hot_key_report(spark: SparkSession, base_dir: str, floor: float = 0.01) -> DataFrame:
    return T.hot_keys(_requests(spark, base_dir), floor)


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.late_arrival_profile(_requests(spark, base_dir))


def event_type_profile(spark: SparkSession, base_dir: str,
                       params: DetectionParams = DEFAULTS) -> DataFrame:
    return T.event_type_profile(_requests(spark, base_dir), params)


def approx_distinct_ips_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_distinct_ips_per_hour(_requests(spark, base_dir))


def approx_top_ips(spark: SparkSession, base_dir: str, floor: float = 0.01) -> DataFrame:
    return A.heavy_hitter_ips(_requests(spark, base_dir), floor)


def approx_lateness_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_lateness_quantiles(_requests(spark, base_dir))
