"""Registry jobs: rebuild, inspect and audit both blocklists from their write logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import DEFAULTS, DetectionParams
from botsieve.operators import registry as R
from botsieve.operators.windows import detect_event_time
from botsieve.sources.tables import read_table


def merged_registry(spark: SparkSession, base_dir: str,
                    params: DetectionParams = DEFAULTS) -> DataFrame:
    """One per-IP registry entry per IP, merged from all flag writes."""
    return R.merge_flag_writes(read_table(spark, base_dir, "flag_writes"), params)


def live_registry(spark: SparkSession, base_dir: str, clock: int | None = None,
                  params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per-IP registry entries live at ``clock`` (default: the latest write)."""
    return R.live_per_ip(read_table(spark, base_dir, "flag_writes"), clock, params)


def registry_episodes(spark: SparkSession, base_dir: str,
                      params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per IP, the periods it stood on the per-IP registry."""
    return R.flag_episodes(read_table(spark, base_dir, "flag_writes"), params)


def registry_size_series(spark: SparkSession, base_dir: str,
                         params: DetectionParams = DEFAULTS) -> DataFrame:
    """Live IPs and writes of the per-IP registry minute by minute."""
    return R.registry_size_series(spark, read_table(spark, base_dir, "flag_writes"), params)


def registry_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared-hash writes with their summaries as columns."""
    return R.parse_registry_summaries(read_table(spark, base_dir, "hash_writes"))


def shared_registry_runs(spark: SparkSession, base_dir: str,
                         params: DetectionParams = DEFAULTS) -> DataFrame:
    """When the shared hash existed, run by run."""
    return R.shared_runs(read_table(spark, base_dir, "hash_writes"), params)


def live_shared_registry(spark: SparkSession, base_dir: str, clock: int | None = None,
                         params: DetectionParams = DEFAULTS) -> DataFrame:
    """The shared hash as it stands at ``clock`` (default: the latest write)."""
    return R.live_shared(read_table(spark, base_dir, "hash_writes"), clock, params)


def registry_field_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared-hash fields that cannot match their summary's address."""
    return R.field_audit(read_table(spark, base_dir, "hash_writes"))


def registry_drift(spark: SparkSession, base_dir: str,
                   params: DetectionParams = DEFAULTS) -> DataFrame:
    """Flagged windows where the stored per-IP registry and the requests disagree.

    Stored side: flag writes with a readable window, per (ip, window start):
    their number and the highest request count written. Recomputed side: the
    event-time windows reaching the threshold in the stored requests. A window
    is reported when only one side has it, or when the registry wrote a higher
    count than the requests hold (it may legitimately hold a lower one, since
    it is written while the window is still filling).
    """
    stored = (R.flag_write_records(read_table(spark, base_dir, "flag_writes"))
                .where(F.col("window_start").isNotNull())
                .groupBy("ip", "window_start")
                .agg(F.count(F.lit(1)).alias("registry_writes"),
                     F.max("requests").alias("registry_requests")))
    recomputed = detect_event_time(read_table(spark, base_dir, "web_requests"), params).select(
        "ip", "window_start", F.col("requests").alias("recomputed_requests"))
    both = stored.join(recomputed, ["ip", "window_start"], "full")
    status = (F.when(F.col("recomputed_requests").isNull(), "registry_only")
               .when(F.col("registry_writes").isNull(), "requests_only")
               .when(F.col("registry_requests") > F.col("recomputed_requests"), "count_above_requests")
               .otherwise("agree"))
    return both.select(
        "ip", "window_start",
        F.coalesce("registry_writes", F.lit(0)).cast("long").alias("registry_writes"),
        "registry_requests", "recomputed_requests", status.alias("status"),
    ).where(F.col("status") != "agree")
