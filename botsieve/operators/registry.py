"""The blocklist (registry): merging writes, live views, runs and audits.

Two registries exist. The per-IP registry keeps one entry per IP, each write
restarting that IP's timer. The shared hash keeps IP -> summary text under one
timer for the whole hash, so everything expires together after a quiet gap.
Both are rebuilt from their write logs with aggregations; "the latest write
wins" is a ``max_by`` over an ordering struct, which aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import DEFAULTS, DetectionParams
from botsieve.functions.columns import epoch_seconds, summary_fields, window_text_bounds
from botsieve.operators.joins import broadcast_if_small
from botsieve.operators.runs import run_starts

REGISTRY_COLUMNS = ["ip", "window_start", "window_end", "requests", "clicks", "transitions",
                    "flagged_at", "expires_at"]


def flag_write_records(flag_writes: DataFrame) -> DataFrame:
    """Typed flag writes: window bounds read from their text, whole-second times."""
    start, end = window_text_bounds("window_text")
    return flag_writes.select(
        "ip",
        start.alias("window_start"),
        end.alias("window_end"),
        F.col("requests_count").cast("long").alias("requests"),
        F.col("click_rate").cast("long").alias("clicks"),
        F.col("transitions_rate").cast("long").alias("transitions"),
        "written_at",
        epoch_seconds("written_at").alias("flagged_at"),
        "window_text",
    )


def merged_entries(records: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per IP, its surviving write (the merge rule), with that write's time."""
    return _latest_entry(records, params, keep_written_at=True)


def _latest_entry(records: DataFrame, params: DetectionParams, keep_written_at: bool = False) -> DataFrame:
    # Latest write wins; ties go to the later window start (unreadable last),
    # then more requests, then more clicks (nulls lose: a struct with a null
    # field orders below one without). The trailing fields only make the pick
    # deterministic among writes equal in all of those.
    order = F.struct("written_at", "window_start", "requests", "clicks", "transitions",
                     "window_end", "window_text")
    payload = F.struct("window_start", "window_end", "requests", "clicks", "transitions",
                       "flagged_at", "written_at")
    latest = records.groupBy("ip").agg(F.max_by(payload, order).alias("e"))
    extra = [F.col("e.written_at").alias("written_at")] if keep_written_at else []
    return latest.select(
        "ip", "e.window_start", "e.window_end", "e.requests", "e.clicks", "e.transitions",
        "e.flagged_at",
        (F.col("e.flagged_at") + F.lit(params.ttl_seconds)).alias("expires_at"),
        *extra,
    )


def merge_flag_writes(flag_writes: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """One registry entry per IP from its surviving write.

    Exact copies change nothing and the result does not depend on the order
    the writes are merged in; a replayed write never extends a timer because
    ``flagged_at`` comes from the write itself.
    """
    return _latest_entry(flag_write_records(flag_writes), params)


def latest_flag_clock(flag_writes: DataFrame) -> int | None:
    """The greatest flagged_at, the default clock of the live views."""
    row = flag_writes.agg(F.max(epoch_seconds("written_at")).alias("c")).first()
    return None if row is None else row["c"]


def live_per_ip(flag_writes: DataFrame, clock: int | None = None,
                params: DetectionParams = DEFAULTS) -> DataFrame:
    """Registry entries live at ``clock`` under per-IP expiry.

    Only writes at or before the clock count; an IP is live while
    ``clock < latest flagged_at + ttl``.
    """
    if clock is None:
        clock = latest_flag_clock(flag_writes)
    records = flag_write_records(flag_writes)
    if clock is None:
        return _latest_entry(records, params).limit(0)
    seen = records.where(F.col("flagged_at") <= F.lit(clock))
    latest = _latest_entry(seen, params)
    return latest.where(F.lit(clock) < F.col("expires_at"))


def flag_episodes(flag_writes: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per IP, the periods it stood on the per-IP registry.

    An episode runs from a write until ttl after the last write that followed
    the previous one by less than ttl. ``writes`` counts rows, copies included.
    """
    stamped = flag_writes.select("ip", epoch_seconds("written_at").alias("flagged_at"))
    per_second = stamped.groupBy("ip", "flagged_at").agg(F.count(F.lit(1)).alias("n"))
    runs = run_starts(per_second, ["ip"], "flagged_at", params.ttl_seconds)
    return (per_second.join(runs, ["ip", "flagged_at"])
                      .groupBy("ip", "run_start")
                      .agg(F.max("flagged_at").alias("_last"), F.sum("n").cast("long").alias("writes"))
                      .select("ip",
                              F.col("run_start").alias("live_from"),
                              (F.col("_last") + F.lit(params.ttl_seconds)).alias("live_until"),
                              "writes"))


def registry_size_series(spark: SparkSession, flag_writes: DataFrame,
                         params: DetectionParams = DEFAULTS, step: int = 60) -> DataFrame:
    """Per clock ``c`` on a ``step`` grid: live IPs and writes in the last step.

    An IP is live at ``c`` with a write in ``(c - ttl, c]``. Each distinct
    (ip, second) marks the grid clocks it keeps live (ttl / step of them), so
    the work is a fixed fan-out per write followed by an aggregation; the clock
    grid itself comes from ``spark.range`` over the observed span.
    """
    ttl = params.ttl_seconds
    stamped = flag_writes.select("ip", epoch_seconds("written_at").alias("f"))
    bounds = stamped.agg(F.min("f").alias("lo"), F.max("f").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "clock BIGINT, live_ips BIGINT, writes BIGINT")
    lo, hi = bounds["lo"], bounds["hi"]
    first_clock = -(-lo // step) * step
    clocks = spark.range(first_clock, hi + ttl + step, step).select(F.col("id").alias("clock"))
    # Clocks c with f <= c < f + ttl, on the grid: from ceil(f/step)*step.
    per_ip = stamped.select("ip", "f").distinct().select(
        "ip",
        F.explode(F.sequence(
            F.ceil(F.col("f") / F.lit(step)).cast("long") * F.lit(step),
            F.ceil((F.col("f") + F.lit(ttl)) / F.lit(step)).cast("long") * F.lit(step) - F.lit(step),
            F.lit(step).cast("long"),
        )).alias("clock"),
    ).where(F.col("clock") >= F.lit(first_clock))
    live = per_ip.groupBy("clock").agg(F.count_distinct("ip").alias("live_ips"))
    writes = stamped.select(
        (F.ceil(F.col("f") / F.lit(step)).cast("long") * F.lit(step)).alias("clock")
    ).groupBy("clock").agg(F.count(F.lit(1)).alias("writes"))
    grid = clocks.where(F.col("clock") < F.lit(hi + ttl + step))
    return (grid.join(live, "clock", "left").join(writes, "clock", "left")
                .select("clock",
                        F.coalesce("live_ips", F.lit(0)).cast("long").alias("live_ips"),
                        F.coalesce("writes", F.lit(0)).cast("long").alias("writes")))


# ---------------------------------------------------------------- shared hash


def hash_write_records(hash_writes: DataFrame) -> DataFrame:
    """Typed shared-hash writes: summary fields and whole-second write times."""
    fields = summary_fields("summary")
    return hash_writes.select(
        "field",
        "summary",
        fields["ip"].alias("ip"),
        fields["clicks"].alias("clicks"),
        fields["transitions"].alias("transitions"),
        fields["requests"].alias("requests"),
        epoch_seconds("written_at").alias("written_at"),
    )


def parse_registry_summaries(hash_writes: DataFrame) -> DataFrame:
    """Every hash write with its summary as columns and a key check."""
    recs = hash_write_records(hash_writes)
    return recs.select(
        "field", "ip", "clicks", "transitions", "requests", "written_at",
        F.when(F.col("ip").isNotNull(), F.col("field") == F.col("ip")).alias("key_matches"),
    )


def shared_runs(hash_writes: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """When the shared hash existed: one row per run of writes.

    The run table has one row per distinct write second, however many writes
    land in it.
    """
    recs = hash_write_records(hash_writes)
    runs = run_starts(recs, [], "written_at", params.ttl_seconds)
    return (recs.join(runs, "written_at")
                .groupBy("run_start")
                .agg(F.max("written_at").alias("_last"),
                     F.count_distinct("written_at").alias("batches"),
                     F.count(F.lit(1)).alias("writes"),
                     F.count_distinct("field").alias("fields"))
                .select("run_start",
                        (F.col("_last") + F.lit(params.ttl_seconds)).alias("run_end"),
                        "batches", "writes", "fields"))


def latest_hash_clock(hash_writes: DataFrame) -> int | None:
    row = hash_writes.agg(F.max(epoch_seconds("written_at")).alias("c")).first()
    return None if row is None else row["c"]


def live_shared(hash_writes: DataFrame, clock: int | None = None,
                params: DetectionParams = DEFAULTS) -> DataFrame:
    """The shared hash as it stands at ``clock``: fields of the current run.

    Empty once ``clock >= last write + ttl``. Each field shows its latest
    write in the run (ties: more requests, then more clicks, nulls last, then
    the later summary text).
    """
    if clock is None:
        clock = latest_hash_clock(hash_writes)
    recs = hash_write_records(hash_writes)
    if clock is None:
        clock = 0
    seen = recs.where(F.col("written_at") <= F.lit(clock))
    # One row per write second, used twice below: materialise it once.
    runs = broadcast_if_small(run_starts(seen, [], "written_at", params.ttl_seconds), 1_000_000)
    current = (runs.groupBy().agg(F.max_by("run_start", "written_at").alias("run_start"),
                                  F.max("written_at").alias("last_write"))
                   .where(F.lit(clock) < F.col("last_write") + F.lit(params.ttl_seconds)))
    in_run = (seen.join(runs, "written_at")
                  .join(current, "run_start"))
    order = F.struct("written_at", "requests", "clicks", "summary")
    payload = F.struct("ip", "clicks", "transitions", "requests", "written_at", "last_write")
    latest = in_run.groupBy("field").agg(F.max_by(payload, order).alias("e"))
    return latest.select(
        "field", "e.ip", "e.clicks", "e.transitions", "e.requests",
        F.col("e.written_at").alias("last_written_at"),
        (F.col("e.last_write") + F.lit(params.ttl_seconds)).alias("expires_at"),
    )


def field_audit(hash_writes: DataFrame) -> DataFrame:
    """Hash fields that differ from their summary's address (or unreadable)."""
    recs = hash_write_records(hash_writes)
    odd = recs.where(F.col("ip").isNull() | (F.col("field") != F.col("ip")))
    return odd.groupBy("field", "ip").agg(
        F.count(F.lit(1)).alias("writes"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )
