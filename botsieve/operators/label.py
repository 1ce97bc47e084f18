"""Labelling requests as bot or not under each blocklist reading.

* as-of (event time): an IP is a bot from each qualifying request for ttl.
* replay (arrival batches, per-IP expiry): flagged in batch f, the IP's rows of
  batches f .. f + ttl/batch - 1 are bot rows.
* replay with one shared timer: the whole blocklist lives while writes keep
  coming less than ttl apart.
* ever flagged: any flagged window anywhere.
* snapshot / hash registry: the registry as it stands at one clock.

Every labeller keeps one output row per input row (copies stay copies): the
lookups are left joins against tables unique per join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.config import DEFAULTS, DetectionParams
from botsieve.functions.columns import floor_div
from botsieve.operators.cover import label_covered
from botsieve.operators.joins import broadcast_if_small
from botsieve.operators.requests import valid_requests, with_arrival_batch
from botsieve.operators.runs import run_starts
from botsieve.operators.windows import anchored_window_counts, qualified_windows, window_counts
from botsieve.session import checkpoint_root


def asof_intervals(requests: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per flagged window, the event-time span its qualifying rows keep the IP
    listed: ``[flagged_at, last_write + ttl)``.

    Qualifying seconds of one window lie less than the window length apart, so
    with ``ttl >= window`` the union of their ``[q, q + ttl)`` spans is one
    interval.
    """
    if params.ttl_seconds < params.window_seconds:
        raise ValueError("as-of labelling needs ttl_seconds >= window_seconds")
    flagged = qualified_windows(requests, params)
    return flagged.select(
        "ip",
        F.col("flagged_at").alias("live_from"),
        (F.col("last_write") + F.lit(params.ttl_seconds)).alias("live_until"),
    )


def label_asof(requests: DataFrame, params: DetectionParams = DEFAULTS,
               out_col: str = "is_bot") -> DataFrame:
    """Valid rows, each labelled by whether its IP qualified within ttl before it."""
    valid = valid_requests(requests)
    return label_covered(valid, asof_intervals(requests, params), ["ip"], "event_time",
                         "live_from", "live_until", params.ttl_seconds, out_col)


def flagged_batches(requests: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Distinct (ip, flagged batch) pairs of the per-batch policy (``> threshold``)."""
    counts = anchored_window_counts(requests, params, min_batch_rows=params.threshold + 1)
    return (counts.where(F.col("requests") > params.threshold)
                  .select("ip", F.col("batch_id").alias("flag_batch")).distinct())


def replay_intervals(requests: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per flagged (ip, batch f), the batches it labels: ``[f, f + ttl/batch)``."""
    return flagged_batches(requests, params).withColumn(
        "flag_until", F.col("flag_batch") + F.lit(params.ttl_batches))


def label_replay(requests: DataFrame, params: DetectionParams = DEFAULTS,
                 out_col: str = "is_bot") -> DataFrame:
    """Valid rows with ``batch_id``, labelled by per-batch replay with per-IP expiry."""
    rows = with_arrival_batch(valid_requests(requests), params)
    return label_covered(rows, replay_intervals(requests, params), ["ip"], "batch_id",
                         "flag_batch", "flag_until", params.ttl_batches, out_col)


def shared_runs_of_batches(flags: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Runs of write batches under one shared timer.

    ``flags`` holds (ip, flag_batch). Returns per write batch its run's start
    and the batch at which the run's hash expires (last write + ttl batches).
    The table has at most one row per arrival batch, whatever the data volume.
    """
    span = params.ttl_batches
    writes = flags.select(F.col("flag_batch").alias("write_batch")).distinct()
    # One row per write batch, used twice below: materialise it once.
    runs = broadcast_if_small(run_starts(writes, [], "write_batch", span), BROADCAST_IP_LIMIT)
    ends = runs.groupBy("run_start").agg((F.max("write_batch") + F.lit(span)).alias("run_end"))
    return runs.join(ends, "run_start")


def label_replay_shared(requests: DataFrame, params: DetectionParams = DEFAULTS,
                        out_col: str = "is_bot") -> DataFrame:
    """Valid rows with ``batch_id``, labelled by replay with one shared timer.

    A batch sees the IPs flagged so far in the current run of writes; the run
    ends, and the hash empties, ttl after its last write. Every arrival batch
    lies in one run at most, so rows look up their run and then the IP's first
    flag in it: one row for each IP and run, however long the run lasts.
    """
    return label_batches_shared(with_arrival_batch(valid_requests(requests), params), requests, params, out_col)


def label_batches_shared(rows: DataFrame, requests: DataFrame, params: DetectionParams = DEFAULTS,
                         out_col: str = "is_bot") -> DataFrame:
    """``rows`` (ip, batch_id and more) labelled as ``label_replay_shared`` does, by flags found in ``requests``."""
    listed = broadcast_if_small(shared_replay_intervals(requests, params), BROADCAST_IP_LIMIT)
    return label_listed(rows, listed, "batch_id", params, out_col)


def label_listed(rows: DataFrame, listed: DataFrame, batch_col: str, params: DetectionParams = DEFAULTS,
                 out_col: str = "is_bot") -> DataFrame:
    """``rows``, each labelled by whether its IP is on the shared blocklist in arrival batch ``batch_col``.

    ``listed`` is the materialised result of ``shared_intervals``. It is joined
    as it is, so the lookup has one row per IP and run even if a run lasts for
    months. A run is found by slices of the time-to-live; no run is shorter, so
    a slice meets two runs at most.
    """
    size, t = params.ttl_batches, F.col(batch_col)
    slices = listed.select("run_start", "run_end").distinct().select(
        F.struct("run_start", "run_end").alias("run"),
        F.explode(F.sequence(floor_div("run_start", size), floor_div(F.col("run_end") - 1, size))).alias("_slice"))
    runs = broadcast_if_small(slices.groupBy("_slice").agg(F.collect_list("run").alias("_runs")), BROADCAST_IP_LIMIT)
    live = F.filter("_runs", lambda run: (run["run_start"] <= t) & (t < run["run_end"]))
    in_run = rows.withColumn("_slice", floor_div(t, size)).join(runs, "_slice", "left").withColumn(
        "run_start", F.get(live, F.lit(0))["run_start"])
    labelled = in_run.join(listed.select("ip", "run_start", "live_from"), ["ip", "run_start"], "left")
    return labelled.select(*rows.columns, F.coalesce(F.col("live_from") <= t, F.lit(False)).alias(out_col))


def shared_replay_intervals(requests: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per IP and run of write batches: from its first flag in the run to the
    batch at which the run's shared timer runs out."""
    # Flagged (ip, batch) pairs are few and feed three steps: materialise them
    # once in the checkpoint folder instead of recomputing the detection.
    checkpoint_root(requests.sparkSession)
    return shared_intervals(flagged_batches(requests, params).checkpoint(), params)


def shared_intervals(flags: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """``shared_replay_intervals`` from the flags themselves (ip, flag_batch)."""
    runs = shared_runs_of_batches(flags, params)
    return (flags.join(runs, flags.flag_batch == runs.write_batch)
                 .groupBy("ip", "run_start", "run_end")
                 .agg(F.min("flag_batch").alias("live_from")))


def flagged_ips(requests: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Distinct IPs with at least one event-time window reaching the threshold."""
    counts = window_counts(requests, params)
    return counts.where(F.col("requests") >= params.threshold).select("ip").distinct()


# Largest IP set shipped to every task (about 100 MB of addresses); a larger
# set is joined with a shuffle instead.
BROADCAST_IP_LIMIT = 2_000_000


def label_by_ip_set(rows: DataFrame, ips: DataFrame, ip_col: str = "ip",
                    out_col: str = "is_bot", broadcast_limit: int | None = None) -> DataFrame:
    """Label rows true when their IP is in ``ips`` (exact strings).

    ``ips`` is made unique first, so the left join keeps one row per input row.
    With ``broadcast_limit``, the set is materialised in the checkpoint folder
    and counted; it is broadcast (no shuffle of ``rows``) only when it holds
    at most that many addresses, and joined by a shuffle otherwise.
    """
    marked = ips.select(F.col(ip_col).alias("_listed_ip")).distinct().withColumn("_listed", F.lit(True))
    marked = broadcast_if_small(marked, broadcast_limit)
    joined = rows.join(marked, rows["ip"] == marked["_listed_ip"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_listed"), F.lit(False))).drop(
        "_listed_ip", "_listed")


def label_ever_flagged(requests: DataFrame, params: DetectionParams = DEFAULTS,
                       out_col: str = "is_bot") -> DataFrame:
    """Valid rows labelled by whether their IP was ever flagged anywhere."""
    return label_by_ip_set(valid_requests(requests), flagged_ips(requests, params), out_col=out_col,
                           broadcast_limit=BROADCAST_IP_LIMIT)
