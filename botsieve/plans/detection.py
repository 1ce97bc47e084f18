"""Detection and labelling jobs over the stored request tables.

Each function takes a session and the folder holding the tables and returns
the job's result as a DataFrame. Some store a lookup table or check its size
while the result is being planned, which runs Spark jobs before the caller acts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import DEFAULTS, DetectionParams
from botsieve.functions.columns import aligned_start
from botsieve.operators import label as L
from botsieve.operators import registry as R
from botsieve.operators import windows as Wn
from botsieve.operators.joins import broadcast_if_small
from botsieve.operators.requests import classify_requests, valid_requests
from botsieve.session import checkpoint_root
from botsieve.sources.tables import read_table

LABEL_COLUMNS = ["ip", "event_time", "event_type", "url", "received_at", "is_bot"]
REPLAY_COLUMNS = ["ip", "event_time", "event_type", "url", "received_at", "batch_id", "is_bot"]


def requests_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_requests")


def classified_requests(spark: SparkSession, base_dir: str,
                        params: DetectionParams = DEFAULTS) -> DataFrame:
    """Each valid request as click or transition, with its event timestamp."""
    return classify_requests(requests_table(spark, base_dir), params)


def ip_window_counts(spark: SparkSession, base_dir: str,
                     params: DetectionParams = DEFAULTS) -> DataFrame:
    """Requests, clicks and transitions per IP and epoch-aligned window."""
    return Wn.window_counts(requests_table(spark, base_dir), params)


def bot_windows(spark: SparkSession, base_dir: str,
                params: DetectionParams = DEFAULTS) -> DataFrame:
    """IPs and windows reaching the threshold under the event-time policy."""
    return Wn.detect_event_time(requests_table(spark, base_dir), params, inclusive=True)


def batch_window_counts(spark: SparkSession, base_dir: str,
                        params: DetectionParams = DEFAULTS) -> DataFrame:
    """Counts per arrival batch, IP and batch-anchored window."""
    return Wn.anchored_window_counts(requests_table(spark, base_dir), params)


def batch_bot_windows(spark: SparkSession, base_dir: str,
                      params: DetectionParams = DEFAULTS) -> DataFrame:
    """Anchored windows over the threshold (strict), with the stored summary."""
    return Wn.detect_per_batch(requests_table(spark, base_dir), params, inclusive=False)


def flag_log(spark: SparkSession, base_dir: str, params: DetectionParams = DEFAULTS) -> DataFrame:
    """The per-IP registry's flag log rebuilt from requests by event time."""
    flagged = Wn.qualified_windows(requests_table(spark, base_dir), params)
    return flagged.select(
        "ip", "window_start", "window_end", "requests", "clicks", "transitions",
        "flagged_at", "last_write",
        (F.col("last_write") + F.lit(params.ttl_seconds)).alias("expires_at"),
    )


def asof_labels(spark: SparkSession, base_dir: str, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Valid requests labelled by the event-time as-of rule."""
    return L.label_asof(requests_table(spark, base_dir), params).select(*LABEL_COLUMNS)


def replay_labels(spark: SparkSession, base_dir: str, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Valid requests labelled by replaying the per-batch policy (per-IP expiry)."""
    return L.label_replay(requests_table(spark, base_dir), params).select(*REPLAY_COLUMNS)


def replay_shared_labels(spark: SparkSession, base_dir: str,
                         params: DetectionParams = DEFAULTS) -> DataFrame:
    """Valid requests labelled by replay with one shared blocklist timer."""
    return L.label_replay_shared(requests_table(spark, base_dir), params).select(*REPLAY_COLUMNS)


def ever_flagged_labels(spark: SparkSession, base_dir: str,
                        params: DetectionParams = DEFAULTS) -> DataFrame:
    """Valid requests labelled by whether their IP was ever flagged."""
    return L.label_ever_flagged(requests_table(spark, base_dir), params).select(*LABEL_COLUMNS)


def snapshot_labels(spark: SparkSession, base_dir: str, clock: int | None = None,
                    params: DetectionParams = DEFAULTS) -> DataFrame:
    """Every request labelled by the per-IP registry live at one clock."""
    live = R.live_per_ip(read_table(spark, base_dir, "flag_writes"), clock, params)
    rows = requests_table(spark, base_dir)
    return L.label_by_ip_set(rows, live, broadcast_limit=L.BROADCAST_IP_LIMIT).select(*LABEL_COLUMNS)


def hash_registry_labels(spark: SparkSession, base_dir: str, clock: int | None = None,
                         params: DetectionParams = DEFAULTS) -> DataFrame:
    """Every request labelled by the shared hash's fields live at one clock."""
    live = R.live_shared(read_table(spark, base_dir, "hash_writes"), clock, params)
    rows = requests_table(spark, base_dir)
    return L.label_by_ip_set(rows, live, ip_col="field",
                             broadcast_limit=L.BROADCAST_IP_LIMIT).select(*LABEL_COLUMNS)


def first_flag_latency(spark: SparkSession, base_dir: str,
                       params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per bot IP: time and requests from its first request until it qualified.

    The first qualification per IP is a small table, joined to the rows by a
    size-checked broadcast, so only bot IPs' rows are aggregated.
    """
    requests = requests_table(spark, base_dir)
    first_q = (Wn.qualified_windows(requests, params)
                 .groupBy("ip").agg(F.min("flagged_at").alias("first_qualified")))
    first_q = broadcast_if_small(first_q, L.BROADCAST_IP_LIMIT)
    joined = valid_requests(requests).select("ip", "event_time").join(first_q, "ip")
    return joined.groupBy("ip", "first_qualified").agg(
        F.min("event_time").alias("first_seen"),
        F.count(F.when(F.col("event_time") < F.col("first_qualified"), 1)).alias("requests_before"),
    ).select("ip", "first_seen", "first_qualified",
             (F.col("first_qualified") - F.col("first_seen")).alias("latency_seconds"),
             "requests_before")


def window_count_histogram(spark: SparkSession, base_dir: str,
                           params: DetectionParams = DEFAULTS) -> DataFrame:
    """How many IP windows hold each request count."""
    counts = Wn.window_counts(requests_table(spark, base_dir), params)
    per_ip = counts.groupBy("requests", "ip").agg(F.count(F.lit(1)).alias("w"))
    return per_ip.groupBy("requests").agg(
        F.sum("w").cast("long").alias("windows"), F.count(F.lit(1)).alias("ips"))


def window_threshold_grid(spark: SparkSession, base_dir: str,
                          window_sizes: tuple[int, ...] = (5, 10, 30, 60),
                          thresholds: tuple[int, ...] = (10, 20, 50, 100),
                          params: DetectionParams = DEFAULTS) -> DataFrame:
    """Flagged windows and IPs for each (window size, threshold) pair.

    Rows are reduced to one per IP and second first; each reduced row then
    feeds one window per size, so the input is scanned once for the grid. Only
    windows that reach the least threshold are kept.
    """
    counts = Wn.window_counts_by_size(requests_table(spark, base_dir), window_sizes, params).where(
        F.col("requests") >= min(thresholds))
    # Per size and IP: flagged windows at each threshold; an IP is flagged at a
    # threshold when it has any, so distinct IPs become a plain count.
    per_ip = counts.groupBy("window_seconds", "ip").agg(
        *[F.count(F.when(F.col("requests") >= t, 1)).alias(f"w_{t}") for t in thresholds])
    aggs = []
    for t in thresholds:
        aggs += [F.sum(f"w_{t}").alias(f"w_{t}"), F.count(F.when(F.col(f"w_{t}") > 0, 1)).alias(f"i_{t}")]
    per_size = per_ip.groupBy("window_seconds").agg(*aggs)
    grid = F.array(*[F.struct(F.lit(t).alias("threshold"),
                              F.col(f"w_{t}").alias("flagged_windows"),
                              F.col(f"i_{t}").alias("flagged_ips")) for t in thresholds])
    sizes_df = per_size.sparkSession.createDataFrame([(w,) for w in window_sizes], "window_seconds INT")
    full = sizes_df.join(per_size, "window_seconds", "left")
    return full.select("window_seconds", F.inline(grid)).select(
        F.col("window_seconds").cast("int"),
        F.col("threshold").cast("int"),
        F.coalesce("flagged_windows", F.lit(0)).cast("long").alias("flagged_windows"),
        F.coalesce("flagged_ips", F.lit(0)).cast("long").alias("flagged_ips"),
    )


def policy_comparison(spark: SparkSession, base_dir: str,
                      params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per IP flagged by either policy: its flagged windows under each."""
    requests = requests_table(spark, base_dir)
    et = (Wn.detect_event_time(requests, params, inclusive=True)
            .groupBy("ip").agg(F.count(F.lit(1)).alias("event_time_windows")))
    pb = (Wn.detect_per_batch(requests, params, inclusive=False)
            .groupBy("ip").agg(F.count(F.lit(1)).alias("per_batch_windows")))
    return et.join(pb, "ip", "full").select(
        "ip",
        F.coalesce("event_time_windows", F.lit(0)).cast("long").alias("event_time_windows"),
        F.coalesce("per_batch_windows", F.lit(0)).cast("long").alias("per_batch_windows"),
    )


def _second_and_batch_counts(requests: DataFrame, params: DetectionParams) -> DataFrame:
    """Valid rows counted per IP, event second and arrival batch, stored for several uses."""
    checkpoint_root(requests.sparkSession)
    return (L.with_arrival_batch(valid_requests(requests), params)
             .groupBy("ip", "event_time", "batch_id").agg(F.count(F.lit(1)).alias("n")).checkpoint())


def label_disagreement(spark: SparkSession, base_dir: str,
                       params: DetectionParams = DEFAULTS) -> DataFrame:
    """IPs whose bot-row counts differ between as-of and per-batch replay.

    Both labels depend only on (ip, event second, arrival batch), so rows are
    first counted per such key (combined map-side) and the keys are labelled.
    """
    requests = requests_table(spark, base_dir)
    keys = (L.with_arrival_batch(valid_requests(requests), params)
              .groupBy("ip", "event_time", "batch_id").agg(F.count(F.lit(1)).alias("n")))
    asof = L.label_covered(keys, L.asof_intervals(requests, params), ["ip"], "event_time",
                           "live_from", "live_until", params.ttl_seconds, "asof_bot")
    both = L.label_covered(asof, L.replay_intervals(requests, params), ["ip"], "batch_id",
                           "flag_batch", "flag_until", params.ttl_batches, "replay_bot")
    per_ip = both.groupBy("ip").agg(
        F.sum("n").cast("long").alias("requests"),
        F.sum(F.when(F.col("asof_bot"), F.col("n")).otherwise(0)).cast("long").alias("asof_bot_rows"),
        F.sum(F.when(F.col("replay_bot"), F.col("n")).otherwise(0)).cast("long").alias("replay_bot_rows"),
    )
    return per_ip.where(F.col("asof_bot_rows") != F.col("replay_bot_rows"))


def _asof_labelled_counts(requests: DataFrame, params: DetectionParams, *extra) -> DataFrame:
    """Valid rows counted per (ip, event second, extra keys), labelled as-of."""
    return _asof_labelled_counts_of(requests, requests, params, *extra)


def _asof_labelled_counts_of(rows: DataFrame, requests: DataFrame, params: DetectionParams,
                             *extra) -> DataFrame:
    """Valid ``rows`` counted per (ip, event second, extra keys) and labelled
    by the as-of rule detected over all of ``requests``."""
    keys = valid_requests(rows).groupBy("ip", "event_time", *extra).agg(F.count(F.lit(1)).alias("n"))
    return L.label_covered(keys, L.asof_intervals(requests, params), ["ip"], "event_time",
                           "live_from", "live_until", params.ttl_seconds, "is_bot")


def bot_share_by_hour(spark: SparkSession, base_dir: str,
                      params: DetectionParams = DEFAULTS) -> DataFrame:
    """Hour by hour: requests, bot requests and their share, IPs and bot IPs."""
    labelled = _asof_labelled_counts(requests_table(spark, base_dir), params)
    per_ip = labelled.groupBy(aligned_start("event_time", 3600).alias("hour_start"), "ip").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("is_bot"), F.col("n")).otherwise(0)).alias("b"))
    hourly = per_ip.groupBy("hour_start").agg(
        F.sum("n").cast("long").alias("requests"),
        F.sum("b").cast("long").alias("bot_requests"),
        F.count(F.lit(1)).alias("ips"),
        F.count(F.when(F.col("b") > 0, 1)).alias("bot_ips"),
    )
    return hourly.select("hour_start", "requests", "bot_requests",
                         (F.col("bot_requests") / F.col("requests")).alias("bot_share"),
                         "ips", "bot_ips")


def post_id(url: str = "url"):
    """Digits right after the first ``/post/`` of a URL (null if none or over 18)."""
    after = F.get(F.split(F.col(url), "/post/", 2), 1)
    digits = F.regexp_extract(after, r"^([0-9]+)", 1)
    return F.when((F.length(digits) > 0) & (F.length(digits) <= 18), digits.cast("long"))


def bot_post_targets(spark: SparkSession, base_dir: str,
                     params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per post: requests, bot and other requests, and bot IPs."""
    requests = requests_table(spark, base_dir)
    with_post = requests.withColumn("post_id", post_id()).where(F.col("post_id").isNotNull())
    labelled = _asof_labelled_counts_of(with_post, requests, params, "post_id")
    per_ip = labelled.groupBy("post_id", "ip").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("is_bot"), F.col("n")).otherwise(0)).alias("b"))
    per_post = per_ip.groupBy("post_id").agg(
        F.sum("n").cast("long").alias("requests"),
        F.sum("b").cast("long").alias("bot_requests"),
        F.count(F.when(F.col("b") > 0, 1)).alias("bot_ips"),
    )
    return per_post.select("post_id", "requests", "bot_requests",
                           (F.col("requests") - F.col("bot_requests")).alias("other_requests"),
                           "bot_ips")


def label_policy_totals(spark: SparkSession, base_dir: str,
                        params: DetectionParams = DEFAULTS) -> DataFrame:
    """Rows, bot rows and bot IPs under each labelling policy, side by side.

    No policy needs row-level labels here: rows are counted per IP (snapshot,
    hash registry, ever flagged), per IP and event second (as-of) or per IP
    and arrival batch (replays), and those counts are labelled and summed.
    The finest counts are stored once, and the coarser ones come from them.
    """
    requests = requests_table(spark, base_dir)
    all_per_ip = requests.groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    counts = _second_and_batch_counts(requests, params)
    counted_by = lambda *keys: counts.groupBy(*keys).agg(F.sum("n").alias("n"))
    valid_per_ip, per_batch = counted_by("ip"), counted_by("ip", "batch_id")
    live = R.live_per_ip(read_table(spark, base_dir, "flag_writes"), None, params)
    fields = R.live_shared(read_table(spark, base_dir, "hash_writes"), None, params)
    policies = {
        "label_snapshot": L.label_by_ip_set(all_per_ip, live, broadcast_limit=L.BROADCAST_IP_LIMIT),
        "label_by_hash_registry": L.label_by_ip_set(all_per_ip, fields, ip_col="field",
                                                    broadcast_limit=L.BROADCAST_IP_LIMIT),
        "label_ever_flagged": L.label_by_ip_set(valid_per_ip, L.flagged_ips(requests, params)),
        "label_asof": L.label_covered(counted_by("ip", "event_time"), L.asof_intervals(requests, params), ["ip"],
                                      "event_time", "live_from", "live_until", params.ttl_seconds, "is_bot"),
        "label_replay": L.label_covered(per_batch, L.replay_intervals(requests, params), ["ip"],
                                        "batch_id", "flag_batch", "flag_until", params.ttl_batches,
                                        "is_bot"),
        "label_replay_shared_ttl": L.label_batches_shared(per_batch, requests, params),
    }
    totals = None
    for name, counted in policies.items():
        per_ip = counted.groupBy("ip").agg(
            F.sum("n").alias("n"), F.sum(F.when(F.col("is_bot"), F.col("n")).otherwise(0)).alias("b"))
        t = per_ip.agg(
            F.sum("n").cast("long").alias("rows"),
            F.sum("b").cast("long").alias("bot_rows"),
            F.count(F.when(F.col("b") > 0, 1)).alias("bot_ips"),
        ).select(F.lit(name).alias("policy"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                 F.coalesce("bot_rows", F.lit(0)).cast("long").alias("bot_rows"), "bot_ips")
        totals = t if totals is None else totals.unionByName(t)
    return totals


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Per reviewed IP: its latest verdict (a tie at that time counts as bot)
    and its number of reviews."""
    return reviews.groupBy("ip").agg(
        F.max(F.struct("reviewed_at", "is_bot")).getField("is_bot").alias("verdict"),
        F.count(F.lit(1)).alias("reviews"),
    )


def peak_window_per_ip(requests: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per IP: valid requests and its busiest window's count."""
    counts = Wn.window_counts(requests, params)
    return counts.groupBy("ip").agg(
        F.sum("requests").cast("long").alias("requests"),
        F.max("requests").alias("peak"),
        F.count(F.when(F.col("requests") >= params.threshold, 1)).alias("flagged_windows"),
    )


def review_agreement(spark: SparkSession, base_dir: str,
                     params: DetectionParams = DEFAULTS) -> DataFrame:
    """Reviewed IPs: verdict against the threshold rule (caught, missed, ...)."""
    verdicts = latest_verdicts(read_table(spark, base_dir, "ip_reviews"))
    per_ip = peak_window_per_ip(requests_table(spark, base_dir), params)
    joined = verdicts.join(per_ip, "ip", "left")
    flagged = F.coalesce(F.col("flagged_windows"), F.lit(0))
    outcome = (F.when(F.col("verdict") & (flagged > 0), "caught")
                .when(F.col("verdict"), "missed")
                .when(flagged > 0, "false_alarm")
                .otherwise("clear"))
    return joined.select(
        "ip", "verdict", "reviews",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        flagged.cast("long").alias("flagged_windows"),
        outcome.alias("outcome"),
    )


def threshold_sweep(spark: SparkSession, base_dir: str, max_threshold: int = 100,
                    params: DetectionParams = DEFAULTS) -> DataFrame:
    """For thresholds 1..max: flagged IPs and agreement with analysts.

    Each IP's busiest window decides every threshold at once: it is flagged at
    k exactly when its peak reaches k. IPs are reduced to counts per capped
    peak and verdict (at most ``max_threshold`` rows), which are expanded to
    the thresholds they reach.
    """
    verdicts = latest_verdicts(read_table(spark, base_dir, "ip_reviews")).select("ip", "verdict")
    peaks = peak_window_per_ip(requests_table(spark, base_dir), params).select("ip", "peak")
    joined = peaks.join(verdicts, "ip", "full")
    capped = F.least(F.coalesce(F.col("peak"), F.lit(0)), F.lit(max_threshold))
    per_peak = joined.groupBy(capped.alias("peak")).agg(
        F.count(F.col("peak")).alias("ips"),
        F.count(F.when(F.col("verdict"), 1)).alias("bots"),
        F.count(F.when(~F.col("verdict"), 1)).alias("humans"),
    )
    grid = F.sequence(F.lit(1), F.lit(max_threshold))
    expanded = per_peak.select("peak", "ips", "bots", "humans", F.explode(grid).alias("threshold"))
    reached = F.col("peak") >= F.col("threshold")
    per_threshold = expanded.groupBy("threshold").agg(
        F.sum(F.when(reached, F.col("ips")).otherwise(0)).alias("flagged_ips"),
        F.sum(F.when(reached, F.col("bots")).otherwise(0)).alias("true_pos"),
        F.sum(F.when(reached, F.col("humans")).otherwise(0)).alias("false_pos"),
        F.sum(F.when(~reached, F.col("bots")).otherwise(0)).alias("false_neg"),
    )
    thresholds = spark.range(1, max_threshold + 1).select(F.col("id").cast("int").alias("threshold"))
    return thresholds.join(per_threshold, "threshold", "left").select(
        "threshold",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("flagged_ips", "true_pos", "false_pos", "false_neg")],
    )


def fit_request_threshold(spark: SparkSession, base_dir: str, max_threshold: int = 100,
                          params: DetectionParams = DEFAULTS) -> DataFrame:
    """The threshold with the best F1 against analysts' verdicts (smallest on ties)."""
    sweep = threshold_sweep(spark, base_dir, max_threshold, params)
    tp, fp, fn = (F.col(c).cast("double") for c in ("true_pos", "false_pos", "false_neg"))
    scored = sweep.select(
        "threshold", "true_pos", "false_pos", "false_neg",
        F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0).alias("recall"),
    )
    p, r = F.col("precision"), F.col("recall")
    scored = scored.withColumn("f1", F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0))
    return scored.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1)


def requests_with_row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored requests with a stable row id.

    The table has no key and holds exact copies, so the id comes from where a
    row is stored: its file within the table and its position in that file.
    Rereading the same files gives the same ids, also after the table's folder
    has moved; no sort or shuffle is needed to assign them.
    """
    rows = requests_table(spark, base_dir).select(
        "*", F.substring_index("_metadata.file_path", "/web_requests.parquet", -1).alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return rows.withColumn(
        "id", F.sha2(F.concat_ws(":", F.col("_file"), F.col("_row").cast("string")), 256)
    ).drop("_file", "_row")


def labelled_report(spark: SparkSession, base_dir: str,
                    params: DetectionParams = DEFAULTS) -> DataFrame:
    """The six-column report of as-of labelled requests with stable unique ids."""
    rows = requests_with_row_ids(spark, base_dir)
    labelled = L.label_covered(
        valid_requests(rows), L.asof_intervals(requests_table(spark, base_dir), params),
        ["ip"], "event_time", "live_from", "live_until", params.ttl_seconds, "is_bot")
    return labelled.select("id", "ip", "event_time", "event_type", "url", "is_bot")
