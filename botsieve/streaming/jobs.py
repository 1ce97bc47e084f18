"""Structured Streaming jobs over the request feeds.

Each job reads a feed as a stream, does its per-micro-batch work in
``foreachBatch`` with the same DataFrame operators the table jobs use, and
writes batch-keyed outputs (see ``botsieve.streaming.store``), so a restart
from the checkpoint, or a retried batch, adds no duplicate rows.

Both bot filters keep every valid record however late it arrives. Late
records can change earlier decisions (a window qualifies sooner, a batch gains
a flag), so each micro-batch appends labels for its own records and, apart from
them, corrections for earlier records whose label may have changed; readers
take the latest correction of a record where there is one. The final report
after all input equals the table job over the same records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from botsieve.config import DEFAULTS, DetectionParams
from botsieve.functions.columns import arrival_batch, epoch_seconds
from botsieve.functions.request_json import with_parsed_request
from botsieve.operators import label as L
from botsieve.operators import windows as Wn
from botsieve.operators.cover import label_covered
from botsieve.operators.joins import broadcast_if_small, join_lookup
from botsieve.operators.parse import ingest_spool_lines, message_requests, parsed_messages, rows_where
from botsieve.session import apply_required_conf, checkpoint_root
from botsieve.sources.kafka import lines_to_kafka
from botsieve.sources.spool import number_lines, text_blocks
from botsieve.sources.tables import deal, read_stream, read_table
from botsieve.streaming.event_filter import LINE_KEY, MESSAGE_KEY, FilterStore, label_batch
from botsieve.streaming.late_filter import label_batch_dropping_late
from botsieve.streaming.store import BATCH_COLUMN, PARQUET, Sink, latest_versions, read_batches, write_batch

REQUEST_KEY = ["topic_partition", "msg_offset"]

STORED_REQUEST = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("url", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])

LABEL_VERSION = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("is_bot", T.BooleanType()),
])

REPORT_COLUMNS = [f.name for f in LABEL_VERSION.fields]


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint and outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def _trigger(writer, available_now: bool, interval_seconds: int):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{interval_seconds} seconds")


def record_id(partition: str = "topic_partition", offset: str = "msg_offset"):
    """Stable unique id of a broker record: a hash of its coordinates."""
    return F.sha2(F.concat_ws(":", F.lit("request"), F.col(partition).cast("string"),
                              F.col(offset).cast("string")), 256)


HOUR = T.StructField("hour", T.LongType())


def _arrival_hour():
    return F.floor(F.unix_micros("broker_time") / F.lit(3_600_000_000)).cast("long")


def _hours(lo: int, hi: int):
    """Filter on the stored ``hour`` partition column for times in [lo, hi)."""
    return F.col("hour").between(F.lit(lo // 3600), F.lit((hi - 1) // 3600))


def _stored_requests(spark: SparkSession, paths: StreamPaths, upto: int) -> DataFrame:
    return read_batches(spark, paths.table("requests"), STORED_REQUEST, upto=upto, partition_fields=(HOUR,))


def _parse_and_store(df: DataFrame, batch_id: int, paths: StreamPaths) -> DataFrame:
    """Parse one micro-batch, store its quarantine and valid records; return the latter.

    Stored records are partitioned by the ``hour`` of their arrival, so later
    batches read only the hours they can affect.
    """
    parsed = parsed_messages(df, *REQUEST_KEY).persist()
    try:
        quarantine = rows_where(parsed, [*REQUEST_KEY, "broker_time", "payload"], False)
        write_batch(quarantine.select(*[f.name for f in QUARANTINE.fields]), paths.table("quarantine"), batch_id)
        valid = rows_where(parsed, [*REQUEST_KEY, "broker_time"], True)
        stored = valid.select(*[f.name for f in STORED_REQUEST.fields]).withColumn(
            "hour", _arrival_hour())
        write_batch(stored, paths.table("requests"), batch_id, partition_by=("hour",))
    finally:
        parsed.unpersist()
    return _stored_requests(df.sparkSession, paths, batch_id).where(F.col(BATCH_COLUMN) == F.lit(batch_id))


# ---------------------------------------------------------------- parse only


def start_message_parser(spark: SparkSession, base_dir: str, root: str,
                         available_now: bool = True, interval_seconds: int = 10,
                         max_files_per_trigger: int | None = None,
                         source: DataFrame | None = None) -> StreamingQuery:
    """Continuously parse broker records into the requests table and quarantine."""
    paths = StreamPaths(root)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        _parse_and_store(df, batch_id, paths)

    stream = source if source is not None else read_stream(
        spark, base_dir, "request_messages", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", paths.checkpoint)
    return _trigger(writer, available_now, interval_seconds).start()


def parsed_requests(spark: SparkSession, root: str) -> DataFrame:
    """The requests table a message parser wrote."""
    stored = read_batches(spark, StreamPaths(root).table("requests"), STORED_REQUEST)
    return stored.select("topic_partition", "msg_offset", "ip", "event_time", "event_type", "url")


KIND = T.StructField("kind", T.StringType())


def _write_labels(labelled: DataFrame, batch_id: int, paths: StreamPaths, report: Sink = PARQUET) -> None:
    """Store labels of this micro-batch's records apart from corrections of earlier ones."""
    kind = F.when(F.col(BATCH_COLUMN) == F.lit(batch_id), "first").otherwise("correction")
    write_batch(labelled.withColumn("id", record_id()).select(*REPORT_COLUMNS, kind.alias("kind")),
                paths.table("report"), batch_id, ("kind",), report)


# ------------------------------------------------------ event-time bot filter


def _event_time_batch(df: DataFrame, batch_id: int, paths: StreamPaths,
                      params: DetectionParams, report: Sink = PARQUET, registry: Sink = PARQUET,
                      drop_late: bool = False) -> None:
    """Parse one micro-batch of broker records, keep its quarantine, and flag and label the valid ones."""
    _filter_parsed(parsed_messages(df, *REQUEST_KEY), batch_id, FilterStore(paths.root, MESSAGE_KEY, report, registry),
                   ["broker_time", "payload"], params, drop_late)


def _filter_parsed(parsed: DataFrame, batch_id: int, store: FilterStore, raw: list[str], params: DetectionParams,
                   drop_late: bool = False) -> None:
    """Quarantine the records of a micro-batch that failed to parse, with their ``raw`` columns, and filter the rest."""
    parsed = parsed.persist()
    try:
        bad = rows_where(parsed, [*store.key_names, *raw], False)
        write_batch(bad.select(*store.key_names, *raw, "reason"), f"{store.root}/quarantine", batch_id)
        if drop_late:
            label_batch_dropping_late(rows_where(parsed, [*store.key_names, "broker_time"], True), batch_id, store, params)
        else:
            label_batch(rows_where(parsed, store.key_names, True), batch_id, store, params)
    finally:
        parsed.unpersist()


def start_event_time_filter(spark: SparkSession, base_dir: str, root: str,
                            params: DetectionParams = DEFAULTS, available_now: bool = True,
                            interval_seconds: int = 10,
                            max_files_per_trigger: int | None = None,
                            source: DataFrame | None = None,
                            report: Sink = PARQUET, registry: Sink = PARQUET,
                            drop_late: bool = False) -> StreamingQuery:
    """Event-time bot filter: parse, flag windows reaching the threshold, and
    store every record labelled against the per-IP registry (as-of rule).

    ``report`` and ``registry`` choose the formats of the two tables that others read.
    With ``drop_late``, detection leaves out records behind the watermark
    (``late_filter``); read the result with ``labels_with_late``.
    """
    paths = StreamPaths(root)
    stream = source if source is not None else read_stream(
        spark, base_dir, "request_messages", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: _event_time_batch(df, bid, paths, params, report, registry, drop_late)
    ).option("checkpointLocation", paths.checkpoint)
    return _trigger(writer, available_now, interval_seconds).start()


def labelled_report(spark: SparkSession, root: str, report: Sink = PARQUET) -> DataFrame:
    """The labelled report a bot filter wrote: the latest label per record.

    Only corrections are compared with each other; a first label is read as
    stored and takes the latest correction of its record, where there is one.
    """
    labels = read_batches(spark, StreamPaths(root).table("report"), LABEL_VERSION, partition_fields=(KIND,), sink=report)
    corrected = latest_versions(labels.where(F.col("kind") == "correction"), REQUEST_KEY, ["is_bot"])
    first = labels.where(F.col("kind") == "first").select(*REPORT_COLUMNS)
    return join_lookup(first, corrected.withColumnRenamed("is_bot", "_now"), REQUEST_KEY).withColumn(
        "is_bot", F.coalesce("_now", "is_bot")).select(*REPORT_COLUMNS)


# -------------------------------------------------------- per-batch bot filter


REGISTRY_FLAG = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("requests", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("transitions", T.LongType()),
    T.StructField("summary", T.StringType()),
])

REDONE = T.StructType([T.StructField("batch_id", T.LongType())])


def _store_flags(new: DataFrame, stored: DataFrame, batch_id: int, paths: StreamPaths, params: DetectionParams,
                 registry: Sink) -> None:
    """Redo the flags of every arrival batch that this micro-batch added records to."""
    B = params.batch_seconds
    new_arrivals = broadcast_if_small(new.select(arrival_batch("broker_time", B).alias("arrival")).distinct(), Wn.ORIGIN_BROADCAST_ROWS)
    # All new records belong to these batches; only earlier ones have to be looked up.
    earlier = stored.where(F.col(BATCH_COLUMN) < batch_id).join(new_arrivals, "arrival", "left_semi")
    in_batches = stored.where(F.col(BATCH_COLUMN) == batch_id).unionByName(earlier).withColumnRenamed("arrival", "batch_id")
    flags = Wn.detect_per_batch(in_batches.withColumnRenamed("broker_time", "received_at"), params)
    # The registry is keyed by IP: one entry per arrival batch and IP, its
    # busiest flagged window (the hash field holds one summary per address).
    keyed = flags.groupBy("batch_id", "ip").agg(F.max_by(
        F.struct(*[f.name for f in REGISTRY_FLAG.fields[2:]]), F.struct("requests", "window_start")).alias("w"))
    batch_hour = F.floor(F.col("batch_id") * F.lit(B) / F.lit(3600)).cast("long")
    write_batch(keyed.select("batch_id", "ip", "w.*").withColumn("hour", batch_hour),
                paths.table("registry"), batch_id, ("hour",), registry)
    write_batch(new_arrivals.select(F.col("arrival").alias("batch_id")).withColumn("hour", batch_hour),
                paths.table("redone"), batch_id, partition_by=("hour",))


def _stored_flags(spark: SparkSession, paths: StreamPaths, upto: int, registry: Sink, hours=None) -> DataFrame:
    """(ip, flag_batch) pairs: an arrival batch's flags are those of the micro-batch that last redid it."""
    hours = F.lit(True) if hours is None else hours
    flags = read_batches(spark, paths.table("registry"), REGISTRY_FLAG, upto=upto, partition_fields=(HOUR,), sink=registry).where(hours)
    last_redo = read_batches(spark, paths.table("redone"), REDONE, upto=upto, partition_fields=(HOUR,)).where(hours).groupBy(
        "batch_id").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return flags.join(last_redo, ["batch_id", BATCH_COLUMN]).select("ip", F.col("batch_id").alias("flag_batch")).distinct()


def _per_batch_batch(df: DataFrame, batch_id: int, paths: StreamPaths,
                     params: DetectionParams, registry: Sink = PARQUET, report: Sink = PARQUET) -> None:
    spark = df.sparkSession
    span = params.ttl_batches
    B = params.batch_seconds
    new = _parse_and_store(df, batch_id, paths)
    bounds = new.agg(F.min(arrival_batch("broker_time", B)).alias("lo"), F.max(arrival_batch("broker_time", B)).alias("hi")).first()
    if bounds["lo"] is None:
        return
    # Only the arrival hours this batch can affect are read from the stored history.
    stored = _stored_requests(spark, paths, batch_id).where(
        _hours(bounds["lo"] * B, (bounds["hi"] + span) * B)).withColumn("arrival", arrival_batch("broker_time", B))
    _store_flags(new, stored, batch_id, paths, params, registry)

    # Labels, second: records of the redone batches and of the batches their
    # flags reach (the next ttl / batch arrival batches). Only flags of
    # batches in [lo - ttl/batch, hi + ttl/batch) can reach those records.
    reach = _hours((bounds["lo"] - span) * B, (bounds["hi"] + span) * B)
    flagged = _stored_flags(spark, paths, batch_id, registry, reach).withColumn("flag_until", F.col("flag_batch") + F.lit(span))
    affected = stored.where((F.col("arrival") >= F.lit(bounds["lo"]))
                            & (F.col("arrival") < F.lit(bounds["hi"] + span)))
    labelled = label_covered(affected, flagged, ["ip"], "arrival", "flag_batch", "flag_until",
                             span, "is_bot")
    _write_labels(labelled, batch_id, paths, report)


def _shared_timer_batch(df: DataFrame, batch_id: int, paths: StreamPaths,
                        params: DetectionParams, registry: Sink = PARQUET, report: Sink = PARQUET) -> None:
    """As ``_per_batch_batch``, but one timer keeps or drops the whole blocklist.

    The list lives in runs of arrival batches that flag someone, less than the
    time-to-live apart, and an address is on it from its first flag in a run to
    the run's end. A late flag can join two runs, and a late record can move a
    batch's windows and take a flag back. So the periods on the list are worked
    out before and after this micro-batch, and earlier records get a new label
    only where the two differ.
    """
    spark, B = df.sparkSession, params.batch_seconds
    new = _parse_and_store(df, batch_id, paths).withColumn("arrival", arrival_batch("broker_time", B))
    bounds = new.agg(F.min("arrival").alias("lo"), F.max("arrival").alias("hi")).first()
    if bounds["lo"] is None:
        return
    stored = _stored_requests(spark, paths, batch_id).withColumn("arrival", arrival_batch("broker_time", B))
    _store_flags(new, stored.where(_hours(bounds["lo"] * B, (bounds["hi"] + 1) * B)), batch_id, paths, params, registry)

    def periods(upto: int) -> DataFrame:
        flags = _stored_flags(spark, paths, upto, registry).checkpoint()
        return broadcast_if_small(L.shared_intervals(flags, params), L.BROADCAST_IP_LIMIT)

    def label(rows: DataFrame, listed: DataFrame, out: str) -> DataFrame:
        return L.label_listed(rows, listed, "arrival", params, out)

    checkpoint_root(spark)
    before, after = periods(batch_id - 1), periods(batch_id)
    labels = label(new, after, "is_bot")
    was, now = (listed.select("ip", "live_from", "run_end") for listed in (before, after))
    changed = was.subtract(now).unionByName(now.subtract(was)).checkpoint()
    span = changed.agg(F.min("live_from").alias("lo"), F.max("run_end").alias("hi")).first()
    if span["lo"] is not None:
        earlier = stored.where(_hours(span["lo"] * B, span["hi"] * B) & (F.col(BATCH_COLUMN) < batch_id)).join(
            changed.select("ip").distinct(), "ip", "left_semi")
        both = label(label(earlier, before, "was_bot"), after, "is_bot")
        labels = labels.unionByName(both.where(F.col("was_bot") != F.col("is_bot")).drop("was_bot"))
    _write_labels(labels, batch_id, paths, report)


def start_per_batch_filter(spark: SparkSession, base_dir: str, root: str,
                           params: DetectionParams = DEFAULTS, available_now: bool = True,
                           interval_seconds: int = 10,
                           max_files_per_trigger: int | None = None,
                           source: DataFrame | None = None, shared_timer: bool = False,
                           report: Sink = PARQUET, registry: Sink = PARQUET) -> StreamingQuery:
    """Per-batch bot filter: per arrival batch, flag IPs over the threshold in a
    batch-anchored window, then label the batch against flags of the last ttl.

    With ``shared_timer``, the whole blocklist lives until ttl passes without
    any flag. ``report`` and ``registry`` choose the formats of these tables.
    """
    work = _shared_timer_batch if shared_timer else _per_batch_batch
    paths = StreamPaths(root)
    stream = source if source is not None else read_stream(
        spark, base_dir, "request_messages", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: work(df, bid, paths, params, registry, report)
    ).option("checkpointLocation", paths.checkpoint)
    return _trigger(writer, available_now, interval_seconds).start()


# ------------------------------------------------ labelling against a registry


LIVE_LABEL = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("is_bot", T.BooleanType()),
])


def _registry_label_batch(df: DataFrame, batch_id: int, base_dir: str, paths: StreamPaths,
                          params: DetectionParams) -> None:
    spark = df.sparkSession
    # The blocklist is read afresh for every micro-batch: writes made since the
    # last batch count from now on; writes after a request's arrival never do.
    # Only writes that were live at some arrival of this batch are read.
    arrival = epoch_seconds("received_at")
    span = df.agg(F.min(arrival).alias("first"), F.max(arrival).alias("last")).first()
    if span["first"] is None:
        return
    in_reach = F.col("written_at").between(F.timestamp_seconds(F.lit(span["first"] - params.ttl_seconds)),
                                           F.timestamp_seconds(F.lit(span["last"] + 1)))
    writes = read_table(spark, base_dir, "flag_writes").where(in_reach).select(
        "ip", epoch_seconds("written_at").alias("flagged_at")).distinct()
    intervals = writes.withColumn("live_until", F.col("flagged_at") + F.lit(params.ttl_seconds))
    rows = df.withColumn("arrival", epoch_seconds("received_at"))
    labelled = label_covered(rows, intervals, ["ip"], "arrival", "flagged_at", "live_until",
                             params.ttl_seconds, "is_bot")
    write_batch(labelled.select(*[f.name for f in LIVE_LABEL.fields]), paths.table("report"), batch_id)


def start_live_registry_labeller(spark: SparkSession, base_dir: str, root: str,
                                 params: DetectionParams = DEFAULTS, available_now: bool = True,
                                 interval_seconds: int = 10,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Label arriving requests against the per-IP registry as it stood at arrival."""
    paths = StreamPaths(root)
    stream = read_stream(spark, base_dir, "web_requests", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: _registry_label_batch(df, bid, base_dir, paths, params)
    ).option("checkpointLocation", paths.checkpoint)
    return _trigger(writer, available_now, interval_seconds).start()


def live_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, StreamPaths(root).table("report"), LIVE_LABEL).drop(BATCH_COLUMN)


# --------------------------------------------- stateful windows with watermark


WINDOW_UPDATE = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("requests", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("transitions", T.LongType()),
    T.StructField("last_event_time", T.LongType()),
])


def windowed_counts_stream(requests: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Running per-IP window counts on a stream, bounded by the watermark.

    The watermark applies to detection only: a row whose window ended at or
    before (highest event time seen - delay) is left out of the counts.
    """
    from botsieve.operators.requests import valid_requests, with_click_counters

    rows = with_click_counters(valid_requests(requests), params).withColumn(
        "event_ts", F.timestamp_seconds("event_time"))
    W = params.window_seconds
    counted = (rows.withWatermark("event_ts", f"{params.watermark_seconds} seconds")
                   .groupBy("ip", F.window("event_ts", f"{W} seconds"))
                   .agg(F.count(F.lit(1)).alias("requests"),
                        F.sum("clicks").cast("long").alias("clicks"),
                        F.max("event_time").alias("last_event_time")))
    return counted.select(
        "ip",
        F.unix_seconds(F.col("window.start")).alias("window_start"),
        F.unix_seconds(F.col("window.end")).alias("window_end"),
        "requests", "clicks",
        (F.col("requests") - F.col("clicks")).alias("transitions"),
        "last_event_time",
    )


def start_window_counter(spark: SparkSession, base_dir: str, root: str,
                         params: DetectionParams = DEFAULTS, available_now: bool = True,
                         interval_seconds: int = 10,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain window counts over the request stream, emitting changed windows."""
    paths = StreamPaths(root)
    stream = read_stream(spark, base_dir, "web_requests", max_files_per_trigger)
    counts = windowed_counts_stream(stream, params)
    writer = (counts.writeStream.outputMode("update")
                    .foreachBatch(lambda df, bid: write_batch(df, paths.table("updates"), bid))
                    .option("checkpointLocation", paths.checkpoint))
    return _trigger(writer, available_now, interval_seconds).start()


def window_updates(spark: SparkSession, root: str) -> DataFrame:
    """Every emitted window update, with the micro-batch that emitted it."""
    return read_batches(spark, StreamPaths(root).table("updates"), WINDOW_UPDATE)


def start_event_time_detector(spark: SparkSession, base_dir: str, root: str,
                              params: DetectionParams = DEFAULTS, available_now: bool = True,
                              interval_seconds: int = 10,
                              max_files_per_trigger: int | None = None,
                              source: DataFrame | None = None) -> StreamingQuery:
    """Flag IPs while their window is open: every changed window reaching the
    threshold is written to the per-IP registry with its flag and expiry time
    (event-time clock: the window's latest request)."""
    paths = StreamPaths(root)
    stream = source if source is not None else read_stream(
        spark, base_dir, "request_messages", max_files_per_trigger)
    valid, _ = message_requests(stream)
    counts = windowed_counts_stream(valid, params)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        flagged = df.where(F.col("requests") >= params.threshold).select(
            "ip", "window_start", "window_end", "requests", "clicks", "transitions",
            F.col("last_event_time").alias("flagged_at"),
            (F.col("last_event_time") + F.lit(params.ttl_seconds)).alias("expires_at"),
            F.current_timestamp().alias("stored_at"))
        write_batch(flagged, paths.table("registry"), batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(per_batch)
                    .option("checkpointLocation", paths.checkpoint))
    return _trigger(writer, available_now, interval_seconds).start()


REGISTRY_WRITE = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("requests", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("transitions", T.LongType()),
    T.StructField("flagged_at", T.LongType()),
    T.StructField("expires_at", T.LongType()),
])


STORED_ENTRY = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("stored_at", T.TimestampType()),
])


def registry_writes(spark: SparkSession, root: str) -> DataFrame:
    """The registry writes a streaming detector made, in batch order."""
    return read_batches(spark, StreamPaths(root).table("registry"), REGISTRY_WRITE)


def start_registry_race(spark: SparkSession, base_dir: str, root: str,
                        params: DetectionParams = DEFAULTS, available_now: bool = True,
                        interval_seconds: int = 10) -> tuple[StreamingQuery, StreamingQuery]:
    """The two-query event-time job: detection writes the registry while a
    second query over the same feed labels each micro-batch against whatever
    the registry holds when that batch runs.

    As in a key-value store, an entry lives for ``ttl_seconds`` of real time
    after it was written. Labels therefore depend on how the two queries
    interleave; ``start_event_time_filter`` gives labels that don't.
    """
    paths = StreamPaths(root)
    detector = start_event_time_detector(spark, base_dir, f"{root}/detect", params,
                                         available_now, interval_seconds)

    def label_batch(df: DataFrame, batch_id: int) -> None:
        valid, _ = message_requests(df)
        entries = read_batches(df.sparkSession, f"{root}/detect/registry", STORED_ENTRY)
        live = entries.where(F.unix_seconds("stored_at") + F.lit(params.ttl_seconds)
                             > F.unix_seconds(F.current_timestamp()))
        _write_labels(L.label_by_ip_set(valid, live).withColumn(BATCH_COLUMN, F.lit(batch_id)), batch_id, paths)

    stream = read_stream(spark, base_dir, "request_messages")
    writer = (stream.writeStream.foreachBatch(label_batch)
                    .option("checkpointLocation", f"{root}/label_checkpoint"))
    labeller = _trigger(writer, available_now, interval_seconds).start()
    return detector, labeller


# --------------------------------------------------------------- spool ingest


PUBLISHED_LINE = T.StructType([
    T.StructField("spool_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])


def _publish_lines(lines: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    write_batch(ingest_spool_lines(lines), paths.table("published"), batch_id)


def start_spool_ingest(spark: SparkSession, base_dir: str, root: str, available_now: bool = True,
                       interval_seconds: int = 10,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish cleaned spool lines from the stored line table as it grows."""
    paths = StreamPaths(root)
    stream = read_stream(spark, base_dir, "request_lines", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: _publish_lines(df, bid, paths)).option("checkpointLocation", paths.checkpoint)
    return _trigger(writer, available_now, interval_seconds).start()


def spool_file_lines(blocks: DataFrame) -> DataFrame:
    """Lines of spool files by file block (``sources.spool.text_blocks``) to numbered lines of named files."""
    return number_lines(blocks, ["path"], ["block"]).select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("spool_file"), "line_no", "value")


def start_spool_folder_ingest(spark: SparkSession, spool_dir: str, root: str,
                              available_now: bool = True, interval_seconds: int = 10,
                              max_files_per_trigger: int | None = None,
                              archive_dir: str | None = None) -> StreamingQuery:
    """Watch a spool folder of ``*.json`` log files: read each new file once,
    clean its lines and publish the non-empty ones. Large files are read by
    several tasks.

    With ``archive_dir`` the source moves each finished file there, as a
    spooling-directory agent does.
    """
    paths = StreamPaths(root)
    reader = spark.readStream.option("pathGlobFilter", "*.json")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    writer = text_blocks(reader, spool_dir).writeStream.foreachBatch(
        lambda df, bid: _publish_lines(spool_file_lines(df), bid, paths)
    ).option("checkpointLocation", paths.checkpoint)
    return _trigger(writer, available_now, interval_seconds).start()


def published_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines a spool ingest published."""
    return read_batches(spark, StreamPaths(root).table("published"), PUBLISHED_LINE).drop(BATCH_COLUMN)


SPOOL_REQUEST = T.StructType([
    T.StructField("spool_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("url", T.StringType()),
])


def _parse_lines_batch(lines: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    from botsieve.operators.parse import spool_requests

    valid, quarantine = spool_requests(lines)
    write_batch(quarantine, paths.table("quarantine"), batch_id)
    write_batch(valid, paths.table("requests"), batch_id)


def start_spool_parser(spark: SparkSession, base_dir: str, root: str, available_now: bool = True,
                       interval_seconds: int = 10, max_files_per_trigger: int | None = None,
                       source: DataFrame | None = None) -> StreamingQuery:
    """Continuously parse spool lines by field name into the requests table,
    quarantining non-empty invalid lines; each line is parsed exactly once."""
    paths = StreamPaths(root)
    stream = source if source is not None else read_stream(
        spark, base_dir, "request_lines", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: _parse_lines_batch(df, bid, paths)).option("checkpointLocation", paths.checkpoint)
    return _trigger(writer, available_now, interval_seconds).start()


def spool_parsed_requests(spark: SparkSession, root: str) -> DataFrame:
    """The requests table a spool parser wrote."""
    return read_batches(spark, StreamPaths(root).table("requests"), SPOOL_REQUEST).drop(BATCH_COLUMN)


# ------------------------------------------- from spool files to labelled requests


def start_line_publisher(lines: DataFrame, topic: str, checkpoint: str, available_now: bool = True,
                         interval_seconds: int = 10, kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """Publish every non-empty cleaned line of a stream of spool lines to ``topic``.

    A line keeps its file and number, by which a consumer knows it again. The
    topic is a folder written by Spark's file sink, whose log of finished files
    keeps a restart from showing a line twice. With ``kafka_options`` (brokers
    and the like) it is a Kafka topic and the record's key is ``file:number``.
    """
    cleaned = ingest_spool_lines(lines)
    if kafka_options is None:
        writer = cleaned.writeStream.format("parquet").option("path", topic)
    else:
        keyed = cleaned.withColumn("line", F.concat_ws(":", "spool_file", "line_no"))
        writer = lines_to_kafka(keyed, "line").writeStream.format("kafka").options(**kafka_options).option("topic", topic)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now, interval_seconds).start()


def start_line_filter(spark: SparkSession, topic: str, store: FilterStore, params: DetectionParams = DEFAULTS,
                      available_now: bool = True, interval_seconds: int = 10,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the event-time bot filter on the lines of a published topic folder, each taken once."""
    apply_required_conf(spark)
    reader = spark.readStream.schema(PUBLISHED_LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        _filter_parsed(with_parsed_request(deal(df, *store.key_names), F.col("value")), batch_id, store, ["value"], params)

    writer = reader.parquet(topic).writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{store.root}/checkpoint")
    return _trigger(writer, available_now, interval_seconds).start()


def start_spool_filter(spark: SparkSession, base_dir: str, root: str, params: DetectionParams = DEFAULTS,
                       available_now: bool = True, interval_seconds: int = 10, max_files_per_trigger: int | None = None,
                       report: Sink = PARQUET, registry: Sink = PARQUET) -> tuple[StreamingQuery, StreamingQuery]:
    """Take spool lines all the way to labelled requests: one stream publishes them, a second filters them.

    Each has a checkpoint of its own, so either can stop and go on alone. The
    second starts once the lines present are published.
    """
    lines = read_stream(spark, base_dir, "request_lines", max_files_per_trigger)
    publisher = start_line_publisher(lines, f"{root}/topic", f"{root}/publisher", available_now, interval_seconds)
    publisher.processAllAvailable()
    consumer = start_line_filter(spark, f"{root}/topic", FilterStore(f"{root}/filter", LINE_KEY, report, registry), params,
                                 available_now, interval_seconds, max_files_per_trigger)
    return publisher, consumer
