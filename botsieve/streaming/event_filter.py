"""The event-time bot filter's work on one micro-batch of parsed requests.

A request is a bot's when its address reached the threshold in one window less
than the time-to-live before it, by event time and however late the records
arrive. The filter keeps four tables:

* ``seconds``: what each batch added per address and event second, the only
  history that detection reads;
* ``registry``: flagged windows. A batch writes those it flagged or extended;
* ``report``: every request with its label when it came, and corrections: the
  requests that a later batch exposed. A batch reads earlier requests only for
  addresses whose flagged windows it changed, and writes only labels that turn
  true. Labels never turn back, as counts only grow;
* ``done``: one row per finished batch, so that readers of the running filter
  see whole batches only.

A batch reads the hours it touches and no others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsieve.config import DEFAULTS, DetectionParams
from botsieve.functions.columns import aligned_start, click_flag
from botsieve.operators.cover import label_covered
from botsieve.operators.joins import join_lookup
from botsieve.streaming.store import (
    BATCH_COLUMN, PARQUET, SLOT, Sink, latest_versions, read_batches, slots_within, time_slot, write_batch,
)

SECONDS = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("clicks", T.LongType()),
])

# One flagged window; ``seconds`` tells when its requests came, so that the
# window can be judged as of any moment.
REGISTRY = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("requests", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("transitions", T.LongType()),
    T.StructField("flagged_at", T.LongType()),
    T.StructField("last_write", T.LongType()),
    T.StructField("expires_at", T.LongType()),
    T.StructField("seconds", T.ArrayType(T.StructType(SECONDS.fields[1:]))),
])

REQUEST = [
    T.StructField("id", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("is_bot", T.BooleanType()),
]

DONE = T.StructType([T.StructField("clock", T.LongType())])
KIND = T.StructField("kind", T.StringType())

MESSAGE_KEY = (T.StructField("topic_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()))
LINE_KEY = (T.StructField("spool_file", T.StringType()), T.StructField("line_no", T.LongType()))


@dataclass(frozen=True)
class FilterStore:
    """Where a filter keeps its tables, what identifies a request, and the formats of what it gives others."""

    root: str
    key: tuple[T.StructField, ...] = MESSAGE_KEY
    report: Sink = PARQUET
    registry: Sink = PARQUET

    @property
    def key_names(self) -> list[str]:
        return [f.name for f in self.key]

    @property
    def report_schema(self) -> T.StructType:
        return T.StructType([*self.key, *REQUEST])

    def request_id(self) -> Column:
        """Stable unique id of a request: a hash of its key."""
        return F.sha2(F.concat_ws(":", F.lit("request"), *(F.col(c).cast("string") for c in self.key_names)), 256)

    def read_registry(self, spark: SparkSession, **limits) -> DataFrame:
        """The latest state of every flagged window."""
        stored = read_batches(spark, f"{self.root}/registry", REGISTRY, partition_fields=(SLOT,), sink=self.registry, **limits)
        return latest_versions(stored, ["ip", "window_start"], REGISTRY.names[2:])

    def read_report(self, spark: SparkSession, **limits) -> DataFrame:
        return read_batches(spark, f"{self.root}/report", self.report_schema, partition_fields=(SLOT, KIND), sink=self.report, **limits)


def flagged_windows(seconds: DataFrame, params: DetectionParams) -> DataFrame:
    """Windows that reach the threshold, from counts per address and second."""
    window = Window.partitionBy("ip", "window_start")
    per_second = seconds.groupBy("ip", "window_start", "event_time").agg(F.sum("n").alias("n"), F.sum("clicks").alias("clicks"))
    busy = per_second.withColumn("requests", F.sum("n").over(window)).where(F.col("requests") >= params.threshold)
    running = busy.withColumn("running", F.sum("n").over(window.orderBy("event_time")))
    flagged = running.groupBy("ip", "window_start").agg(
        F.first("requests").alias("requests"), F.sum("clicks").alias("clicks"), F.max("event_time").alias("last_write"),
        F.min(F.when(F.col("running") >= params.threshold, F.col("event_time"))).alias("flagged_at"),
        F.sort_array(F.collect_list(F.struct("event_time", "n", "clicks"))).alias("seconds"))
    return flagged.withColumn("window_end", F.col("window_start") + params.window_seconds).withColumn(
        "transitions", F.col("requests") - F.col("clicks")).withColumn(
        "expires_at", F.col("last_write") + params.ttl_seconds).select(*REGISTRY.names)


def label_within(rows: DataFrame, flagged: DataFrame, params: DetectionParams, out: str) -> DataFrame:
    return label_covered(rows, flagged, ["ip"], "event_time", "flagged_at", "expires_at", params.ttl_seconds, out, broadcast_limit=None)


def label_batch(requests: DataFrame, batch_id: int, store: FilterStore, params: DetectionParams = DEFAULTS) -> None:
    """Flag windows and store labels for one micro-batch of valid requests (its key and the request's four fields)."""
    if params.ttl_seconds < params.window_seconds:
        raise ValueError("the filter needs ttl_seconds >= window_seconds")
    spark, reach = requests.sparkSession, params.window_seconds + params.ttl_seconds
    if not read_batches(spark, f"{store.root}/done", DONE).where(F.col(BATCH_COLUMN) == batch_id).isEmpty():
        return
    slots = slots_within(requests, "event_time", reach, reach)
    if slots:
        window = aligned_start("event_time", params.window_seconds).alias("window_start")
        added = requests.groupBy("ip", "event_time").agg(
            F.count(F.lit(1)).alias("n"), F.sum(click_flag("event_type", params.click_type)).alias("clicks"))
        write_batch(added.withColumn("slot", time_slot("event_time")), f"{store.root}/seconds", batch_id, ("slot",))
        seconds = read_batches(spark, f"{store.root}/seconds", SECONDS, upto=batch_id, partition_fields=(SLOT,), slots=slots)
        touched = seconds.where(F.col(BATCH_COLUMN) == batch_id).select("ip", window).distinct()
        flagged = flagged_windows(seconds.select("*", window).join(touched, ["ip", "window_start"], "left_semi"), params)
        known = store.read_registry(spark, before=batch_id, slots=slots)
        changed = flagged.join(known.select("ip", "window_start", "requests"), ["ip", "window_start", "requests"], "left_anti")
        write_batch(changed.select(*REGISTRY.names, time_slot("window_start").alias("slot")),
                    f"{store.root}/registry", batch_id, ("slot",), store.registry)

        def write(labelled: DataFrame, kind: str) -> None:
            write_batch(labelled.select(*store.report_schema.names, time_slot("event_time").alias("slot"), F.lit(kind).alias("kind")),
                        f"{store.root}/report", batch_id, ("slot", "kind"), store.report)

        write(label_within(requests.withColumn("id", store.request_id()), store.read_registry(spark, upto=batch_id, slots=slots), params, "is_bot"), "first")
        changed = read_batches(spark, f"{store.root}/registry", REGISTRY, partition_fields=(SLOT,), sink=store.registry, slots=slots).where(
            F.col(BATCH_COLUMN) == batch_id)
        clock = changed.agg(F.max("last_write")).first()[0]
        if clock is not None:
            earlier = store.read_report(spark, before=batch_id, slots=slots).where(F.col("kind") == "first").drop("is_bot").join(
                changed.select("ip").distinct(), "ip", "left_semi")
            exposed = label_within(label_within(earlier, known, params, "was_bot").where(~F.col("was_bot")), changed, params, "is_bot")
            write(exposed.where("is_bot"), "correction")
    else:
        clock = None
    write_batch(spark.createDataFrame([(clock,)], DONE), f"{store.root}/done", batch_id)


def labelled_requests(spark: SparkSession, store: FilterStore) -> DataFrame:
    """Every request with its present label: the first one, or true where a correction followed."""
    labels = store.read_report(spark)
    exposed = labels.where(F.col("kind") == "correction").select(*store.key_names, F.lit(True).alias("exposed"))
    return join_lookup(labels.where(F.col("kind") == "first"), exposed.distinct(), store.key_names).withColumn(
        "is_bot", F.coalesce("exposed", "is_bot")).select(*store.report_schema.names)


BLOCKED = "ip string, window_start long, window_end long, requests long, clicks long, transitions long, last_write long, expires_at long"


def blocklist(spark: SparkSession, store: FilterStore, clock: int | None = None, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Who is on the blocklist at event time ``clock``, read from the registry while the filter runs.

    Requests after ``clock`` don't count. By default the clock stands at the
    latest request that qualified. Only batches that the filter has finished
    are read. One row per address: its latest flagged window, counted up to the
    clock, with the time of the last request there and when the entry expires.
    """
    done = read_batches(spark, f"{store.root}/done", DONE).agg(F.max(BATCH_COLUMN).alias("batch"), F.max("clock").alias("clock")).first()
    clock = done["clock"] if clock is None else clock
    if clock is None or done["batch"] is None:
        return spark.createDataFrame([], BLOCKED)
    moment = spark.createDataFrame([(clock,)], "t long")
    near = slots_within(moment, "t", params.ttl_seconds + params.window_seconds, 0)
    so_far = F.filter("seconds", lambda s: s["event_time"] <= clock)
    total = lambda c: F.aggregate("so_far", F.lit(0).cast("long"), lambda a, s: a + s[c])
    windows = store.read_registry(spark, upto=done["batch"], slots=near).withColumn("so_far", so_far).withColumn(
        "requests", total("n")).withColumn("clicks", total("clicks")).where(F.col("requests") >= params.threshold).withColumn(
        "last_write", F.element_at("so_far", -1)["event_time"]).withColumn("expires_at", F.col("last_write") + params.ttl_seconds).withColumn(
        "transitions", F.col("requests") - F.col("clicks")).where(F.col("expires_at") > clock)
    fields = [c.split()[0] for c in BLOCKED.split(", ")][1:]
    return windows.groupBy("ip").agg(F.max_by(F.struct(*fields), "last_write").alias("w")).select("ip", "w.*")
