"""The event-time bot filter behind a watermark: detection leaves out records that come too late.

A record's watermark is the greatest event time among records that reached the
broker strictly before it, less the delay; the record is dropped from detection
when its window had ended by then. It still gets a label. The order of arrival
at the broker decides, not the micro-batch that a record happens to be read in.
So a record that is read late can raise the watermark of records read earlier:
they are dropped after the fact, their counts are taken back, and flagged
windows can vanish again.

Beside the tables of ``event_filter`` the filter keeps, cut by arrival hour,

* ``arrivals``: what detection needs of every record;
* ``tops``: the greatest event time per arrival second and batch;
* ``hours/<batch>``: the same per arrival hour, complete in every batch;
* ``late``: keys of dropped records. A dropped record stays dropped.

A batch reads the arrival seconds of the hours that it touches, and records only
of seconds that got new ones or whose watermark moved. With a feed in order,
these are its own. A record without an arrival time counts as the first to arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsieve.config import DEFAULTS, DetectionParams
from botsieve.functions.columns import aligned_start, click_flag, epoch_seconds
from botsieve.operators.joins import join_lookup
from botsieve.streaming.event_filter import DONE, REGISTRY, SECONDS, FilterStore, flagged_windows, label_within
from botsieve.streaming.store import (
    BATCH_COLUMN, SLOT, SLOTS, latest_versions, read_batches, slots_within, time_slot, write_batch,
)

TOPS = T.StructType([T.StructField("second", T.LongType()), T.StructField("top", T.LongType())])
HOURS = T.StructType([T.StructField("hour", T.LongType()), T.StructField("top", T.LongType())])
ARRIVAL = [
    T.StructField("ip", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("second", T.LongType()),
]
EARLIER = (Window.unboundedPreceding, -1)


def _hour() -> Column:
    return F.floor(F.col("second") / F.lit(3600)).cast("long")


def _before_hours(hours: DataFrame, out: str) -> DataFrame:
    """Per arrival hour, the greatest event time of all earlier hours; one row per hour is ordered."""
    return hours.select("hour", F.max("top").over(Window.orderBy("hour").rowsBetween(*EARLIER)).alias(out))


def _moved_seconds(spark: SparkSession, batch_id: int, store: FilterStore) -> tuple[DataFrame, list[int]]:
    """Arrival seconds with new records or a new watermark, and the slots that hold them.

    ``was`` and ``now`` are the greatest event times of all earlier seconds,
    before this batch and with it.
    """
    known = read_batches(spark, f"{store.root}/hours/{batch_id - 1}", HOURS).drop(BATCH_COLUMN)
    hours = read_batches(spark, f"{store.root}/hours/{batch_id}", HOURS).drop(BATCH_COLUMN)
    own = read_batches(spark, f"{store.root}/tops", TOPS, partition_fields=(SLOT,)).where(F.col(BATCH_COLUMN) == batch_id)
    carried = _before_hours(hours, "now_carried").join(_before_hours(known, "was_carried"), "hour", "left").join(
        own.select(_hour().alias("hour"), F.lit(True).alias("own")).distinct(), "hour", "left")
    # An hour that is new to the table has new records, so it needs no comparison.
    moved = carried.where(F.col("own") | ~F.col("now_carried").eqNullSafe(F.col("was_carried"))).select(
        F.pmod("hour", F.lit(SLOTS)).alias("slot")).distinct()
    slots = sorted(r.slot for r in moved.collect())
    tops = read_batches(spark, f"{store.root}/tops", TOPS, upto=batch_id, partition_fields=(SLOT,), slots=slots)
    seconds = tops.groupBy("second").agg(
        F.max("top").alias("top"), F.max(F.when(F.col(BATCH_COLUMN) < batch_id, F.col("top"))).alias("old_top"),
        F.max(BATCH_COLUMN).alias("last")).withColumn("hour", _hour())
    in_hour = Window.partitionBy("hour").orderBy("second").rowsBetween(*EARLIER)
    # Hours unknown before this batch carry nothing over, but hold no earlier records either.
    marks = seconds.withColumn("now", F.max("top").over(in_hour)).withColumn("was", F.max("old_top").over(in_hour)).join(
        carried.drop("own"), "hour").select(
        "second", "last", F.greatest("now", "now_carried").alias("now"), F.greatest("was", "was_carried").alias("was"))
    return marks.where((F.col("last") == batch_id) | ~F.col("now").eqNullSafe(F.col("was"))).drop("last"), slots


def _store_arrivals(requests: DataFrame, batch_id: int, store: FilterStore) -> None:
    """Add the batch to the arrivals and to the greatest event times per arrival second and hour."""
    spark = requests.sparkSession
    arrived = requests.withColumn("broker_time", F.coalesce("broker_time", F.timestamp_seconds(F.lit(0)))).withColumn(
        "second", epoch_seconds("broker_time"))
    write_batch(arrived.select(*store.key_names, *[f.name for f in ARRIVAL], time_slot("second").alias("slot")),
                f"{store.root}/arrivals", batch_id, ("slot",))
    tops = arrived.groupBy("second").agg(F.max("event_time").alias("top"))
    write_batch(tops.withColumn("slot", time_slot("second")), f"{store.root}/tops", batch_id, ("slot",))
    known = read_batches(spark, f"{store.root}/hours/{batch_id - 1}", HOURS).drop(BATCH_COLUMN)
    hours = known.unionByName(tops.select(_hour().alias("hour"), "top")).groupBy("hour").agg(F.max("top").alias("top"))
    write_batch(hours.coalesce(1), f"{store.root}/hours/{batch_id}", batch_id)


def _judged(spark: SparkSession, batch_id: int, store: FilterStore, params: DetectionParams) -> DataFrame:
    """Records that are new or newly dropped: ``fresh`` tells which, ``late`` whether detection leaves them out."""
    moved, slots = _moved_seconds(spark, batch_id, store)
    moved = moved.persist()
    span = moved.agg(F.min("second").alias("lo"), F.max("second").alias("hi")).first()
    schema = T.StructType([*store.key, *ARRIVAL])
    rows = read_batches(spark, f"{store.root}/arrivals", schema, upto=batch_id, partition_fields=(SLOT,), slots=slots).where(
        F.col("second").between(span["lo"], span["hi"])).withColumn("fresh", F.col(BATCH_COLUMN) == batch_id).join(moved, "second")
    instants = rows.groupBy("second", "broker_time").agg(
        F.max("event_time").alias("top"), F.max(F.when(~F.col("fresh"), F.col("event_time"))).alias("old_top"))
    in_second = Window.partitionBy("second").orderBy("broker_time").rowsBetween(*EARLIER)
    marks = instants.select("second", "broker_time", F.max("top").over(in_second).alias("top"), F.max("old_top").over(in_second).alias("old_top"))
    end = aligned_start("event_time", params.window_seconds) + params.window_seconds
    behind = lambda *tops: F.coalesce(end <= F.greatest(*tops) - params.watermark_seconds, F.lit(False))
    judged = rows.join(marks, ["second", "broker_time"]).withColumn("late", behind("now", "top")).withColumn(
        "was_late", ~F.col("fresh") & behind("was", "old_top"))
    return judged.where(F.col("fresh") | (F.col("late") & ~F.col("was_late"))).select(
        *store.key_names, "ip", "event_time", "event_type", "fresh", "late")


def label_batch_dropping_late(requests: DataFrame, batch_id: int, store: FilterStore, params: DetectionParams = DEFAULTS) -> None:
    """Flag windows and store labels for one micro-batch of valid requests (key, ``broker_time`` and the four fields)."""
    if params.ttl_seconds < params.window_seconds:
        raise ValueError("the filter needs ttl_seconds >= window_seconds")
    spark, reach = requests.sparkSession, params.window_seconds + params.ttl_seconds
    if not read_batches(spark, f"{store.root}/done", DONE).where(F.col(BATCH_COLUMN) == batch_id).isEmpty():
        return
    _store_arrivals(requests, batch_id, store)
    clock = None
    if not requests.isEmpty():
        judged = _judged(spark, batch_id, store, params).persist()
        try:
            write_batch(judged.where("late").select(*store.key_names), f"{store.root}/late", batch_id)
            slots = slots_within(judged, "event_time", reach, reach)
            # Dropped after the fact: what the record once added is taken back.
            sign = F.when(F.col("late"), F.lit(-1)).otherwise(F.lit(1))
            added = judged.where(~(F.col("fresh") & F.col("late"))).groupBy("ip", "event_time").agg(
                F.sum(sign).alias("n"), F.sum(sign * click_flag("event_type", params.click_type)).alias("clicks"))
            write_batch(added.withColumn("slot", time_slot("event_time")), f"{store.root}/seconds", batch_id, ("slot",))
        finally:
            judged.unpersist()
        changes, clock = _update_registry(spark, batch_id, store, params, slots)
        _write_labels(requests, batch_id, store, params, slots, changes > 0)
    write_batch(spark.createDataFrame([(clock,)], DONE), f"{store.root}/done", batch_id)


def _update_registry(spark: SparkSession, batch_id: int, store: FilterStore, params: DetectionParams, slots: list[int]) -> tuple[int, int | None]:
    """Write flagged windows that are new or differ, and empty entries for those that vanished; returns their number and latest request."""
    window = aligned_start("event_time", params.window_seconds).alias("window_start")
    seconds = read_batches(spark, f"{store.root}/seconds", SECONDS, upto=batch_id, partition_fields=(SLOT,), slots=slots).select("*", window)
    touched = seconds.where(F.col(BATCH_COLUMN) == batch_id).select("ip", "window_start").distinct()
    counts = seconds.join(touched, ["ip", "window_start"], "left_semi").groupBy("ip", "window_start", "event_time").agg(
        F.sum("n").alias("n"), F.sum("clicks").alias("clicks")).where(F.col("n") > 0)
    known = store.read_registry(spark, before=batch_id, slots=slots).select("ip", "window_start", F.col("seconds").alias("known"))
    now = touched.join(flagged_windows(counts, params), ["ip", "window_start"], "left").join(known, ["ip", "window_start"], "left")
    changed = now.where(~F.col("seconds").eqNullSafe(F.col("known"))).select(*REGISTRY.names, time_slot("window_start").alias("slot"))
    write_batch(changed, f"{store.root}/registry", batch_id, ("slot",), store.registry)
    return tuple(_changed_windows(spark, batch_id, store, slots).agg(F.count(F.lit(1)), F.max("last_write")).first())


def _changed_windows(spark: SparkSession, batch_id: int, store: FilterStore, slots: list[int]) -> DataFrame:
    return read_batches(spark, f"{store.root}/registry", REGISTRY, partition_fields=(SLOT,), sink=store.registry, slots=slots).where(
        F.col(BATCH_COLUMN) == batch_id)


def _write_labels(requests: DataFrame, batch_id: int, store: FilterStore, params: DetectionParams, slots: list[int],
                  registry_changed: bool) -> None:
    """Store the labels of this batch's records, and new ones for earlier records where the registry's changes alter them."""
    spark = requests.sparkSession

    def write(labelled: DataFrame, kind: str) -> None:
        write_batch(labelled.select(*store.report_schema.names, time_slot("event_time").alias("slot"), F.lit(kind).alias("kind")),
                    f"{store.root}/report", batch_id, ("slot", "kind"), store.report)

    after = store.read_registry(spark, upto=batch_id, slots=slots)
    write(label_within(requests.withColumn("id", store.request_id()), after, params, "is_bot"), "first")
    if registry_changed:
        before = store.read_registry(spark, before=batch_id, slots=slots)
        earlier = store.read_report(spark, before=batch_id, slots=slots).where(F.col("kind") == "first").drop("is_bot").join(
            _changed_windows(spark, batch_id, store, slots).select("ip").distinct(), "ip", "left_semi")
        both = label_within(label_within(earlier, before, params, "was_bot"), after, params, "is_bot")
        write(both.where(F.col("was_bot") != F.col("is_bot")), "correction")


def labels_with_late(spark: SparkSession, store: FilterStore) -> DataFrame:
    """Every request with its present label and ``dropped_late``."""
    labels = store.read_report(spark)
    corrected = latest_versions(labels.where(F.col("kind") == "correction"), store.key_names, ["is_bot"]).withColumnRenamed("is_bot", "now")
    late = read_batches(spark, f"{store.root}/late", T.StructType(list(store.key))).select(*store.key_names, F.lit(True).alias("late"))
    names = [c for c in store.report_schema.names if c != "is_bot"]
    return join_lookup(labels.where(F.col("kind") == "first"), corrected.join(late, store.key_names, "full"), store.key_names).select(
        *names, F.coalesce("late", F.lit(False)).alias("dropped_late"), F.coalesce("now", "is_bot").alias("is_bot"))
