"""Message-broker adapters.

The jobs consume broker records in the ``request_messages`` shape
(``topic_partition, msg_offset, broker_time, payload``). These functions map
Spark's Kafka source rows to that shape and cleaned lines back to Kafka
records, so a live deployment passes a Kafka stream to the streaming starters
(their ``source`` argument). Spark's Kafka connector package must be on the
classpath for ``read_kafka_stream`` and ``write_kafka``; the mappings
themselves are plain DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of Spark's Kafka source.
KAFKA_SOURCE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def kafka_to_messages(records: DataFrame) -> DataFrame:
    """Kafka source rows as broker records; the key and headers are not used."""
    return records.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").cast("binary").alias("payload"),
    )


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "latest",
                      max_offsets_per_trigger: int | None = None,
                      options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one topic and return its records as broker records."""
    reader = (spark.readStream.format("kafka")
                   .option("kafka.bootstrap.servers", bootstrap_servers)
                   .option("subscribe", topic)
                   .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return kafka_to_messages(reader.load())


def lines_to_kafka(lines: DataFrame, key_column: str | None = None) -> DataFrame:
    """Cleaned lines as Kafka records: ``value`` (bytes) and an optional key."""
    cols = [F.col("value").cast("binary").alias("value")]
    if key_column:
        cols.insert(0, F.col(key_column).cast("string").cast("binary").alias("key"))
    return lines.select(*cols)


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str,
                options: dict[str, str] | None = None) -> None:
    """Publish Kafka-shaped records (``value`` and optional ``key``) to a topic."""
    writer = (records.write.format("kafka")
                     .option("kafka.bootstrap.servers", bootstrap_servers)
                     .option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
