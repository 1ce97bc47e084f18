"""Parquet table readers.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder. Schemas are fixed, never inferred, so a stream over the same files has
the same columns as a batch read. Column pruning and filters reach the scan
because callers only use DataFrame expressions on the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from botsieve.schema import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one request table as a batch DataFrame with its fixed schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(base_dir, name))


def read_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one request table as a file stream.

    The stream picks up each new Parquet file under ``<name>.parquet`` (or the
    single file of that name) exactly once; its progress lives in the
    checkpoint of the query that consumes it.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if os.path.isfile(path):
        # A table stored as one local file: watch its folder for that name only.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(os.path.dirname(path))
    return reader.parquet(path)


# Rows that one task keeps or groups at a time: well under 200 MB with keys or payloads of a few hundred bytes.
TASK_ROWS = 250_000


def task_count(df: DataFrame, task_rows: int | None = None) -> int:
    """As many tasks as it takes for each to get about ``task_rows`` rows (``TASK_ROWS`` by default); counts the rows."""
    return max(-(-df.count() // (task_rows or TASK_ROWS)), df.sparkSession.sparkContext.defaultParallelism)


def deal(df: DataFrame, *keys: str, task_rows: int | None = None) -> DataFrame:
    """Deal rows to tasks by ``keys``, with as many tasks as it takes for each to get about ``task_rows`` rows
    (``TASK_ROWS`` by default).

    What a task holds then stays the same however large the table or its files
    are. Groupings by ``keys`` and more columns follow without another shuffle.
    The rows are counted first.
    """
    if df.isStreaming:
        return df
    return df.repartition(task_count(df, task_rows), *keys)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least the session's parallelism before CPU-heavy
    per-row work (parsing).

    A large table already has more input splits than there are cores, so it is
    returned as is; only a small table stored as one large row group is
    shuffled round-robin, which lets its parse use every core.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
