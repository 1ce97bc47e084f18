"""Stored tables whose partitions are replaced one by one.

A write puts new copies of the partitions it holds in a folder of their own and
then lists them in a manifest. Readers take the latest copy of each partition,
so an update rewrites only what it touches, a write that dies half-way is never
seen, and nothing is deleted under a reader.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

MANIFEST = "version long, part long, name string"


def _current(spark: SparkSession, folder: str) -> DataFrame:
    """The latest copy of every partition; one row each."""
    try:
        known = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], MANIFEST)
    return known.groupBy("part").agg(F.max_by("name", "version").alias("name"), F.max("version").alias("version"))


def write_partitions(df: DataFrame, folder: str, part: str) -> None:
    """Store ``df`` so that it replaces the partitions that it has rows for; ``part`` is a column of whole numbers."""
    spark, name = df.sparkSession, uuid.uuid4().hex
    version = (_current(spark, folder).agg(F.max("version")).first()[0] or 0) + 1
    df.withColumn("_part", F.col(part).cast("long")).write.partitionBy("_part").parquet(f"{folder}/data/{name}")
    written = spark.read.parquet(f"{folder}/data/{name}").select(F.col("_part").cast("long").alias("part")).distinct()
    written.select(F.lit(version).cast("long").alias("version"), "part", F.lit(name).alias("name")).coalesce(1).write.mode(
        "append").parquet(f"{folder}/manifest")


def read_partitions(spark: SparkSession, folder: str, schema: StructType, parts: list[int] | None = None) -> DataFrame:
    """The table's rows (empty before the first write), or those of some partitions."""
    current = _current(spark, folder)
    chosen = (current if parts is None else current.where(F.col("part").isin(parts))).collect()
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{folder}/data/{r.name}/_part={r.part}" for r in chosen))


def add_rows(df: DataFrame, folder: str, keys: list[str], part: str) -> None:
    """Store the rows whose ``keys`` the table does not have yet, beside those of their partitions."""
    stored = read_partitions(df.sparkSession, folder, df.schema)
    fresh = df.join(stored.select(*keys), keys, "left_anti")
    parts = _parts(fresh, part)
    if parts:
        write_partitions(fresh.unionByName(read_partitions(df.sparkSession, folder, df.schema, parts)), folder, part)


def set_by_key(changes: DataFrame, folder: str, schema: StructType, keys: list[str], part: str) -> int:
    """Set columns of stored rows, found by ``keys`` and ``part``; returns the number of partitions rewritten.

    ``changes`` has one row per key with the new values, none of them null.
    Partitions where all values are as they should be stay as they are.
    """
    spark, values = changes.sparkSession, [c for c in changes.columns if c not in (*keys, part)]
    new = changes.select(*keys, part, *[F.col(c).alias(f"_new_{c}") for c in values])
    differs = ~F.coalesce(F.struct(*values) == F.struct(*[F.col(f"_new_{c}") for c in values]), F.lit(False))
    wrong = read_partitions(spark, folder, schema, _parts(changes, part)).join(new, [*keys, part]).where(differs)
    parts = _parts(wrong, part)
    if parts:
        rows = read_partitions(spark, folder, schema, parts).join(new, [*keys, part], "left")
        write_partitions(rows.select([F.coalesce(f"_new_{c}", c).alias(c) if c in values else F.col(c) for c in schema.names]), folder, part)
    return len(parts)


def _parts(df: DataFrame, part: str) -> list[int]:
    return sorted(r[0] for r in df.select(part).distinct().collect())
