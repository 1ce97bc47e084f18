"""Folders of log files, read as numbered lines, and the archive that they are merged into.

Spark splits a large file into blocks that different tasks read. A line's number
is then its place in its block plus the lines of all blocks before it, so no task
needs a whole file. What crosses tasks is one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.functions.columns import strip_framing
from botsieve.operators.joins import broadcast_if_small

# Most file blocks (a path and three longs each) shipped to every task.
BLOCKS_BROADCAST_ROWS = 500_000
BYTE_ORDER_MARK = "\ufeff"


def text_blocks(reader, folder: str) -> DataFrame:
    """Lines of the text files in ``folder`` with the ``path`` and ``block`` (first byte) that each comes from.

    ``reader`` is ``spark.read`` or ``spark.readStream``. Lines end at ``\\n``
    only; a carriage return stays part of its line. A byte-order mark at the
    head of a file is not part of its first line.
    """
    return reader.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")


def number_lines(blocks: DataFrame, within: list[str], order: list[str | Column], out: str = "line_no") -> DataFrame:
    """Number the lines of ``text_blocks`` from 1 in column ``out``.

    Numbers start anew for each value of ``within`` (of ``path``, say) and run
    on over its blocks in ``order``.
    """
    placed = blocks.withColumn("_place", F.monotonically_increasing_id())
    sizes = placed.groupBy("path", "block").agg(F.count(F.lit(1)).alias("_lines"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("path", "block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(broadcast_if_small(starts, BLOCKS_BROADCAST_ROWS), ["path", "block"]).withColumn(
        out, F.col("_place") + F.col("_shift") + 1).drop("_place", "_shift")


def write_archive(lines: DataFrame, folder: str, file_bytes: int = 128 << 20) -> None:
    """Write cleaned spool lines (spool_file, line_no, value) in order, as text files of about ``file_bytes`` each.

    A value that holds line feeds becomes several lines. Lines left empty by
    the removal of framing are dropped. Files are cut by ranges of (file, line),
    so the sizes of the spool files play no part. Each archive file starts with
    a byte-order mark, which readers take off; without it they would take one
    that belongs to the text.
    """
    order = ["spool_file", "line_no", "place", "value"]
    texts = lines.select("spool_file", "line_no", F.posexplode(F.split("value", "\n")).alias("place", "value")).withColumn(
        "value", strip_framing("value")).where(F.length("value") > 0)
    size = texts.agg(F.sum(F.octet_length("value") + 1)).first()[0] or 0
    ordered = texts.repartitionByRange(size // file_bytes + 1, *order).sortWithinPartitions(*order)
    # The lower 33 bits of this id count the rows of a partition.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    ordered.select(F.when(first, F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(F.col("value")).alias("value")).write.option(
        "lineSep", "\n").text(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of an archive with their numbers in the whole of it (archive_line, value)."""
    part = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long")
    return number_lines(text_blocks(spark.read, folder), [], [part, "block"], "archive_line").select("archive_line", "value")
