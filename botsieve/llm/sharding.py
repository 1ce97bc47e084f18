"""Sharding by extendible hashing, with a byte limit for every shard.

A directory maps the leading bits of a row's hash to a shard. All rows start
in one shard; only shards over the limit are split on another bit, so dense
parts of the hash space get more bits than sparse ones. Shard sizes are summed
over cells of the hash space, never over collected rows, and cells that are
still too large are opened again with more bits.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.operators.joins import broadcast_if_small
from botsieve.session import checkpoint_root

SHARD_BYTES = 128 * 2**20
SPARE_BITS = 4
COPIES_AT_ONCE = 100_000


def leading(bits: int, column: str = "row_hash"):
    """The first ``bits`` bits of a 64-bit hash as a number."""
    return F.shiftrightunsigned(column, 64 - bits) if bits else F.lit(0).cast("long")


def directory(cells: DataFrame, known: int, bits: int, limit: int) -> DataFrame:
    """For each cell of ``bits`` leading bits, the fewest bits whose shard fits the limit.

    ``known`` bits are already split. Cells that fit at no number of bits get
    null.
    """
    levels = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(known), F.lit(bits))).alias("bits"))
    prefix = F.expr(f"shiftrightunsigned(cell, cast({bits} - bits as int))")
    fits = levels.groupBy("bits", prefix.alias("prefix")).agg(F.sum("bytes").alias("total")).filter(F.col("total") <= limit)
    found = levels.withColumn("prefix", prefix).join(fits, ["bits", "prefix"]).groupBy("cell").agg(F.min("bits").alias("shard_bits"))
    return cells.join(found, "cell", "left")


def assign_shards(df: DataFrame, size: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard`` (``b`` and hash bits, then ``+page`` where rows repeat) and ``shard_bits``.

    ``size`` names the column with a row's bytes; null and negative sizes count
    as 0. The rows of a shard take at most ``limit`` bytes together; only a row
    larger than the limit has a shard over it, alone with rows of no size. The
    hash covers all columns, so equal keys spread over shards. Rows that are
    equal in every column can't be told apart by any bit; they fill numbered
    overflow pages of the limit's size. Input columns called ``shard`` or
    ``shard_bits`` are replaced. An empty table gives no rows.
    """
    if limit < 1:
        raise ValueError("limit must be positive")
    df = df.drop("shard", "shard_bits")
    columns = df.columns
    rows = df.select("*", F.xxhash64(*columns).alias("row_hash"), F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long").alias("row_bytes"))
    checkpoint_root(df.sparkSession)
    total = rows.agg(F.sum("row_bytes")).first()[0] or 0
    known, open_rows, parts = 0, rows, []
    bits = min(64, max(1, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    while True:
        cells = open_rows.groupBy(leading(bits).alias("cell")).agg(
            F.sum("row_bytes").alias("bytes"), F.min("row_hash").alias("least"), F.max("row_hash").alias("most"))
        found = broadcast_if_small(directory(cells, known, bits, limit), 1_000_000)
        placed = open_rows.withColumn("cell", leading(bits)).join(found, "cell")
        number = F.lpad(F.conv(F.expr(f"shiftrightunsigned(cell, cast({bits} - shard_bits as int))").cast("string"), 10, 2), F.col("shard_bits"), "0")
        parts.append(placed.filter("shard_bits is not null").select(*columns, F.concat(F.lit("b"), number).alias("shard"), "shard_bits"))
        over = found.filter("shard_bits is null").agg(F.count("*").alias("n"), F.count(F.expr("case when least <> most then 1 end")).alias("mixed")).first()
        if not over["n"]:
            break
        same = placed.filter("shard_bits is null and least = most")
        parts.append(overflow_pages(same, columns, limit))
        if not over["mixed"]:
            break
        open_rows = placed.filter("shard_bits is null and least <> most").select(*columns, "row_hash", "row_bytes")
        known, bits = bits + 1, min(64, bits + 8)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def overflow_pages(rows: DataFrame, columns: list[str], limit: int) -> DataFrame:
    """Number equal rows and deal them to pages that fit the limit.

    Equal rows are counted before they are shuffled, then written out again in
    blocks that many tasks share.
    """
    counted = rows.groupBy(*columns, "row_hash", "row_bytes").agg(F.count("*").alias("copies"))
    blocks = counted.select("*", F.explode(F.expr(f"sequence(0L, copies - 1, {COPIES_AT_ONCE}L)")).alias("first")).repartition("row_hash", "first")
    each = blocks.select("*", F.explode(F.expr(f"sequence(first, least(first + {COPIES_AT_ONCE - 1}, copies - 1))")).alias("copy"))
    page = F.expr(f"copy div greatest(1L, {limit}L div greatest(1L, row_bytes))")
    return each.select(*columns, F.concat(F.lit("b"), F.lpad(F.conv(F.hex("row_hash"), 16, 2), 64, "0"), F.lit("+"), page.cast("string")).alias("shard"), F.lit(64).alias("shard_bits"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write one folder for each shard, replacing what the folder held."""
    sharded.repartition("shard").write.mode("overwrite").partitionBy("shard").parquet(folder)


def document_shards(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The shard of every document by the bytes of its text."""
    sized = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.xxhash64("text").alias("text_hash"))
    return assign_shards(sized, "n_bytes", limit).drop("text_hash")
