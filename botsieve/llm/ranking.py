"""The first rows of each group, without all of a large group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def first_rows(df: DataFrame, group: str, order: list[Column], limit: int, rank: str = "rank") -> DataFrame:
    """The first ``limit`` rows of every group with their place from 1 in the column ``rank``.

    Each group is cut into parts by a hash of its rows. A row that is not among
    the first of its part is not among the first of its group, so the last
    step orders at most ``PARTS * limit`` rows of a group. ``order`` must leave
    no ties but between equal rows.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(PARTS))
    in_part = Window.partitionBy(group, part).orderBy(*order)
    best = df.withColumn(rank, F.row_number().over(in_part)).filter(F.col(rank) <= limit)
    return best.withColumn(rank, F.row_number().over(Window.partitionBy(group).orderBy(*order))).filter(F.col(rank) <= limit)
