"""Samples of bounded size for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, or all if there are clearly fewer, chosen by a hash of their columns.

    Rows are chosen where they lie, so only the sample itself is moved. The
    same table gives the same sample unless very many rows are equal.
    """
    share = min(1.0, 0.9 * limit / max(1, df.count()))
    chosen = F.pmod(F.xxhash64(*df.columns, F.lit("sample")), F.lit(2**32)) < int(share * 2**32)
    return df.filter(chosen).limit(limit)
