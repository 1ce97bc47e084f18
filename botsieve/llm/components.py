"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.session import checkpoint_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node that has a link.

    Each round hangs all larger neighbours of a node on the smallest one, then
    all smaller ones, until every node hangs directly on its root. The number
    of rounds grows with the logarithm of the longest path. Rows with a null
    end and links of a node with itself say nothing and are left out.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), F.col(a).alias("a"), F.col(b).alias("b"))
    edges = edges.filter("a <> b").select("high", "low").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        large = both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(least, "high").select(F.explode(F.array(F.struct("high", "root"), F.struct(F.col("low").alias("high"), "root"))).alias("e"))
        edges = small.select("e.high", F.col("e.root").alias("low")).filter("high <> low").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(edges.select("low", "low").distinct())
