"""Network blocks that cover a set of addresses exactly.

An address is a text of 32 or 128 bits, so the network around it is a prefix of
that text. Two halves of a network, both covered, merge into it: group by the text
without its last bit and keep groups of two. Each level has at most half the rows
of the one before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.config import DEFAULTS, DetectionParams
from botsieve.operators.traffic import ip_kind
from botsieve.operators.windows import window_counts
from botsieve.session import checkpoint_root


def _bits(groups: Column, base: int, width: int) -> Column:
    return F.array_join(F.transform(groups, lambda g: F.lpad(F.conv(g, base, 2), width, "0")), "")


def address_bits(ip: str, kind: str) -> Column:
    """The bits of a valid IPv4 or IPv6 address as text; all spellings of an address give the same."""
    halves = F.split(F.col(ip), "::")
    head, tail = (_bits(F.filter(F.split(F.coalesce(F.get(halves, i), F.lit("")), ":"), lambda g: g != ""), 16, 16) for i in (0, 1))
    gap = F.repeat(F.lit("0"), (F.lit(128) - F.length(head) - F.length(tail)).cast("int"))
    return F.when(F.col(kind) == "ipv4", _bits(F.split(F.col(ip), r"\."), 10, 8)).otherwise(F.concat(head, gap, tail))


def _groups(bits: Column, count: int, width: int, base: int) -> Column:
    """The text of an address's groups, for a prefix whose missing bits are 0."""
    full = F.rpad(bits, count * width, "0")
    return F.array(*[F.lower(F.conv(F.substring(full, 1 + i * width, width), 2, base)) for i in range(count)])


def network_text(kind: str, bits: str) -> Column:
    """``address/length``, IPv6 in its shortest form: the first of the longest runs of zero groups becomes ``::``."""
    groups = F.array_join(_groups(F.col(bits), 8, 16, 16), ":")
    short = groups
    for run in range(2, 9):
        pattern = rf"^(.*?)(?:^|:)0(?::0){{{run - 1}}}(?:$|:)(.*)$"
        short = F.when(groups.rlike(pattern), F.regexp_replace(groups, pattern, "$1::$2")).otherwise(short)
    address = F.when(F.col(kind) == "ipv4", F.array_join(_groups(F.col(bits), 4, 8, 10), ".")).otherwise(short)
    return F.concat(address, F.lit("/"), F.length(bits).cast("string"))


def covering_networks(addresses: DataFrame) -> DataFrame:
    """The fewest networks that hold exactly the given addresses (ip, requests).

    Returns network, addresses and the sum of requests. Texts that are no
    address are left out.
    """
    checkpoint_root(addresses.sparkSession)
    level = addresses.withColumn("kind", ip_kind()).where(F.col("kind") != "other").groupBy(
        "kind", address_bits("ip", "kind").alias("bits")).agg(F.sum("requests").alias("requests"))
    found, size = [], 1
    while True:
        half = F.expr("left(bits, length(bits) - 1)")
        halves = level.groupBy("kind", half.alias("half")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("requests").alias("requests"), F.min("bits").alias("bits")).checkpoint()
        found.append(halves.where((F.col("n") == 1)).select(
            network_text("kind", "bits").alias("network"), F.lit(size).cast("long").alias("addresses"), "requests"))
        level = halves.where(F.col("n") == 2).select("kind", F.col("half").alias("bits"), "requests")
        size *= 2
        if level.isEmpty():
            return reduce(DataFrame.unionByName, found)


def flagged_networks(requests: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Networks that cover exactly the addresses with a window at the threshold, for a firewall; with all their requests."""
    per_ip = window_counts(requests, params).groupBy("ip").agg(F.max("requests").alias("peak"), F.sum("requests").alias("requests"))
    return covering_networks(per_ip.where(F.col("peak") >= params.threshold).select("ip", "requests"))
