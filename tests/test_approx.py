"""Approximate summaries stay within their stated bounds of the exact answers."""

from pyspark.sql import functions as F

from botsieve.functions.columns import aligned_start
from botsieve.operators import approx as A
from botsieve.operators.requests import valid_requests
from botsieve.operators.traffic import lateness


def test_distinct_ips_per_hour(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/web_requests.parquet")
    exact = dict(valid_requests(df).groupBy(aligned_start("event_time", 3600).alias("h"))
                 .agg(F.count_distinct("ip")).collect())
    approx = dict(A.approx_distinct_ips_per_hour(df).collect())
    assert set(exact) == set(approx)
    for hour, n in exact.items():
        if n <= 100:
            assert approx[hour] == n
        assert abs(approx[hour] - n) <= 0.05 * n


def test_heavy_hitters(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/web_requests.parquet")
    valid = valid_requests(df)
    n = valid.count()
    exact = dict(valid.groupBy("ip").count().collect())
    got = dict(A.heavy_hitter_ips(df).collect())
    for ip, c in exact.items():
        if c >= 0.01 * n:
            assert ip in got
        if c < 0.005 * n:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - exact[ip]) <= 0.001 * n


def test_lateness_quantiles(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/web_requests.parquet")
    values = sorted(r.x for r in valid_requests(df).select(lateness().alias("x")).collect())
    n = len(values)
    got = A.approx_lateness_quantiles(df).orderBy("quantile").collect()
    assert [r.quantile for r in got] == [0.5, 0.9, 0.99, 0.999]
    prev = None
    for r in got:
        lo = sum(1 for v in values if v < r.lateness_seconds)
        hi = sum(1 for v in values if v <= r.lateness_seconds)
        target = r.quantile * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n
        assert prev is None or r.lateness_seconds >= prev
        prev = r.lateness_seconds
