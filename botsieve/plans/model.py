"""A bot classifier learned from analysts' verdicts and per-IP traffic.

Per-IP features come from one pass of aggregations over the valid requests;
the verdict of a reviewed IP is its latest review (a tie counts as bot).
Training is Spark MLlib logistic regression, which runs as distributed
gradient aggregations; every IP, reviewed or not, is then scored.

Reviewed IPs are split into training and held-out sets by a hash of the
address, so the split is stable across runs and needs no shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import DEFAULTS, DetectionParams
from botsieve.functions.columns import click_flag
from botsieve.operators import windows as Wn
from botsieve.operators.requests import valid_requests
from botsieve.plans.detection import latest_verdicts
from botsieve.session import checkpoint_root
from botsieve.sources.tables import read_table

FEATURES = [
    "log_requests", "click_share", "url_variety", "log_active_windows", "log_peak_window",
    "log_peak_second", "burstiness", "log_span", "flagged_window_share",
]

# Share of reviewed IPs held out for evaluation, by address hash.
HOLDOUT_PERCENT = 25


def ip_features(requests: DataFrame, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per-IP traffic behaviour, scaled so counts of any size are comparable."""
    valid = valid_requests(requests)
    per_ip = valid.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(click_flag("event_type", params.click_type)).alias("clicks"),
        F.count_distinct("url").alias("urls"),
        (F.max("event_time") - F.min("event_time")).alias("span"),
    )
    per_second = Wn.second_counts(requests, params).groupBy("ip").agg(F.max("n").alias("peak_second"))
    windows = Wn.window_counts(requests, params).groupBy("ip").agg(
        F.count(F.lit(1)).alias("active_windows"),
        F.max("requests").alias("peak_window"),
        F.count(F.when(F.col("requests") >= params.threshold, 1)).alias("flagged_windows"),
    )
    joined = per_ip.join(per_second, "ip").join(windows, "ip")
    return joined.select(
        "ip",
        F.log1p("requests").alias("log_requests"),
        (F.col("clicks") / F.col("requests")).alias("click_share"),
        (F.col("urls") / F.col("requests")).alias("url_variety"),
        F.log1p("active_windows").alias("log_active_windows"),
        F.log1p("peak_window").alias("log_peak_window"),
        F.log1p("peak_second").alias("log_peak_second"),
        (F.col("requests") / F.col("active_windows")).alias("burstiness"),
        F.log1p("span").alias("log_span"),
        (F.col("flagged_windows") / F.col("active_windows")).alias("flagged_window_share"),
    )


def _holdout(ip: str = "ip"):
    return F.pmod(F.xxhash64(F.col(ip)), F.lit(100)) < F.lit(HOLDOUT_PERCENT)


def train_and_score(requests: DataFrame, reviews: DataFrame,
                    params: DetectionParams = DEFAULTS) -> tuple[DataFrame, dict]:
    """Fit on reviewed IPs outside the held-out share; score every IP.

    Returns the scored IPs and held-out metrics (accuracy and the number of
    held-out reviewed IPs).
    """
    # Fitting, metrics and scoring all use the features: they are stored once.
    checkpoint_root(requests.sparkSession)
    features = ip_features(requests, params).checkpoint()
    verdicts = latest_verdicts(reviews).select("ip", "verdict")
    labelled = features.join(verdicts, "ip", "left").withColumn(
        "label", F.col("verdict").cast("double")).withColumn("held_out", _holdout())
    train = labelled.where(F.col("label").isNotNull() & ~F.col("held_out"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = pipeline.fit(train)
    scored = model.transform(labelled).select(
        "ip", "verdict", "held_out",
        vector_to_array("probability")[1].alias("bot_probability"),
        (F.col("prediction") == 1.0).alias("predicted_bot"),
        *FEATURES,
    )
    test = scored.where(F.col("verdict").isNotNull() & F.col("held_out"))
    metrics = test.agg(
        F.avg((F.col("predicted_bot") == F.col("verdict")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("held_out_ips"),
    ).first().asDict()
    return scored, metrics


def bot_ip_scores(spark: SparkSession, base_dir: str, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Every IP with valid requests: its bot probability and predicted label."""
    scored, _ = train_and_score(read_table(spark, base_dir, "web_requests"),
                                read_table(spark, base_dir, "ip_reviews"), params)
    return scored.select("ip", "bot_probability", "predicted_bot", "verdict", "held_out", *FEATURES)
