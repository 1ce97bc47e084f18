"""From raw documents to training sequences, in five stages.

Every stage takes ``(spark, docs, base_dir)`` and works on all documents that
the stage before it kept. All but the last return documents with the same
columns as they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm import bpe, language, packing, personal_data, quality, similar_texts
from botsieve.session import job_folder
from botsieve.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below its limit; without good and bad ones to learn from, keep all."""
    field = quality.fit_quality(docs, read_table(spark, base_dir, "labels"), F.lit(True))
    if not field.fitted:
        return docs
    return quality.score_quality(docs, field).filter(F.col("score") >= quality.ACCEPT).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in no known language and set ``lang`` to the one found in the others.

    If no document has a ``lang`` to learn from, all stay as they are.
    """
    model = language.fit_languages(docs, F.lit(True))
    if not model.languages:
        return docs
    found = language.predict_languages(docs, model)
    return found.filter(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_texts.drop_similar(docs)


def cut_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    marked = personal_data.mark_personal_data(docs, personal_data.fit_selector(docs), redact=True)
    return marked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut the documents' ids into sequences of power-of-two length."""
    return packing.pack_documents(docs, bpe.default_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_similar),
    ("personal data", cut_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage reads what the one before it wrote."""
    docs, folder = read_table(spark, base_dir, "documents"), job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, base_dir)
