"""The operators applied to whole tables: each job takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.llm import (
    bpe, fertility, language, lexical, licences, packing, personal_data, phrases, quality, sharding, similar_texts, similar_vectors, top_vectors,
)
from botsieve.sources.tables import read_table


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, none over the byte limit."""
    return sharding.document_shards(read_table(spark, base_dir, "documents"))


def pack_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place and checksum of every power-of-two sequence of the documents."""
    return packing.packed_digests(read_table(spark, base_dir, "documents"), bpe.default_vocabulary())


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    return bpe.encoded_digests(read_table(spark, base_dir, "documents"), bpe.default_vocabulary())


def scan_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence texts and notices found in the documents."""
    return licences.document_licences(read_table(spark, base_dir, "documents"))


def link_similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector with the number of its near copies of the same label, and their group."""
    return similar_vectors.link_similar(read_table(spark, base_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best other vectors for every fiftieth one."""
    return top_vectors.top_by_inner_product(read_table(spark, base_dir, "embeddings"), "vec_id % 50 = 0")


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, and whether the model could learn from it."""
    return language.document_languages(read_table(spark, base_dir, "documents"))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, and whether the model could learn from it."""
    return quality.document_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    return personal_data.document_personal_data(read_table(spark, base_dir, "documents"))


def join_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return similar_texts.document_classes(read_table(spark, base_dir, "documents"))


def mine_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of two to four words in every language."""
    return phrases.collocations(read_table(spark, base_dir, "documents"))


def check_fertility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of every document, and whether a public vocabulary fits it."""
    return fertility.document_verdicts(read_table(spark, base_dir, "documents"), fertility.default_model())


def search_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return lexical.search_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
