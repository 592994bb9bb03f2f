"""Each corpus operation over the standard tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm import (
    byte_bpe,
    chat_perspectives,
    decontamination,
    host_rules,
    language_id,
    language_model,
    repeated_passages,
    simhash,
    token_counts,
    toxicity,
    vector_codes,
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    return byte_bpe.round_trip_digests(_read(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and the verdict with its host's record."""
    return host_rules.judge(_read(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, to plan a training run."""
    return token_counts.count_tokens(_read(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_read(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that stand earlier."""
    found = repeated_passages.remove_repeats(_read(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of the benchmark, with the items."""
    return decontamination.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a language model of the corpus."""
    return language_model.score(_read(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, learned from the documents' languages."""
    return language_id.identify(_read(spark, folder, "pages"), _read(spark, folder, "documents"))


def chat_renderings(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the perspective of each of its speakers."""
    return chat_perspectives.render(_read(spark, folder, "conversations"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a short code, with what the code leaves out."""
    return vector_codes.compress(_read(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled ones."""
    return toxicity.score(_read(spark, folder, "documents"), _read(spark, folder, "labels"))
