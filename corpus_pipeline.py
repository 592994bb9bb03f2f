"""Prepare a folder's documents for training a language model, in five stages.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the columns of the documents table; the last returns token ids.
``run`` writes every stage's result and reads it again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm import byte_bpe, decontamination, host_rules, repeated_passages, simhash
from murmur.session import materialise


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a failing host."""
    return host_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus. Documents of which nothing
    is left go."""
    others = tuple(c for c in docs.columns if c != "text")
    cut = repeated_passages.remove_repeats(docs, keep=others, whole_characters=True)
    left = cut.where((F.octet_length("kept") > 0) | (F.col("n_bytes") == 0))
    text = F.col("kept").cast("string")
    own = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return left.select(*[own.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, with each token's first character."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_text", repeated_text),
    ("benchmark_passages", benchmark_passages),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the documents in ``folder`` that all stages keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name)
    return docs
