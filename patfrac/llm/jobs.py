"""Whole-table jobs over a folder of Parquet tables: each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patfrac.llm import bpe_codec, decontamination, language_model, line_dedup, near_duplicates
from patfrac.llm import personal_data, quality_rules, repeated_passages, secrets, token_counts

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
CONTEXT_LENGTH = 512


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, by kind and place."""
    return personal_data.find_personal_data(_documents(spark, tables_dir)).drop("masked")


def new_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that an earlier line matches."""
    found = line_dedup.remove_repeated_lines(_documents(spark, tables_dir))
    return found.select("row.doc_id", "text", "n_lines", "n_removed")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a model of the corpus."""
    return language_model.score_documents(_documents(spark, tables_dir))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context length."""
    counts = token_counts.count_tokens(_documents(spark, tables_dir), tokenizer_path(BYTE_LEVEL))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LENGTH)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe_codec.encode_documents(_documents(spark, tables_dir), tokenizer_path(WORD_LEVEL), digests_only=True)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on every document."""
    return quality_rules.quality_report(_documents(spark, tables_dir))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontamination.find_items(_documents(spark, tables_dir), benchmark)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_documents(spark, tables_dir))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, tokens and keys in every document, by place."""
    return secrets.find_secrets(_documents(spark, tables_dir)).drop("masked")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages that occur earlier are removed."""
    return repeated_passages.remove_repeats(_documents(spark, tables_dir)).drop("kept")
