"""Turn raw documents into encoded training data, one stage after the other.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, tables_dir)``
and returns a DataFrame; ``run`` writes every result as Parquet under the shared
work folder and hands it to the next stage.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patfrac.llm import bpe_codec, decontamination, jobs, line_dedup, near_duplicates, quality_rules
from patfrac.session import new_run_dir


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one."""
    return line_dedup.keep_new_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.one_of_each_group(docs)


def benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the decoded text."""
    return bpe_codec.encode_documents(docs, jobs.tokenizer_path(jobs.WORD_LEVEL)).drop("decoded")


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near copies", near_copies),
    ("benchmark decontamination", benchmark),
    ("encoding", encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    path = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
