"""Parquet tables of a data folder: publications, inventor records and files, rules, groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patfrac.schemas import TABLE_SCHEMAS, require_columns


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` and check it has the declared columns.

    The scan is lazy: Catalyst prunes it to the columns a job uses and pushes
    filters (such as the office filter) into the Parquet reader.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        require_columns(df, schema.fieldNames(), name)
    return df


class Tables:
    """Lazy handles on the tables of one data folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
