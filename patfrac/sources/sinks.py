"""Writing and reading back job outputs.

Intermediate tables are staged as Parquet and read back, which cuts the
lineage (a lost executor recomputes from the staged files, not from the raw
feed) and lets later stages reuse them without recomputation.  Deliverables are
delimited text with a header.  Text is written untrimmed so keys with stray
blanks survive a round trip unchanged.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patfrac.functions.text import category_slug
from patfrac.schemas import COUNT_COLUMNS, require_columns

_CSV_WRITE = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
}


def stage_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet (overwriting ``path``) and return the staged table, columns in order.

    With ``partition_by`` the table is written in one folder per value; the
    returned table keeps ``df``'s column order and types.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str, single_file: bool = False, partition_by: tuple[str, ...] = ()) -> None:
    """Delimited text with a header, overwriting ``path``.

    ``single_file`` coalesces to one file and is meant for small aggregates only.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").options(**_CSV_WRITE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read delimited text with a header, every column as text; only empty fields are missing."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .csv(path)
    )


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read saved fractional counts back, checking the three required columns and typing them.

    Columns are bound by header name; other columns are ignored.  Only empty
    fields are missing, so a country written as ``NA`` survives.
    """
    df = read_csv_text(spark, path)
    require_columns(df, COUNT_COLUMNS, f"counts at {path}")
    return df.select(
        F.col("inventor_country").cast("string"),
        F.col("filing_year").cast("int"),
        F.col("fractional_patents").cast("double"),
    )


def read_keys(spark: SparkSession, path: str, category_col: str | None = None, category_type: str = "int") -> DataFrame:
    """Read a saved key table back: ``pct_nbr`` text, ``filing_date`` bigint, optional category of the given type."""
    df = read_csv_text(spark, path)
    required = ["pct_nbr", "filing_date"] + ([category_col] if category_col else [])
    require_columns(df, required, f"key table at {path}")
    cols = [F.col("pct_nbr").cast("string"), F.col("filing_date").cast("bigint")]
    if category_col:
        cols.append(F.col(category_col).cast(category_type))
    return df.select(*cols)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read delimited text with a header and cast the declared columns by name."""
    df = read_csv_text(spark, path)
    require_columns(df, schema.fieldNames(), f"table at {path}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_by_category(counts: DataFrame, path: str, category_col: str = "category", by: tuple[str, ...] = ()) -> DataFrame:
    """One delimited output per category, in folders named by the category's slug (within one folder per value of ``by``).

    Rows whose categories share a slug land in the same folder; the raw
    category stays a column of every output, so no rows are lost.  Returns the
    written rows with their slug.
    """
    rows = counts.where(F.col(category_col).isNotNull()).withColumn(
        "category_slug", category_slug(F.col(category_col).cast("string"))
    )
    # One task per slug writes one file per output folder; a category's counts
    # are bounded by countries x years, so no task grows with the feed.
    write_csv(rows.repartition(*by, "category_slug"), path, partition_by=(*by, "category_slug"))
    return rows


def read_by_category(spark: SparkSession, path: str, category_type: str = "int") -> DataFrame:
    """Read per-category outputs back; the slug folder name stays text (``01`` is not ``1``)."""
    counts = "inventor_country string, filing_year int, fractional_patents double, category_slug string"
    return (
        spark.read.schema(f"category {category_type}, {counts}")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def write_json_record(spark: SparkSession, record: dict, path: str) -> None:
    """Write one JSON document holding ``record`` as ``<path>/record.json``.

    The document is a few hundred bytes built on the driver, so it is written
    through the Hadoop file-system API (any shared store) rather than by a job.
    """
    text = json.dumps(record, sort_keys=True, default=str)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/record.json")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(target, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()

