"""Declared schemas of the input and output tables, and required-column checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

IPC_ENTRY = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("inventive", T.BooleanType()),
        T.StructField("first", T.BooleanType()),
    ]
)
INVENTOR_ENTRY = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("country_code", T.StringType())]
)

PUBLICATIONS = T.StructType(
    [
        T.StructField("publication_number", T.StringType()),
        T.StructField("application_number", T.StringType()),
        T.StructField("pct_number", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("family_id", T.LongType()),
        T.StructField("filing_date", T.LongType()),
        T.StructField("publication_date", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("ipc", T.ArrayType(IPC_ENTRY)),
        T.StructField("inventor_harmonized", T.ArrayType(INVENTOR_ENTRY)),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Inventor records as delivered: every field is text except the application id.
INVENTOR_RECORDS = T.StructType(
    [
        T.StructField("appln_id", T.LongType()),
        T.StructField("pct_nbr", T.StringType()),
        T.StructField("reg_code", T.StringType()),
        T.StructField("ctry_code", T.StringType()),
        T.StructField("reg_share", T.StringType()),
        T.StructField("inv_share", T.StringType()),
    ]
)

INVENTOR_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Lines of files whose name may be delivered more than once.
INVENTOR_DELIVERIES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

IPC_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("sector", T.StringType()),
        T.StructField("group_no", T.IntegerType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("precedence", T.IntegerType()),
        T.StructField("include_pattern", T.StringType()),
        T.StructField("exclude_pattern", T.StringType()),
    ]
)

COUNTRY_GROUPS = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("group_order", T.IntegerType()),
    ]
)

# Fractional counts, as written by a sector run and read back by the report.
COUNTS = T.StructType(
    [
        T.StructField("inventor_country", T.StringType()),
        T.StructField("filing_year", T.IntegerType()),
        T.StructField("fractional_patents", T.DoubleType()),
    ]
)
COUNT_COLUMNS = ("inventor_country", "filing_year", "fractional_patents")

# Typed inventor rows produced by the delimited-file loader.
INVENTOR_ROWS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("appln_id", T.LongType()),
        T.StructField("pct_nbr", T.StringType()),
        T.StructField("reg_code", T.StringType()),
        T.StructField("ctry_code", T.StringType()),
        T.StructField("reg_share", T.DoubleType()),
        T.StructField("inv_share", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "publications": PUBLICATIONS,
    "inventor_records": INVENTOR_RECORDS,
    "inventor_lines": INVENTOR_LINES,
    "inventor_deliveries": INVENTOR_DELIVERIES,
    "ipc_rules": IPC_RULES,
    "country_groups": COUNTRY_GROUPS,
}


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise naming the required columns it lacks."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df
