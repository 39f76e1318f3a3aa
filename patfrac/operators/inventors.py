"""Inventor records: cleaning, quarantine, duplicates, orphans and source merges.

Inventor rows are the large, skewed side of every job: one consortium
application can hold a large fraction of all rows.  Operators here therefore
pre-aggregate per key (distinct keys, row counts) before any join, so a hot
key collapses to one row per task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfrac.functions.text import MISSING_TOKENS, null_if_missing, parse_decimal

INVENTOR_TEXT_COLUMNS = ("pct_nbr", "ctry_code", "inv_share")


def as_text_fields(records: DataFrame, columns=INVENTOR_TEXT_COLUMNS) -> DataFrame:
    """Select inventor fields by name, typed as text (the declared schema of delivered files)."""
    return records.select(*[F.col(c).cast("string").alias(c) for c in columns])


def clean_inventors(records: DataFrame, missing: Sequence[str] = MISSING_TOKENS, keep: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a missing key or country; parse the share (bad text becomes null).

    Key and country stay exactly as stored.  Rows with null, zero or negative
    shares are kept: they count as linked rows even though they never count
    towards fractional totals.  ``missing`` lists the text read as missing; pass
    ``("",)`` to keep the country code ``NA`` (Namibia).  ``keep`` names more text
    columns to carry, null where missing.
    """
    return records.where(
        null_if_missing(F.col("pct_nbr"), missing).isNotNull()
        & null_if_missing(F.col("ctry_code"), missing).isNotNull()
    ).select(
        "pct_nbr",
        "ctry_code",
        parse_decimal(F.col("inv_share")).alias("inv_share"),
        *[null_if_missing(F.col(c), missing).alias(c) for c in keep],
    )


def clean_typed_inventors(rows: DataFrame) -> DataFrame:
    """``clean_inventors`` for rows whose share is already a double (such as merged tables)."""
    return rows.where(
        null_if_missing(F.col("pct_nbr")).isNotNull() & null_if_missing(F.col("ctry_code")).isNotNull()
    ).select("pct_nbr", "ctry_code", F.col("inv_share").cast("double").alias("inv_share"))


def inventor_rows_rejected(records: DataFrame) -> DataFrame:
    """Quarantine: rows cleaning drops or whose share is unusable, with the first reason."""
    share = parse_decimal(F.col("inv_share"))
    reason = (
        F.when(null_if_missing(F.col("pct_nbr")).isNull(), F.lit("missing_key"))
        .when(null_if_missing(F.col("ctry_code")).isNull(), F.lit("missing_country"))
        .when(share.isNull(), F.lit("bad_share"))
        .when(share <= 0, F.lit("non_positive_share"))
    )
    return records.select(
        "appln_id", "pct_nbr", "ctry_code", "inv_share", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def repeated_inventor_rows(records: DataFrame) -> DataFrame:
    """Rows delivered more than once with identical content, with their number of copies."""
    cols = ["appln_id", "pct_nbr", "reg_code", "ctry_code", "reg_share", "inv_share"]
    return (
        records.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def inventor_orphan_keys(clean: DataFrame, publication_keys: DataFrame) -> DataFrame:
    """Inventor keys that no valid publication key produces, with their row counts."""
    per_key = clean.groupBy("pct_nbr").agg(F.count(F.lit(1)).alias("n_rows"))
    known = publication_keys.where(F.col("valid")).select("pct_nbr").distinct()
    return per_key.join(known, "pct_nbr", "left_anti")


def main_inventor_rows(records: DataFrame) -> DataFrame:
    """Main inventor records in the merged layout (text kept as stored, share parsed)."""
    return records.select(
        "appln_id",
        "pct_nbr",
        "ctry_code",
        parse_decimal(F.col("inv_share")).alias("inv_share"),
        F.lit("main").alias("source"),
    )


def supplement_inventor_rows(file_rows: DataFrame) -> DataFrame:
    """Typed rows of delivered inventor files that can replace main rows (known application)."""
    return file_rows.where(F.col("appln_id").isNotNull()).select(
        "appln_id", "pct_nbr", "ctry_code", "inv_share", F.lit("supplement").alias("source")
    )


def merge_inventor_sources(current: DataFrame, supplement: DataFrame) -> DataFrame:
    """Upsert by application: supplement rows replace all current rows of their ``appln_id``.

    ``current`` and ``supplement`` share the merged layout.  Applying the same
    supplement twice gives the same table, since the replaced rows are the
    supplement's own.
    """
    replaced = supplement.select("appln_id").distinct()
    kept = current.join(replaced, "appln_id", "left_anti")
    return kept.unionByName(supplement)


__all__ = [
    "as_text_fields",
    "clean_inventors",
    "clean_typed_inventors",
    "inventor_orphan_keys",
    "inventor_rows_rejected",
    "main_inventor_rows",
    "merge_inventor_sources",
    "repeated_inventor_rows",
    "supplement_inventor_rows",
]
