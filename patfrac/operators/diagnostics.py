"""Coverage diagnostics of a sector run: which keys found inventor rows.

Existence checks never join raw inventor rows to keys: the matched side is
first reduced to distinct keys (a partial aggregate per task), so a key with
very many rows costs one row on the wire.  The audit export is assembled as
"matched rows" plus "unmatched keys" rather than as a one-to-many outer join,
which would route every row of a hot key through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfrac.functions.text import filing_year


def key_match_flags(keys: DataFrame, matched: DataFrame, carry: tuple[str, ...] = ("filing_date",)) -> DataFrame:
    """Each key (with its ``carry`` columns) and ``matched``: true when any matched row has it."""
    hit = matched.select("pct_nbr").distinct().withColumn("_hit", F.lit(True))
    return keys.join(hit, "pct_nbr", "left").select(
        "pct_nbr", *carry, F.coalesce(F.col("_hit"), F.lit(False)).alias("matched")
    )


def match_coverage(flags: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Unmatched and matched key counts per (lenient) filing year; year 0 is kept."""
    year = filing_year(F.col("filing_date"), strict=False)
    return flags.groupBy(*by, year.alias("filing_year")).agg(
        F.count_if(~F.col("matched")).alias("unmatched"),
        F.count_if(F.col("matched")).alias("matched"),
    )


def latest_years(df: DataFrame, n: int = 15, col: str = "filing_year") -> DataFrame:
    """The rows of the ``n`` greatest years (one row per year), oldest first."""
    return df.orderBy(F.col(col).desc()).limit(n).orderBy(F.col(col).asc())


def unmatched_keys(keys: DataFrame, clean_inventors: DataFrame) -> DataFrame:
    """Keys equal to no clean inventor row's key (exact text)."""
    present = clean_inventors.select("pct_nbr").distinct()
    return keys.join(present, "pct_nbr", "left_anti").select("pct_nbr", "filing_date")


def match_audit(keys: DataFrame, matched: DataFrame) -> DataFrame:
    """Every matched row with its key's date, plus one empty row per unmatched key."""
    year = filing_year(F.col("filing_date"), strict=False).alias("filing_year")
    hits = matched.select(
        "pct_nbr", "filing_date", year, "ctry_code", "inv_share", F.col("ctry_code").isNotNull().alias("matched")
    )
    misses = keys.join(matched.select("pct_nbr").distinct(), "pct_nbr", "left_anti").select(
        "pct_nbr",
        "filing_date",
        year,
        F.lit(None).cast("string").alias("ctry_code"),
        F.lit(None).cast("double").alias("inv_share"),
        F.lit(False).alias("matched"),
    )
    return hits.unionByName(misses)


def country_row_counts(matched: DataFrame) -> DataFrame:
    """Matched inventor rows per country (rows, not shares), largest first."""
    return (
        matched.groupBy("ctry_code")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.col("n_rows").desc(), F.col("ctry_code").asc())
    )
