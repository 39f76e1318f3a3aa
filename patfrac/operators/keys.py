"""Key tables: one row per inventor-file join key of a sector selection.

A selection can hold several records per key: the A1 and A3 publications of
one application, corrected re-deliveries, and one row per inventor country.
The key table keeps exactly one row per ``pct_nbr``, chosen deterministically
(smallest publication number, then smallest extra values) with a grouped
``min`` over a struct.  That aggregate combines partially inside each task
before the shuffle, so a key repeated across many records costs one row per
task on the wire, however hot it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfrac.functions.keys import fix_century, pad_serial, pct_key, strip_kind_code, valid_key
from patfrac.functions.text import filing_year
from patfrac.operators.selection import PCT_OFFICE, filter_office


def with_key(df: DataFrame, publication_col: str = "publication_number") -> DataFrame:
    return df.withColumn("pct_nbr", pct_key(F.col(publication_col)))


def publication_number_keys(pubs: DataFrame, office: str = PCT_OFFICE) -> DataFrame:
    """Each PCT record's number through the three normalisation steps, with a validity flag."""
    pub = F.col("publication_number")
    century = fix_century(pub)
    stripped = strip_kind_code(century)
    key = pad_serial(stripped)
    return filter_office(pubs, office).select(
        "publication_number",
        "ingested_at",
        century.alias("century_fixed"),
        stripped.alias("stripped"),
        key.alias("pct_nbr"),
        valid_key(key).alias("valid"),
    )


def valid_key_rows(
    selection: DataFrame, publication_col: str = "publication_number", date_col: str | None = "filing_date"
) -> DataFrame:
    """Selection rows with their key, dropping unusable keys and (if carried) null dates."""
    df = with_key(selection, publication_col).where(valid_key(F.col("pct_nbr")))
    if date_col is not None and date_col in selection.columns:
        df = df.where(F.col(date_col).isNotNull())
    return df


def build_keys(
    selection: DataFrame,
    extra_columns: Sequence[str] = ("filing_date",),
    publication_col: str = "publication_number",
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Unique key table: ``pct_nbr`` plus the extra columns the selection carries.

    Extra columns the selection lacks are skipped.  Rows with an invalid key or
    a null ``filing_date`` are dropped (a date of 0 stays).  The surviving row
    of a key is the smallest by ``order_by`` (default: the publication number,
    then the extra columns in the order given; nulls sort first).
    """
    extras = [c for c in extra_columns if c in selection.columns]
    order = list(order_by) if order_by else [publication_col, *extras]
    rows = valid_key_rows(selection, publication_col)
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(c) for c in extras]
    winner = F.min(F.struct(*fields))
    return rows.groupBy("pct_nbr").agg(winner.alias("_w")).select(
        "pct_nbr", *[F.col(f"_w.{c}").alias(c) for c in extras]
    )


def publication_key_rejects(pubs: DataFrame, office: str = PCT_OFFICE) -> DataFrame:
    """PCT records that cannot give a usable key or lack a filing date, with the first reason."""
    key = pct_key(F.col("publication_number"))
    reason = (
        F.when(key.isNull(), F.lit("no_key"))
        .when(F.length(key) < 10, F.lit("short_key"))
        .when(F.col("filing_date").isNull(), F.lit("no_filing_date"))
    )
    return (
        filter_office(pubs, office)
        .select("publication_number", "ingested_at", key.alias("pct_nbr"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def key_collisions(selection: DataFrame, publication_col: str = "publication_number") -> DataFrame:
    """Keys that several distinct publication numbers or filing dates collapse into.

    One aggregate computes the distinct counts and the surviving row (the same
    choice as ``build_keys``), so the result always agrees with the key table.
    """
    rows = valid_key_rows(selection, publication_col)
    agg = rows.groupBy("pct_nbr").agg(
        F.count_distinct(publication_col).alias("n_publication_numbers"),
        F.count_distinct("filing_date").alias("n_filing_dates"),
        F.min(F.struct(F.col(publication_col).alias("p"), F.col("filing_date").alias("d"))).alias("_w"),
    )
    return agg.where((F.col("n_publication_numbers") > 1) | (F.col("n_filing_dates") > 1)).select(
        "pct_nbr",
        "n_publication_numbers",
        "n_filing_dates",
        F.col("_w.p").alias("kept_publication_number"),
        F.col("_w.d").alias("kept_filing_date"),
    )


def filing_years(keys: DataFrame) -> DataFrame:
    """Each key's filing year, read strictly (four digits) and leniently (leading integer)."""
    return keys.select(
        "pct_nbr",
        "filing_date",
        filing_year("filing_date", strict=True).alias("year_strict"),
        filing_year("filing_date", strict=False).alias("year_lenient"),
    )


def sector_overlap_keys(biotech_keys: DataFrame, ict_keys: DataFrame) -> DataFrame:
    """Keys selected by both sectors, with each sector's filing date and the ICT category."""
    b = biotech_keys.select("pct_nbr", F.col("filing_date").alias("biotech_filing_date"))
    i = ict_keys.select("pct_nbr", F.col("filing_date").alias("ict_filing_date"), "ict_category")
    return b.join(i, "pct_nbr", "inner")
