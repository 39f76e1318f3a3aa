"""What became of every publication in a sector run, to answer why a patent is missing from the counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patfrac.operators.counts import countable_condition
from patfrac.operators.keys import build_keys, valid_key_rows, with_key
from patfrac.operators.selection import PCT_OFFICE, filter_office


def publication_outcomes(pubs: DataFrame, has_code: Column, selection: DataFrame, clean: DataFrame, category_col: str = "ict_category", office: str = PCT_OFFICE) -> DataFrame:
    """``publication_number, pct_nbr, outcome, fractional_patents``, one row per distinct publication number.

    ``has_code`` tells for a publication record whether the sector's rules match
    it; ``selection`` is the sector's selection.  The outcome is the stage at which
    the publication dropped out: ``no_code``, ``no_inventor_country``, ``no_key``,
    ``merged`` (another publication stands for its key), ``no_inventors``,
    ``no_count`` (no inventor row with a share and a filing year), or ``counted``.
    The patents of all rows add up to those of the sector's counts.
    """
    number = "publication_number"
    published = filter_office(pubs, office).groupBy(number).agg(F.max(F.coalesce(has_code, F.lit(False))).alias("coded"))
    selected = selection.select(number).distinct().withColumn("selected", F.lit(True))
    keyed = valid_key_rows(selection).select(number).distinct().withColumn("keyed", F.lit(True))
    survivors = build_keys(selection, ("filing_date", category_col, number)).select("pct_nbr", "filing_date", F.col(number).alias("survivor"))
    # Shares are summed before the join, so an application with very many rows is one row there.
    counts = F.col("ctry_code").isNotNull() & (F.col("inv_share") > 0)
    shares = clean.groupBy("pct_nbr").agg(F.sum(F.when(counts, F.col("inv_share"))).alias("inv_share"), F.max("ctry_code").alias("ctry_code"))
    matched = survivors.join(shares, "pct_nbr").select("pct_nbr", F.when(countable_condition(), F.col("inv_share")).alias("patents"), F.lit(True).alias("found"))

    rows = with_key(published.join(selected, number, "left").join(keyed, number, "left"))
    rows = rows.join(survivors.drop("filing_date"), "pct_nbr", "left").join(matched, "pct_nbr", "left")
    outcome = (
        F.when(~F.col("coded"), "no_code")
        .when(F.col("selected").isNull(), "no_inventor_country")
        .when(F.col("keyed").isNull(), "no_key")
        .when(F.col("survivor") != F.col(number), "merged")
        .when(F.col("found").isNull(), "no_inventors")
        .when(F.col("patents").isNull(), "no_count")
        .otherwise("counted")
    )
    found = rows.select(number, "pct_nbr", outcome.alias("outcome"), "patents")
    return found.select(number, "pct_nbr", "outcome", F.when(F.col("outcome") == "counted", F.col("patents")).otherwise(0.0).alias("fractional_patents"))
