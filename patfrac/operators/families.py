"""Patent families: which offices published the families that began as PCT applications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfrac.functions.text import filing_year


def office_entries(pubs: DataFrame) -> DataFrame:
    """Per filing year and office, how many of the year's PCT families the office also published.

    A family's year is the smallest readable filing year of its WO records;
    families without one are left out.  Families are reduced to their offices in
    two aggregates, so repeats and versions shrink before they are shuffled.
    """
    wo = F.col("country_code") == "WO"
    year = F.min(F.when(wo, filing_year(F.col("filing_date"), strict=True))).alias("filing_year")
    per_office = pubs.where(F.col("country_code").isNotNull()).groupBy("family_id", "country_code").agg(year)
    families = (
        per_office.groupBy("family_id")
        .agg(F.min("filing_year").alias("filing_year"), F.collect_list("country_code").alias("offices"))
        .where(F.col("filing_year").isNotNull())
    )
    # The WO entry of a family counts the family itself.
    entered = families.select("filing_year", F.explode("offices").alias("office")).groupBy("filing_year", "office").count()
    total = entered.where(F.col("office") == "WO").select("filing_year", F.col("count").alias("n_families"))
    return (
        entered.where(F.col("office") != "WO")
        .join(total, "filing_year")
        .select(
            F.col("filing_year").cast("int"),
            "office",
            "n_families",
            F.col("count").alias("n_entered"),
            (F.col("count") / F.col("n_families")).alias("entry_share"),
        )
    )
