"""Which countries invent together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def country_pairs(rows: DataFrame) -> DataFrame:
    """Patents that each pair of countries has together, per filing year.

    ``rows`` are countable inventor rows, any number per patent and country.  A
    patent is first reduced to its distinct countries, so it enters each of its
    pairs once; pairs are made inside a patent, without joining rows to rows.
    ``n_a`` and ``n_b`` count the year's patents of either country.
    """
    countries = F.array_sort(F.collect_set("ctry_code")).alias("countries")
    patents = rows.select("pct_nbr", "filing_year", "ctry_code").groupBy("pct_nbr", "filing_year").agg(countries)
    partner = lambda a, b: F.struct(a.alias("a"), b.alias("b"))

    def with_later(a: F.Column, place: F.Column) -> F.Column:
        later = F.slice("countries", place + 2, F.size("countries"))
        return F.concat(F.array(partner(a, F.lit(None).cast("string"))), F.transform(later, lambda b: partner(a, b)))

    pairs = patents.select("filing_year", F.explode(F.flatten(F.transform("countries", with_later))).alias("p"))
    counts = pairs.groupBy("filing_year", "p.a", "p.b").agg(F.count(F.lit(1)).alias("n"))
    alone = counts.where("b is null")
    side = lambda name: alone.select("filing_year", F.col("a").alias(f"country_{name}"), F.col("n").alias(f"n_{name}"))
    joint = counts.where("b is not null").select("filing_year", F.col("a").alias("country_a"), F.col("b").alias("country_b"), F.col("n").alias("n_joint"))
    return joint.join(side("a"), ["filing_year", "country_a"]).join(side("b"), ["filing_year", "country_b"]).select(
        "filing_year", "country_a", "country_b", "n_joint", "n_a", "n_b"
    )
