"""Closing the coverage gap: keys for which the inventor records hold no usable row.

Two ways lead out of it.  A patent can be counted by the inventors that its
publication names, and a key that was mistyped in the inventor records can be
found by its near misses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patfrac.functions.text import filing_year, null_if_missing
from patfrac.operators.selection import PCT_OFFICE, filter_office, inventor_countries

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def filled_shares(unmatched: DataFrame, pubs: DataFrame, office: str = PCT_OFFICE) -> DataFrame:
    """``inventor_country, filing_year, share``: patents without inventor rows, split among the inventors they name.

    ``unmatched`` holds each key's surviving ``publication_number`` and its
    ``filing_date``.  The latest record of that number decides; each inventor with
    a country gets an equal share, so a patent adds 1 in total, or nothing where no
    country is named.
    """
    records = filter_office(pubs, office).select("publication_number", "ingested_at", inventor_countries().alias("countries"))
    latest = records.join(unmatched, "publication_number").groupBy("pct_nbr", "filing_date").agg(F.max(F.struct("ingested_at", "countries")).alias("r"))
    named = latest.select(
        filing_year("filing_date", strict=True).alias("filing_year"), F.filter("r.countries", lambda c: null_if_missing(c).isNotNull()).alias("countries")
    )
    share = (1.0 / F.size("countries")).alias("share")
    return named.where("filing_year is not null and size(countries) > 0").select(F.explode("countries").alias("inventor_country"), "filing_year", share)


def gap_filled_counts(counts: DataFrame, filled: DataFrame) -> DataFrame:
    """Counts with the filled patents added, and how much of each count they are."""
    both = counts.select("inventor_country", "filing_year", F.col("fractional_patents").alias("share"), F.lit(0.0).alias("filled")).unionByName(
        filled.select("inventor_country", "filing_year", "share", F.col("share").alias("filled"))
    )
    return both.groupBy("inventor_country", "filing_year").agg(F.sum("share").alias("fractional_patents"), F.sum("filled").alias("filled_patents"))


def _neighbourhood(text: Column) -> Column:
    """Hashes of a text and of all texts that lack one of its characters."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    )
    variants = F.when(F.length(text) > 0, F.concat(F.array(text), shorter)).otherwise(F.array(text))
    return F.array_distinct(F.transform(variants, lambda v: F.xxhash64(v)))


def near_miss_keys(unmatched: DataFrame, inventor_keys: DataFrame) -> DataFrame:
    """Pairs of ``pct_nbr`` and ``inventor_key`` that differ by at most one character, with the number of ``edits``.

    Surrounding blanks and the case of ASCII letters don't count.  Two texts one
    edit apart have a common text among themselves and their versions with one
    character less, so candidates are found by an equality join on these and then
    compared exactly.
    """
    compared = lambda c: F.translate(F.btrim(F.col(c), F.lit(" ")), _LOWER, _UPPER)

    def index(keys: DataFrame, column: str, text: str) -> DataFrame:
        texts = keys.select(column).distinct().select(column, compared(column).alias(text))
        return texts.select("*", F.explode(_neighbourhood(F.col(text))).alias("variant"))

    met = index(unmatched, "pct_nbr", "a").join(index(inventor_keys, "inventor_key", "b"), "variant")
    edits = F.levenshtein("a", "b", 1)
    return met.withColumn("edits", edits).where("edits >= 0").select("pct_nbr", "inventor_key", "edits").distinct()
