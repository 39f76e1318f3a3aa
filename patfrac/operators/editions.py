"""Counts as they stood at several dates, from one pass over the publications.

A version of a publication is current from the edition after its arrival until
the edition that knows a later one.  Versions therefore carry a set of editions,
held as bits of one number, through key choice, join and count, and only the few
final sums are spread over the editions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patfrac.functions.keys import pct_key, valid_key
from patfrac.functions.rules import RuleSet
from patfrac.functions.text import filing_year
from patfrac.operators.counts import summed_shares
from patfrac.operators.selection import PCT_OFFICE, distinct_countries, inventor_countries, ipc_codes


def _first_edition(arrived: Column, years: Sequence[int]) -> Column:
    """Number of the first edition that knows a record; null if none does."""
    position = None
    for k, year in enumerate(years):
        known = arrived < F.lit(dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc))
        position = F.when(known, k) if position is None else position.when(known, k)
    return position


def _editions(first: Column, end: Column) -> Column:
    """Bits ``first`` to ``end - 1``."""
    power = lambda n: F.call_function("shiftleft", F.lit(1).cast("long"), n)
    return power(end) - power(first)


def edition_keys(pubs: DataFrame, rules: RuleSet, years: Sequence[int], office: str = PCT_OFFICE) -> DataFrame:
    """``pct_nbr, filing_year, editions``: the selected keys of each edition, with the year that counts there.

    An edition ends with its year (UTC) and knows the versions that arrived by
    then, the latest one of each publication number.  At most 62 years, ascending.
    """
    selected = (F.col("country_code") == office) & rules.array_has_match(ipc_codes()) & (F.size(distinct_countries(inventor_countries())) > 0)
    arrived = pubs.select(
        "publication_number", "ingested_at", "filing_date", F.coalesce(selected, F.lit(False)).alias("selected"), _first_edition(F.col("ingested_at"), years).alias("first")
    )
    # Of versions that enter with the same edition only the latest ever counts.
    latest = F.max(F.struct("ingested_at", "filing_date", "selected")).alias("v")
    versions = arrived.where("first is not null").groupBy("publication_number", "first").agg(latest)
    following = F.lead("first", 1, len(years)).over(Window.partitionBy("publication_number").orderBy("first"))
    current = versions.select("publication_number", "v.filing_date", "v.selected", _editions(F.col("first"), following).alias("editions"))
    keyed = current.where("selected and filing_date is not null").withColumn("pct_nbr", pct_key(F.col("publication_number")))
    # A key's publication numbers, smallest first: each counts in the editions that know no smaller one.
    ordered = keyed.where(valid_key(F.col("pct_nbr"))).groupBy("pct_nbr").agg(F.array_sort(F.collect_list(F.struct("publication_number", "filing_date", "editions"))).alias("records"))
    nothing = F.struct(F.lit(0).cast("long").alias("taken"), F.array().cast("array<struct<filing_date:bigint,editions:bigint>>").alias("won"))

    def take(state: Column, record: Column) -> Column:
        new = record["editions"].bitwiseAND(F.bitwise_not(state["taken"]))
        won = F.struct(record["filing_date"].alias("filing_date"), new.alias("editions"))
        return F.struct(state["taken"].bitwiseOR(new).alias("taken"), F.array_append(state["won"], won).alias("won"))

    won = ordered.select("pct_nbr", F.explode(F.aggregate("records", nothing, take, lambda s: s["won"])).alias("w")).where("w.editions <> 0")
    year = filing_year(F.col("w.filing_date"), strict=True)
    return won.select("pct_nbr", year.alias("filing_year"), F.col("w.editions").alias("editions")).where("filing_year is not null")


def count_editions(keys: DataFrame, clean: DataFrame, years: Sequence[int]) -> DataFrame:
    """Fractional counts of every edition beside those of the edition before.

    One row per ``edition_year, inventor_country, filing_year`` that has a count in
    either.  A missing count is 0; the first edition has no previous one (null).
    """
    rows = summed_shares(clean).join(keys, "pct_nbr")
    by_set = rows.groupBy(F.col("ctry_code").alias("inventor_country"), "filing_year", "editions").agg(F.sum("inv_share").alias("share"))
    number = F.explode(F.sequence(F.lit(0), F.lit(len(years) - 1))).alias("number")
    counts = by_set.select("*", number).where(F.getbit("editions", F.col("number")) == 1).groupBy("inventor_country", "filing_year", "number").agg(F.sum("share").alias("share"))
    # Each count also shows up one edition later, as the previous one.
    shown = counts.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")).withColumn("number", F.col("number") + F.col("later"))
    side = lambda later: F.coalesce(F.sum(F.when(F.col("later") == later, F.col("share"))), F.lit(0.0))
    both = shown.where(F.col("number") < len(years)).groupBy("number", "inventor_country", "filing_year").agg(side(0).alias("fractional_patents"), side(1).alias("previous"))
    return both.select(
        F.get(F.array(*map(F.lit, years)), F.col("number")).cast("int").alias("edition_year"), "inventor_country", "filing_year",
        "fractional_patents", F.when(F.col("number") > 0, F.col("previous")).alias("previous_patents"),
    )
