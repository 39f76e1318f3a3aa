"""Report tables built from fractional counts.

Counts are small (country x year cells), but the operators still avoid
driver-side loops and cross joins: country groups become conditional sums in a
single grouped aggregate, and wide rows are unpivoted with ``explode`` of a
literal array.  The country-group table is configuration and is collected to
the driver once to build those expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patfrac.operators.counts import year_window

REST_OF_WORLD = "Rest of World"


@dataclass(frozen=True)
class CountryGroup:
    name: str
    order: int
    members: tuple[str, ...]


def load_country_groups(groups_df: DataFrame) -> list[CountryGroup]:
    """Collect the country-group table into ordered groups."""
    rows = groups_df.select("country_code", "group_name", "group_order").collect()
    groups: dict[str, tuple[int, list[str]]] = {}
    for r in rows:
        order, members = groups.setdefault(r.group_name, (r.group_order, []))
        members.append(r.country_code)
    return [
        CountryGroup(name, order, tuple(sorted(m)))
        for name, (order, m) in sorted(groups.items(), key=lambda kv: (kv[1][0], kv[0]))
    ]


def group_series(
    counts: DataFrame,
    groups: Sequence[CountryGroup],
    start: int | None = 1980,
    end: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Yearly totals per country group plus the residual ``Rest of World``, with shares.

    One row per (``by`` keys, year with a count row) and group.  A group's value
    sums its members (0 if none); ``Rest of World`` is the year's total minus
    the group values, floored at 0 (overlapping groups are each subtracted).
    ``share`` divides by the sum of the year's values, 0 when that sum is 0.
    """
    v = F.col("fractional_patents")
    country = F.col("inventor_country")
    sums = [
        F.sum(F.when(country.isin(*g.members), v).otherwise(F.lit(0.0))).alias(f"_g{i}")
        for i, g in enumerate(groups)
    ]
    wide = year_window(counts, start, end).groupBy(*by, "filing_year").agg(*sums, F.sum(v).alias("_total"))
    group_total = sum((F.col(f"_g{i}") for i in range(len(groups))), F.lit(0.0))
    rest = F.greatest(F.col("_total") - group_total, F.lit(0.0))
    wide = wide.withColumn("_rest", rest)
    denom = group_total + F.col("_rest")
    rest_order = max((g.order for g in groups), default=0) + 1
    cells = [(g.name, g.order, F.col(f"_g{i}")) for i, g in enumerate(groups)]
    cells.append((REST_OF_WORLD, rest_order, F.col("_rest")))
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("country_group"),
                F.lit(order).cast("int").alias("group_order"),
                value.alias("fractional_patents"),
                F.when(denom == 0, F.lit(0.0)).otherwise(value / denom).alias("share"),
            )
            for name, order, value in cells
        ]
    )
    return wide.select(*by, "filing_year", F.explode(entries).alias("_e")).select(
        *by, "filing_year", "_e.country_group", "_e.group_order", "_e.fractional_patents", "_e.share"
    )


class EmptyCountsError(ValueError):
    """A ranking was requested over no count rows."""


def country_ranking(counts: DataFrame, recent_start: int = 2010) -> DataFrame:
    """Countries by all-years total (largest first), with their total since ``recent_start``.

    The year range of the input is read in one small eager aggregate; empty
    input is an error rather than an empty table.
    """
    bounds = counts.agg(F.min("filing_year").alias("lo"), F.max("filing_year").alias("hi")).first()
    if bounds is None or bounds.lo is None:
        raise EmptyCountsError("country ranking needs at least one count row; the input is empty")
    v = F.col("fractional_patents")
    return (
        counts.groupBy(F.col("inventor_country").alias("country"))
        .agg(
            F.sum(v).alias("fractional_all"),
            F.coalesce(F.sum(F.when(F.col("filing_year") >= recent_start, v)), F.lit(0.0)).alias(
                "fractional_recent"
            ),
        )
        .select(
            "country",
            "fractional_all",
            "fractional_recent",
            F.lit(bounds.lo).cast("int").alias("first_year"),
            F.lit(bounds.hi).cast("int").alias("last_year"),
        )
        .orderBy(_rounded(F.col("fractional_all")).desc(), F.col("country").asc())
    )


def ranking_column_names(first_year: int, last_year: int, recent_start: int) -> tuple[str, str]:
    """Report file column names carrying the year ranges, e.g. ``fractional_1978_2024``."""
    return f"fractional_{first_year}_{last_year}", f"fractional_{recent_start}_{last_year}"


def country_year_matrix(counts: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Full year x country grid: each present year times each present country, 0 when absent.

    The grid is the feature, so its size is years x countries.  The years, which
    have four digits, are collected and exploded onto the distinct countries;
    the summed cells are then left-joined onto the grid.  ``countries`` limits
    the grid to these.  Case-variant codes such as ``US`` and ``us`` stay distinct.
    """
    if countries is not None:
        counts = counts.where(F.col("inventor_country").isin(*countries))
    cells = counts.groupBy("filing_year", "inventor_country").agg(
        F.sum("fractional_patents").alias("fractional_patents")
    )
    years = [r.filing_year for r in counts.select("filing_year").distinct().collect()]
    if not years:
        return cells
    year_type = counts.schema["filing_year"].dataType
    grid = counts.select("inventor_country").distinct().select(
        F.explode(F.array(*[F.lit(y).cast(year_type) for y in years])).alias("filing_year"), "inventor_country"
    )
    return grid.join(cells, ["filing_year", "inventor_country"], "left").select(
        "filing_year", "inventor_country", F.coalesce(F.col("fractional_patents"), F.lit(0.0)).alias("fractional_patents")
    )


def selected_country_series(
    counts: DataFrame, countries: Sequence[str] = ("CN", "US", "JP", "UK"), by: Sequence[str] = ()
) -> DataFrame:
    """Years with any of ``countries`` and one column per country (summed, 0 when absent).

    ``by`` columns (such as a category) give one series per value.
    """
    v = F.col("fractional_patents")
    country = F.col("inventor_country")
    return (
        counts.where(country.isin(*countries))
        .groupBy(*by, "filing_year")
        .agg(*[F.coalesce(F.sum(F.when(country == F.lit(c), v)), F.lit(0.0)).alias(c) for c in countries])
    )


def specialisation_index(sector_counts: DataFrame, all_counts: DataFrame) -> DataFrame:
    """Revealed technological advantage per country and year.

    A country's share of the year's sector total divided by its share of the
    year's total over all patents; above 1 the country is specialised in the
    sector.  Null when the country has no patents in the baseline that year.
    Year totals are window sums over count cells (one partition per year,
    bounded by the number of countries).
    """
    year = Window.partitionBy("filing_year")
    v = F.col("fractional_patents")
    sector = sector_counts.select(
        "inventor_country", "filing_year", v.alias("sector_patents"), (v / F.sum(v).over(year)).alias("_s")
    )
    base = all_counts.select(
        "inventor_country", "filing_year", v.alias("all_patents"), (v / F.sum(v).over(year)).alias("_a")
    )
    return sector.join(base, ["inventor_country", "filing_year"], "left").select(
        "inventor_country",
        "filing_year",
        "sector_patents",
        "all_patents",
        F.when(F.col("_a") > 0, F.col("_s") / F.col("_a")).alias("rta"),
    )


def _rounded(c: Column, places: int = 9) -> Column:
    return F.round(c, places)


def top_countries_per_year(counts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` leading countries of each year (ties by country code), ranked 1..n."""
    w = Window.partitionBy("filing_year").orderBy(
        _rounded(F.col("fractional_patents")).desc(), F.col("inventor_country").asc()
    )
    return (
        counts.select("filing_year", "inventor_country", "fractional_patents", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= n)
        .select("filing_year", F.col("rank").cast("int"), "inventor_country", "fractional_patents")
    )


def category_ranking(category_counts: DataFrame, recent_start: int = 2010, category_col: str = "ict_category") -> DataFrame:
    """Country ranking within every category, with totals since ``recent_start``; ranks distinct."""
    v = F.col("fractional_patents")
    agg = category_counts.groupBy(category_col, F.col("inventor_country").alias("country")).agg(
        F.sum(v).alias("fractional_all"),
        F.coalesce(F.sum(F.when(F.col("filing_year") >= recent_start, v)), F.lit(0.0)).alias("fractional_recent"),
    )
    w = Window.partitionBy(category_col).orderBy(_rounded(F.col("fractional_all")).desc(), F.col("country").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def top_category_per_country(category_counts: DataFrame, category_col: str = "ict_category") -> DataFrame:
    """Each country's leading category over all years, its total and its share of the country's total.

    The winner per country is a ``max`` over (rounded sum, negated category,
    sum), a grouped aggregate instead of a sort of the country's rows.
    """
    per = category_counts.groupBy("inventor_country", category_col).agg(F.sum("fractional_patents").alias("s"))
    best = F.max(F.struct(_rounded(F.col("s")).alias("r"), (-F.col(category_col)).alias("nc"), F.col("s").alias("s")))
    return (
        per.groupBy("inventor_country")
        .agg(best.alias("_b"), F.sum("s").alias("total_fractional"))
        .select(
            "inventor_country",
            (-F.col("_b.nc")).cast("int").alias("top_category"),
            F.col("_b.s").alias("top_fractional"),
            "total_fractional",
            F.when(F.col("total_fractional") == 0, F.lit(None).cast("double"))
            .otherwise(F.col("_b.s") / F.col("total_fractional"))
            .alias("top_share"),
        )
    )
