"""Linking inventor rows to selected keys and counting patents fractionally.

A patent is split among its inventor rows by their shares: the fractional count
of a country in a year is the sum of the shares of its inventor rows on the
patents filed that year.  Shares are used as given (no rescaling), repeated
rows each count, and only rows with a country, a positive share and a
four-digit filing year enter the sums.

The link is one equi-join of the clean inventor rows with the (unique) key
table.  The inventor side is skewed (one consortium application may hold a
large share of all rows), so inventor rows are aggregated inside each task
before they are shuffled: to share sums where only counts are wanted
(``summed_shares``), to distinct rows with their number otherwise
(``matched_rows``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patfrac.functions.text import filing_year

# Relative standard deviation of the distinct-count sketches: 1% keeps every
# estimate well within a 5% error band.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketches (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 10_000
# Copies of one row that are written out at once.
COPY_BLOCK = 10_000


def matched_rows(clean: DataFrame, keys: DataFrame, carry: Sequence[str] = ("filing_date",)) -> DataFrame:
    """Clean inventor rows whose key was selected, carrying the key's attributes.

    Repeated rows stay repeated; rows with null or non-positive shares stay.
    Equal rows cross the join as one row with their number, which is then written
    out in blocks, so that no number of copies has to fit into memory at once.
    """
    cols = [c for c in carry if c in keys.columns]
    counted = clean.groupBy("pct_nbr", "ctry_code", "inv_share").agg(F.count(F.lit(1)).alias("_n"))
    joined = counted.join(keys.select("pct_nbr", *cols), "pct_nbr")
    row = ["pct_nbr", "ctry_code", "inv_share", *cols]
    whole, rest = F.floor(F.col("_n") / COPY_BLOCK).cast("int"), (F.col("_n") % COPY_BLOCK).cast("int")
    blocks = F.concat(F.array_repeat(F.lit(COPY_BLOCK), whole), F.array(rest))
    in_blocks = joined.select(*row, F.explode(blocks).alias("_size"))
    return in_blocks.select(*row, F.explode(F.array_repeat(F.lit(True), F.col("_size"))).alias("_copy")).drop("_copy")


def summed_shares(clean: DataFrame) -> DataFrame:
    """Positive shares summed per key and country; counts of these equal counts of the single rows."""
    return clean.where(F.col("inv_share") > 0).groupBy("pct_nbr", "ctry_code").agg(F.sum("inv_share").alias("inv_share"))


def matched_shares(clean: DataFrame, keys: DataFrame, carry: Sequence[str] = ("filing_date",)) -> DataFrame:
    """Share sums of selected keys, for the counts below."""
    cols = [c for c in carry if c in keys.columns]
    return summed_shares(clean).join(keys.select("pct_nbr", *cols), "pct_nbr")


def keep_selected(clean: DataFrame, keys: DataFrame) -> DataFrame:
    """Inventor rows whose key was selected (a semi join: key attributes are not attached)."""
    return clean.join(keys.select("pct_nbr").distinct(), "pct_nbr", "left_semi")


def attach_key_attributes(rows: DataFrame, keys: DataFrame, carry: Sequence[str] = ("filing_date",)) -> DataFrame:
    """Attach the key table's attributes to rows (many-to-one left join; keys are unique)."""
    cols = [c for c in carry if c in keys.columns]
    return rows.join(keys.select("pct_nbr", *cols), "pct_nbr", "left")


def countable_condition(date_col: str = "filing_date") -> Column:
    return (
        F.col("ctry_code").isNotNull()
        & F.col("inv_share").isNotNull()
        & (F.col("inv_share") > 0)
        & filing_year(F.col(date_col), strict=True).isNotNull()
    )


def countable_rows(matched: DataFrame, date_col: str = "filing_date", keep: Sequence[str] = ()) -> DataFrame:
    """Matched rows that enter the counts, with their (strict) filing year."""
    return matched.where(countable_condition(date_col)).select(
        "pct_nbr",
        "ctry_code",
        "inv_share",
        filing_year(F.col(date_col), strict=True).alias("filing_year"),
        *keep,
    )


def fractional_counts(matched: DataFrame, date_col: str = "filing_date") -> DataFrame:
    """Sum of countable shares per inventor country and filing year."""
    rows = countable_rows(matched, date_col)
    return rows.groupBy(F.col("ctry_code").alias("inventor_country"), "filing_year").agg(
        F.sum("inv_share").alias("fractional_patents")
    )


def region_counts(clean: DataFrame, keys: DataFrame) -> DataFrame:
    """Fractional counts per inventor region and filing year, with each region's share of its country.

    ``clean`` carries ``reg_code``; rows without a region form one group.  Shares
    are summed per key before the join, so a key with many rows crosses it as a few.
    """
    shares = clean.where(F.col("inv_share") > 0).groupBy("pct_nbr", "ctry_code", "reg_code").agg(F.sum("inv_share").alias("inv_share"))
    rows = countable_rows(shares.join(keys.select("pct_nbr", "filing_date"), "pct_nbr"), keep=["reg_code"])
    counts = rows.groupBy(F.col("ctry_code").alias("inventor_country"), "reg_code", "filing_year").agg(
        F.sum("inv_share").alias("fractional_patents")
    )
    total = F.sum("fractional_patents").over(Window.partitionBy("inventor_country", "filing_year"))
    return counts.withColumn("country_share", F.col("fractional_patents") / total)


def category_counts(
    matched: DataFrame,
    category_col: str,
    date_col: str = "filing_date",
    out_col: str = "category",
    by: Sequence[str] = (),
) -> DataFrame:
    """Counts overall (category null) and per non-null category, in one aggregate.

    Each countable row is expanded to its overall cell and, when it has a
    category, to its category cell; the partial aggregate collapses the
    expansion inside each task.  For every country and year the category rows
    sum to the overall row when no category is null.  ``by`` columns (such as
    a sector) are carried into the grouping.  Categories keep their type, number or text.
    """
    rows = countable_rows(matched, date_col, keep=[*by, category_col])
    overall = F.lit(None).cast(matched.schema[category_col].dataType)
    cats = F.when(F.col(category_col).isNull(), F.array(overall)).otherwise(F.array(overall, F.col(category_col)))
    return (
        rows.select(*by, F.explode(cats).alias(out_col), "ctry_code", "filing_year", "inv_share")
        .groupBy(*by, out_col, F.col("ctry_code").alias("inventor_country"), "filing_year")
        .agg(F.sum("inv_share").alias("fractional_patents"))
    )


def order_counts(counts: DataFrame) -> DataFrame:
    """Report order: year ascending, larger count first (to 9 decimal places), then country."""
    return counts.orderBy(
        F.col("filing_year").asc(), F.round("fractional_patents", 9).desc(), F.col("inventor_country").asc()
    )


def year_window(df: DataFrame, start: int | None = 1980, end: int | None = None, col: str = "filing_year") -> DataFrame:
    """Inclusive year window; an ``end`` of None or 0 leaves it open."""
    if start is not None:
        df = df.where(F.col(col) >= start)
    if end:
        df = df.where(F.col(col) <= end)
    return df


def application_share_totals(matched: DataFrame, date_col: str = "filing_date") -> DataFrame:
    """Per matched key: its rows, its countable rows and their share total."""
    countable = F.col("ctry_code").isNotNull() & (F.col("inv_share") > 0)
    return matched.groupBy("pct_nbr").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(countable, F.lit(False))).alias("n_countable"),
        F.coalesce(F.sum(F.when(countable, F.col("inv_share"))), F.lit(0.0)).alias("share_sum"),
    )


def approx_patents_by_country_year(countable: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct patents per country and year (a mergeable sketch per cell)."""
    return countable.groupBy(F.col("ctry_code").alias("inventor_country"), "filing_year").agg(
        F.approx_count_distinct("pct_nbr", rsd).cast("bigint").alias("patents")
    )


def approx_team_size_quantiles(
    matched: DataFrame, date_col: str = "filing_date", accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per filing year: keys, and approximate median and 90th percentile of rows per key.

    Team sizes are counted per key first (one partial aggregate absorbs a hot
    key), then each year's sizes feed a quantile sketch.
    """
    year = filing_year(F.col(date_col), strict=True)
    sizes = (
        matched.where(year.isNotNull())
        .groupBy("pct_nbr", year.alias("filing_year"))
        .agg(F.count(F.lit(1)).alias("size"))
    )
    q = F.percentile_approx("size", [0.5, 0.9], accuracy)
    return (
        sizes.groupBy("filing_year")
        .agg(F.count(F.lit(1)).alias("n_keys"), q.alias("_q"))
        .select(
            "filing_year",
            "n_keys",
            F.col("_q")[0].cast("bigint").alias("median_size"),
            F.col("_q")[1].cast("bigint").alias("p90_size"),
        )
    )


def sector_yearly_totals(sector_counts: dict[str, DataFrame]) -> DataFrame:
    """Per sector and year: total fractional patents and number of countries."""
    parts = [
        c.groupBy("filing_year")
        .agg(
            F.sum("fractional_patents").alias("fractional_patents"),
            F.count_distinct("inventor_country").alias("n_countries"),
        )
        .select(F.lit(name).alias("sector"), "filing_year", "fractional_patents", "n_countries")
        for name, c in sector_counts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
