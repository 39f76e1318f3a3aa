"""Properties that hold on any input: uniqueness, totals, shares, coverage, repartitioning, plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff_multisets
from patfrac.plans import catalog


@pytest.fixture(scope="module")
def tables(odd_dir):
    return odd_dir


def test_keys_unique(spark, tables):
    for job in (catalog.biotech_key_table, catalog.ict_key_table):
        keys = job(spark, tables)
        assert keys.count() == keys.select("pct_nbr").distinct().count()


def test_counts_sum_to_countable_shares(spark, tables):
    total = catalog.biotech_countable_rows(spark, tables).agg(F.sum("inv_share")).first()[0]
    counted = catalog.biotech_counts_ordered(spark, tables).agg(F.sum("fractional_patents")).first()[0]
    assert counted == pytest.approx(total, rel=1e-12)


def test_category_counts_sum_to_overall(spark, tables):
    counts = catalog.ict_inventor_counts(spark, tables)
    overall = {(r.inventor_country, r.filing_year): r.fractional_patents
               for r in counts.where(F.col("category").isNull()).collect()}
    per_cat = (
        counts.where(F.col("category").isNotNull())
        .groupBy("inventor_country", "filing_year")
        .agg(F.sum("fractional_patents").alias("s"))
        .collect()
    )
    assert {(r.inventor_country, r.filing_year) for r in per_cat} == set(overall)
    for r in per_cat:
        assert r.s == pytest.approx(overall[(r.inventor_country, r.filing_year)], rel=1e-9)


def test_shares_sum_to_one(spark, tables):
    shares = catalog.country_group_shares(spark, tables).groupBy("filing_year").agg(F.sum("share").alias("s"))
    for r in shares.collect():
        assert r.s == pytest.approx(1.0) or r.s == 0.0


def test_coverage_adds_up_to_keys(spark, tables):
    cov = catalog.match_coverage(spark, tables).agg(F.sum("unmatched") + F.sum("matched")).first()[0]
    assert cov == catalog.biotech_key_table(spark, tables).count()


def test_audit_rows(spark, tables):
    audit = catalog.match_audit_export(spark, tables).count()
    matched = catalog.biotech_matched_rows(spark, tables).count()
    unmatched = catalog.key_match_flags(spark, tables).where(~F.col("matched")).count()
    assert audit == matched + unmatched


def test_results_survive_repartitioning(spark, tables):
    base = catalog.biotech_inventor_counts(spark, tables).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = catalog.biotech_counts_ordered(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    a, b = diff_multisets([tuple(r) for r in base], [tuple(r) for r in again], places=9)
    assert not a and not b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [catalog.biotech_matched_rows, catalog.ict_matched_rows, catalog.country_group_series,
     catalog.country_year_matrix, catalog.rule_hit_counts, catalog.two_sector_counts,
     catalog.inventor_line_rejects, catalog.match_audit_export],
)
def test_plans_are_native(spark, tables, job):
    plan = _plan(job(spark, tables))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_office_filter_and_pruning_reach_the_scan(spark, tables):
    plan = catalog.biotech_selection(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(country_code,WO)" in plan
    assert "title" not in plan and "abstract" not in plan


def test_approx_distinct_within_tolerance(spark, tables):
    approx = {(r.inventor_country, r.filing_year): r.patents
              for r in catalog.approx_patents_by_country_year(spark, tables).collect()}
    exact = (
        catalog.biotech_countable_rows(spark, tables)
        .groupBy(F.col("ctry_code").alias("c"), "filing_year")
        .agg(F.count_distinct("pct_nbr").alias("n"))
        .collect()
    )
    assert set(approx) == {(r.c, r.filing_year) for r in exact}
    for r in exact:
        assert abs(approx[(r.c, r.filing_year)] - r.n) <= 0.05 * r.n


def test_team_size_quantile_ranks(spark, tables):
    matched = catalog.biotech_countable_rows(spark, tables)  # carries filing_year
    sizes = (
        catalog.biotech_matched_rows(spark, tables)
        .withColumn("y", F.substring(F.col("filing_date").cast("string"), 1, 4))
        .where(F.col("y").rlike("^[0-9]{4}$"))
        .groupBy("pct_nbr", F.col("y").cast("int").alias("filing_year"))
        .count()
        .collect()
    )
    by_year: dict[int, list[int]] = {}
    for r in sizes:
        by_year.setdefault(r.filing_year, []).append(r["count"])
    got = {r.filing_year: r for r in catalog.approx_team_size_quantiles(spark, tables).collect()}
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        assert got[year].n_keys == n
        for q, v in ((0.5, got[year].median_size), (0.9, got[year].p90_size)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (year, q, v)


def test_link_keeps_repeated_rows_and_sums_keep_counts(spark, tables):
    from patfrac.operators import counts as C

    ctx = catalog._Ctx(spark, tables)
    keys, clean = ctx.biotech_keys(), ctx.clean_inventors()
    plain = clean.join(keys.select("pct_nbr", "filing_date"), "pct_nbr").select("pct_nbr", "ctry_code", "inv_share", "filing_date")
    a, b = diff_multisets([tuple(r) for r in plain.collect()], [tuple(r) for r in C.matched_rows(clean, keys).collect()])
    assert not a and not b
    rounded = lambda df: {(r.inventor_country, r.filing_year): round(r.fractional_patents, 9) for r in df.collect()}
    assert rounded(C.fractional_counts(plain)) == rounded(ctx.biotech_counts())


def test_near_ties_are_ordered_by_country(spark):
    """Sums that differ only by floating-point rounding count as equal."""
    from patfrac.operators import counts as C
    from patfrac.operators import report as R

    counts = spark.createDataFrame([("KR", 1990, 0.1 + 0.2 + 0.7), ("GB", 1990, 0.7 + 0.2 + 0.1), ("US", 1990, 2.0)],
                                   "inventor_country string, filing_year int, fractional_patents double")
    assert [r.inventor_country for r in C.order_counts(counts).collect()] == ["US", "GB", "KR"]
    assert [r.country for r in R.country_ranking(counts).collect()] == ["US", "GB", "KR"]


def test_matrix_takes_any_number_of_countries(spark):
    from patfrac.operators import report as R

    counts = spark.range(10_050).selectExpr("concat('C', id) inventor_country", "cast(1990 + id % 2 as int) filing_year", "1D fractional_patents")
    grid = R.country_year_matrix(counts)
    assert grid.count() == 20_100 and grid.agg(F.sum("fractional_patents")).first()[0] == 10_050


def test_inventor_scan_reads_only_needed_columns(spark, tables):
    plan = _plan(catalog.biotech_matched_rows(spark, tables))
    schemas = [line for line in plan.splitlines() if "inventor_records" in line and "ReadSchema" in line]
    assert schemas, "the inventor table is scanned"
    for line in schemas:
        read = line.split("ReadSchema: ", 1)[1]
        assert "reg_code" not in read and "reg_share" not in read and "appln_id" not in read, read
