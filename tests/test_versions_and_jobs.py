"""Version merges, sector configuration, report input checks and error paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff_multisets
from patfrac.operators import report as R
from patfrac.operators import versions as V
from patfrac.plans import catalog
from patfrac.schemas import MissingColumnsError
from patfrac.session import new_run_dir
from patfrac.sources.sinks import read_counts, write_csv
from patfrac.sources.tables import read_table


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_upsert_in_batches_equals_one_merge(spark, odd_dir):
    pubs = read_table(spark, odd_dir, "publications")
    whole = V.latest_versions(pubs)
    ts = F.unix_micros("ingested_at")
    cut = pubs.select(F.percentile_approx(ts, 0.5)).first()[0]
    late, early = pubs.where(ts > cut), pubs.where(ts <= cut)
    # later deliveries applied first must not be undone by earlier ones
    current = V.upsert_latest(V.upsert_latest(pubs.limit(0), late), early)
    again = V.upsert_latest(current, early)
    for df in (current, again):
        a, b = diff_multisets(_rows(whole), _rows(df))
        assert not a and not b


def test_version_changes_flags(spark):
    # Made up for the test: one number with a changed date, one with exact repeats only.
    rows = [
        ("WO-1", 1, [("A", True, True)], "2020-01-01 00:00:00"),
        ("WO-1", 2, [("A", True, True)], "2020-02-01 00:00:00"),
        ("WO-2", None, None, "2020-01-01 00:00:00"),
        ("WO-2", None, None, "2020-01-01 00:00:00"),
        ("WO-3", None, [("A", True, True)], "2020-01-01 00:00:00"),
        ("WO-3", None, [("B", True, True)], "2020-03-01 00:00:00"),
    ]
    df = spark.createDataFrame(
        rows, "publication_number string, filing_date bigint, ipc array<struct<code:string,inventive:boolean,first:boolean>>, t string"
    ).withColumn("ingested_at", F.to_timestamp("t")).drop("t")
    got = {r.publication_number: (r.n_versions, r.filing_date_changed, r.ipc_changed)
           for r in V.version_changes(df).collect()}
    assert got == {"WO-1": (2, True, False), "WO-3": (2, False, True)}


def test_counts_reload_requires_columns(spark):
    out = new_run_dir(spark, "reload_check")
    write_csv(spark.createDataFrame([("NA", 2001, 0.5)], "inventor_country string, filing_year int, x double"), out)
    with pytest.raises(MissingColumnsError, match="fractional_patents"):
        read_counts(spark, out)


def test_counts_reload_keeps_namibia(spark):
    out = new_run_dir(spark, "reload_namibia")
    write_csv(spark.createDataFrame([("NA", 2001, 0.5), (" US", 2002, 1.25)], "inventor_country string, filing_year int, fractional_patents double"), out)
    assert sorted(_rows(read_counts(spark, out))) == [(" US", 2002, 1.25), ("NA", 2001, 0.5)]


def test_ranking_of_empty_counts_is_an_error(spark):
    empty = spark.createDataFrame([], "inventor_country string, filing_year int, fractional_patents double")
    with pytest.raises(R.EmptyCountsError):
        R.country_ranking(empty)


def test_matrix_keeps_case_variant_countries(spark):
    counts = spark.createDataFrame(
        [("US", 2001, 1.0), ("us", 2001, 0.5), ("US", 2002, 2.0)],
        "inventor_country string, filing_year int, fractional_patents double",
    )
    got = sorted(_rows(R.country_year_matrix(counts)))
    assert got == [(2001, "US", 1.0), (2001, "us", 0.5), (2002, "US", 2.0), (2002, "us", 0.0)]


def test_top_category_ties_go_to_smaller_category(spark):
    cc = spark.createDataFrame(
        [(3, "US", 2001, 1.0), (1, "US", 2002, 1.0), (2, "JP", 2001, 0.25)],
        "ict_category int, inventor_country string, filing_year int, fractional_patents double",
    )
    got = {r.inventor_country: (r.top_category, r.top_fractional, r.total_fractional, r.top_share)
           for r in R.top_category_per_country(cc).collect()}
    assert got == {"US": (1, 1.0, 2.0, 0.5), "JP": (2, 0.25, 0.25, 1.0)}


def test_key_table_round_trip_and_links(spark, small_dir):
    from patfrac.operators import counts as C
    from patfrac.sources.sinks import read_keys

    keys = catalog.ict_key_table(spark, small_dir)
    out = new_run_dir(spark, "keys_round_trip")
    write_csv(keys, out)
    back = read_keys(spark, out, category_col="ict_category")
    a, b = diff_multisets(_rows(keys), _rows(back))
    assert not a and not b
    clean = catalog.inventor_rows_clean(spark, small_dir)
    semi = C.keep_selected(clean, keys)
    linked = C.attach_key_attributes(semi, keys, ("filing_date", "ict_category")).select(
        "pct_nbr", "ctry_code", "inv_share", "filing_date", "ict_category"
    )
    a, b = diff_multisets(_rows(linked), _rows(catalog.ict_matched_rows(spark, small_dir)))
    assert not a and not b


def test_key_order_override(spark):
    from patfrac.operators.keys import build_keys

    # Made up for the test: two records of one key with different dates.
    sel = spark.createDataFrame(
        [("WO-2010123456-A1", 20100105), ("WO-2010123456-A3", 20090101)],
        "publication_number string, filing_date bigint",
    )
    assert build_keys(sel).first().filing_date == 20100105
    assert build_keys(sel, order_by=["filing_date"]).first().filing_date == 20090101


def test_ranking_file_names_carry_years(spark):
    from patfrac.plans.report_run import ranking_file

    counts = spark.createDataFrame(
        [("US", 2001, 1.0), ("JP", 2012, 2.0)], "inventor_country string, filing_year int, fractional_patents double"
    )
    out = ranking_file(R.country_ranking(counts, 2010), 2010)
    assert out.columns == ["country", "fractional_2001_2012", "fractional_2010_2012"]
    same = ranking_file(R.country_ranking(counts, 2001), 2001)
    assert same.columns == ["country", "fractional_2001_2012", "fractional_2001_2012_recent"]
