"""Each catalog job equals the DuckDB statement of what it returns, on the shipped tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_connect
from patfrac.plans import catalog, catalog_sql

ALL = sorted(
    n[: -len("_SQL")].lower()
    for n in dir(catalog_sql)
    if n.endswith("_SQL") and hasattr(catalog, n[: -len("_SQL")].lower())
)
CORE = [
    "biotech_selection",
    "ict_selection",
    "biotech_key_table",
    "ict_key_table",
    "biotech_matched_rows",
    "biotech_inventor_counts",
    "ict_inventor_counts",
    "country_group_series",
    "match_coverage",
    "two_sector_counts",
]
ORDERED = {"biotech_counts_ordered", "country_ranking", "inventor_country_row_counts", "latest_coverage_years"}


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck_connect(odd_dir)


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck_connect(small_dir)


@pytest.mark.parametrize("name", CORE)
def test_small_tables(spark, small_dir, small_con, name):
    df = getattr(catalog, name)(spark, small_dir)
    assert_same_rows(df, small_con, getattr(catalog_sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_stated_order(spark, odd_dir, odd_con, name):
    """Jobs with a stated row order return it (values compared after rounding)."""
    df = getattr(catalog, name)(spark, odd_dir)
    assert_same_rows(df, odd_con, getattr(catalog_sql, f"{name.upper()}_SQL"), places=9, ordered=True)
