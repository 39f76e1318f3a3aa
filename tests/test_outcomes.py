"""Outcomes of publications in the sector runs, against the tables those runs make."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patfrac.plans import catalog


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_outcomes_agree_with_the_runs(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = catalog.publication_run_outcomes(spark, tables).collect()
    numbers = {r.publication_number: r.pct_nbr for r in catalog.publication_number_keys(spark, tables).collect()}
    assert len(rows) == 2 * len(numbers) == len({(r.sector, r.publication_number) for r in rows})
    assert all(r.pct_nbr == numbers[r.publication_number] for r in rows)

    total = lambda counts: counts.agg(F.coalesce(F.sum("fractional_patents"), F.lit(0.0))).first()[0]
    counts = {"biotech": catalog.biotech_counts_ordered(spark, tables), "ict": catalog.ict_category_counts(spark, tables)}
    keys = {"biotech": catalog.biotech_key_table(spark, tables), "ict": catalog.ict_key_table(spark, tables)}
    selections = {"biotech": catalog.biotech_selection(spark, tables), "ict": catalog.ict_selection(spark, tables)}
    for sector in counts:
        own = [r for r in rows if r.sector == sector]
        assert sum(r.fractional_patents for r in own) == pytest.approx(total(counts[sector]), rel=1e-9)
        surviving = sorted(r.pct_nbr for r in own if r.outcome in ("no_inventors", "no_count", "counted"))
        assert surviving == sorted(r.pct_nbr for r in keys[sector].collect())
        selected = {r.publication_number for r in own if r.outcome not in ("no_code", "no_inventor_country")}
        assert selected == {r.publication_number for r in selections[sector].collect()}
    unmatched = {r.pct_nbr for r in rows if r.sector == "biotech" and r.outcome == "no_inventors"}
    assert unmatched == {r.pct_nbr for r in catalog.unmatched_keys(spark, tables).collect()}
