"""Counts over merged inventor sources, against a plain-Python merge checked in DuckDB."""

from __future__ import annotations

import pandas as pd
import pytest

from compare import assert_same_rows, duck_connect
from patfrac.plans import catalog, catalog_sql
from patfrac.sources.tables import read_table
from test_inventor_files import brute_force


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_source_counts(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    lines = [tuple(r) for r in read_table(spark, tables, "inventor_lines").collect()]
    rows, _ = brute_force(lines)
    supplement = pd.DataFrame(
        [(r[2], r[3], r[5], None if r[7] is None else repr(r[7])) for r in rows if r[2] is not None],
        columns=["appln_id", "pct_nbr", "ctry_code", "inv_share"],
    )
    con = duck_connect(tables)
    con.register("supplement_rows", supplement)
    con.execute("""
        CREATE OR REPLACE TABLE merged AS
        SELECT appln_id, pct_nbr, NULL AS reg_code, ctry_code, NULL AS reg_share, inv_share
        FROM read_parquet('""" + tables + """/inventor_records.parquet')
        WHERE appln_id NOT IN (SELECT appln_id FROM supplement_rows)
        UNION ALL
        SELECT appln_id, pct_nbr, NULL, ctry_code, NULL, inv_share FROM supplement_rows
    """)
    con.execute("CREATE OR REPLACE VIEW inventor_records AS SELECT * FROM merged")
    got = catalog.merged_source_biotech_counts(spark, tables)
    assert_same_rows(got, con, catalog_sql.BIOTECH_INVENTOR_COUNTS_SQL)
