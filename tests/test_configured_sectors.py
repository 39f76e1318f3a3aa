"""Sectors defined by SQL texts, with text categories and inventor sources of their own."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from patfrac.operators import counts as C

PUBLICATIONS = "publication_number string, country_code string, filing_date long, topic string"
ALL_OF_A_TOPIC = "SELECT publication_number, filing_date, topic FROM publications WHERE country_code = :office"


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up patents on two topics whose names share a slug, and one without a topic."""
    pubs = [("WO-2001000001-A1", "WO", 20010101, "Mobile, fast"), ("WO-2001000002-A1", "WO", 20010101, "mobile fast"),
            ("WO-2001000003-A1", "WO", 20020101, None), ("EP-2001000004-A1", "EP", 20020101, "Mobile, fast")]
    rows = [("WO2001000001", "FR", ".5"), ("WO2001000001", "FR", ".5"), ("WO2001000002", "DE", "1"), ("WO2001000003", "FR", "1"), ("WO2001000001", "DE", "x")]
    return spark.createDataFrame(pubs, PUBLICATIONS), spark.createDataFrame(rows, "pct_nbr string, ctry_code string, inv_share string")


def test_row_with_very_many_copies(spark):
    """Ten million copies of one row are linked without an array of that size."""
    clean = spark.range(10_000_000).selectExpr("'k' as pct_nbr", "'FR' as ctry_code", "1.0D as inv_share")
    keys = spark.createDataFrame([("k", 20010101)], "pct_nbr string, filing_date long")
    assert C.matched_rows(clean, keys).count() == 10_000_000
    assert C.matched_rows(clean.limit(20_001), keys).count() == 20_001
