"""The stream's per-key logic on made-up version lists."""

from __future__ import annotations

import datetime as dt

import pytest

from patfrac.streaming.publication_stream import (
    BatchTimeError,
    check_batch_time,
    count_deltas,
    key_changes,
    merge_counts,
)

VERSIONS = (
    "pct_nbr string, versions array<struct<batch_time:timestamp, publication_number:string, "
    "ingested_us:bigint, qualifies:boolean, filing_date:bigint, category:int>>"
)
T1 = dt.datetime(2020, 1, 1)
T2 = dt.datetime(2020, 1, 2)


def _changes(spark, rows):
    out = key_changes(spark.createDataFrame(rows, VERSIONS)).collect()
    return {r.pct_nbr: (r.old_present, r.old_filing_date, r.old_category, r.new_present, r.new_filing_date,
                        r.new_category) for r in out}


def test_key_changes(spark):
    # Made-up version histories; the second batch arrived at T2.
    rows = [
        # new key in this batch
        ("K1", [(T2, "WO-1-A1", 10, True, 20100101, 3)]),
        # exact repeat of the current version: nothing changes
        ("K2", [(T1, "WO-2-A1", 10, True, 20100101, None), (T2, "WO-2-A1", 10, True, 20100101, None)]),
        # a late, older version arrives: the newer one stays current
        ("K3", [(T1, "WO-3-A1", 20, True, 20100101, 5), (T2, "WO-3-A1", 10, True, 19990101, 7)]),
        # a correction moves the date and the category
        ("K4", [(T1, "WO-4-A1", 10, True, 20100101, 5), (T2, "WO-4-A1", 20, True, 20110101, 2)]),
        # the only record stops qualifying: the key disappears
        ("K5", [(T1, "WO-5-A1", 10, True, 20100101, None), (T2, "WO-5-A1", 20, False, 20100101, None)]),
        # a second publication of the key with a smaller number takes over
        ("K6", [(T1, "WO-6-A3", 10, True, 20100101, None), (T2, "WO-6-A1", 11, True, 20090101, None)]),
    ]
    got = _changes(spark, rows)
    assert got == {
        "K1": (False, None, None, True, 20100101, 3),
        "K4": (True, 20100101, 5, True, 20110101, 2),
        "K5": (True, 20100101, None, False, None, None),
        "K6": (True, 20100101, None, True, 20090101, None),
    }


def test_deltas_retract_and_add(spark):
    changes = spark.createDataFrame(
        [("K4", True, 20100101, 5, True, 20110101, 2), ("K5", True, 20100101, None, False, None, None)],
        "pct_nbr string, old_present boolean, old_filing_date bigint, old_category int, "
        "new_present boolean, new_filing_date bigint, new_category int",
    )
    contributions = spark.createDataFrame(
        [("K4", "US", 0.5, 1), ("K4", "JP", 0.25, 2), ("K5", "US", 1.0, 1)],
        "pct_nbr string, ctry_code string, share_sum double, n_rows bigint",
    )
    previous = spark.createDataFrame(
        [(None, "US", 2010, 1.5, 2), (None, "JP", 2010, 0.25, 2), (5, "US", 2010, 0.5, 1), (5, "JP", 2010, 0.25, 2)],
        "category int, inventor_country string, filing_year int, fractional_patents double, n_rows bigint",
    )
    merged = merge_counts(previous, count_deltas(changes, contributions, categorized=True))
    got = {(r.category, r.inventor_country, r.filing_year): round(r.fractional_patents, 9) for r in merged.collect()}
    assert got == {
        (None, "US", 2011): 0.5, (None, "JP", 2011): 0.25, (2, "US", 2011): 0.5, (2, "JP", 2011): 0.25,
    }


def test_batch_time_guard(spark):
    # Made-up batches: in the second, one key's newest entry is later than the batch's own time.
    ok = spark.createDataFrame(
        [("K1", [(T2, "WO-1-A1", 1, True, 1, None)]),
         ("K2", [(T1, "WO-2-A1", 1, True, 1, None), (T2, "WO-2-A1", 2, True, 1, None)])],
        VERSIONS,
    )
    check_batch_time(ok, 1)
    bad = spark.createDataFrame(
        [("K1", [(T1, "WO-1-A1", 1, True, 1, None)]),
         ("K2", [(T2, "WO-2-A1", 1, True, 1, None), (T1, "WO-2-A1", 2, True, 1, None)])],
        VERSIONS,
    )
    with pytest.raises(BatchTimeError):
        check_batch_time(bad, 2)
