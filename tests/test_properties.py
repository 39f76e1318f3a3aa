"""Join keys of generated and known publication numbers, and share parsing against plain Python."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patfrac.functions.keys import pct_key
from patfrac.functions.text import parse_decimal


# Year as written, serial as written, and the key that the inventor file uses.
YEARS = st.one_of(
    st.integers(1978, 1999).map(lambda y: (f"{y % 100:02}", y)),
    st.integers(2000, 2003).map(lambda y: (f"{y % 100:02}", y)),
    st.integers(2004, 2024).map(lambda y: (str(y), y)),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(YEARS, st.integers(0, 99_999), st.sampled_from(["A1", "A2", "A3", "A8"])), min_size=1, max_size=40))
def test_keys_have_a_full_year_and_a_six_digit_serial(spark, parts):
    rows = [(f"WO-{written}{serial:0{5 if year < 2002 else 6}}-{kind}", f"WO{year}{serial:06}") for (written, year), serial, kind in parts]
    df = spark.createDataFrame(rows, "number string, expected string")
    assert df.where(pct_key(F.col("number")) != F.col("expected")).count() == 0


@pytest.mark.parametrize(
    ("number", "key"),
    [
        ("WO-9912345-A1", "WO1999012345"),
        ("WO-02012345-A2", "WO2002012345"),
        ("WO-2016009999-A1", "WO2016009999"),
        (" WO-2016009999-A1", " WO2016009999"),
        ("EP-12345678-B1", "EP12345678B1"),
        ("WO-123-A1", "WO123"),
        (None, None),
    ],
)
def test_keys_of_known_numbers(spark, number, key):
    df = spark.createDataFrame([(number,)], "number string")
    assert df.select(pct_key(F.col("number"))).first()[0] == key


_DECIMAL_TEXT = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _python_decimal(text):
    return float(text) if text is not None and _DECIMAL_TEXT.match(text) else None


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.+-eEdNaA ,\t", max_size=8)), min_size=1, max_size=40))
def test_share_parsing_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [_python_decimal(t) for t in texts]
