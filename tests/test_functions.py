"""Column helpers: key normalisation, years, slugs, share parsing, missing tokens."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patfrac.functions.keys import fix_century, pct_key, strip_kind_code, valid_key
from patfrac.functions.text import category_slug, filing_year, null_if_missing, parse_decimal, parse_integer

# (publication number, expected key or None when the key is unusable)
KEY_CASES = [
    ("WO-0112345-A1", "WO2001012345"),
    ("WO-7900001-A1", "WO1979000001"),
    ("WO-8512345-A1", "WO1985012345"),
    ("WO-9912345-A2", "WO1999012345"),
    ("WO-03012345-A1", "WO2003012345"),
    ("WO-2010123456-A1", "WO2010123456"),
    ("WO-2010123456-A3", "WO2010123456"),
    ("WO-2010123456-B1", "WO2010123456B1"),
    ("WO-0112345-B1", "WO200112345B1"),
    ("WO-20011234-A1", "WO20011234"),
    ("wo-0112345-a1", "wo01120345a1"),
    ("WO-123-A1", None),
    ("CA-2123456-A1", None),
    (None, None),
    (" WO-2010123456-A1", " WO2010123456"),
    ("WO-2010123456-A1 ", "WO2010123456"),
]


def test_publication_number_keys(spark):
    df = spark.createDataFrame([(p,) for p, _ in KEY_CASES], "p string")
    rows = df.select(pct_key("p").alias("k"), valid_key(pct_key("p")).alias("ok")).collect()
    for (pub, expected), row in zip(KEY_CASES, rows):
        if expected is None:
            assert row.ok is False, pub
        else:
            assert row.k == expected and row.ok, (pub, row.k)


def test_key_steps(spark):
    row = spark.createDataFrame([("WO-9912345-A1",)], "p string").select(
        fix_century("p").alias("c"), strip_kind_code(fix_century("p")).alias("s"), pct_key("p").alias("k")
    ).first()
    assert (row.c, row.s, row.k) == ("WO-199912345-A1", "WO199912345", "WO1999012345")


def test_filing_year_strict_and_lenient(spark):
    df = spark.createDataFrame(
        [(20010315,), (20019999,), (0,), (None,), (20100500,), (123,)], "d bigint"
    )
    rows = df.select(filing_year("d", True).alias("s"), filing_year("d", False).alias("l")).collect()
    assert [(r.s, r.l) for r in rows] == [
        (2001, 2001), (2001, 2001), (None, 0), (None, None), (2010, 2010), (None, 123)
    ]


def test_filing_year_from_text_and_double(spark):
    from pyspark.sql import types as T

    txt = spark.createDataFrame([("20010315",), ("2001-03-15",)], "d string")
    assert [r[0] for r in txt.select(filing_year("d")).collect()] == [2001, 2001]
    dbl = spark.createDataFrame([(20010315.0,)], "d double")
    assert dbl.select(filing_year("d", True, T.DoubleType())).first()[0] == 2001


@pytest.mark.parametrize(
    "value,slug",
    [("3", "3"), ("1.0", "1_0"), ("High speed / Network", "high_speed_network"), ("Café", "café"),
     ("--", "category"), ("Large-capacity storage", "large_capacity_storage"), ("a__b", "a_b")],
)
def test_category_slug(spark, value, slug):
    assert spark.createDataFrame([(value,)], "v string").select(category_slug("v")).first()[0] == slug


@pytest.mark.parametrize(
    "text,value",
    [("0.5", 0.5), (".5", 0.5), ("0.5000", 0.5), (" 0.5", 0.5), ("1e-1", 0.1), ("-0.25", -0.25), ("0", 0.0),
     ("5.", 5.0), ("0.5d", None), ("1,5", None), ("n.a.", None), ("NaN", None), ("NULL", None),
     ("#N/A", None), ("", None), (None, None), ("1f", None), ("Infinity", None)],
)
def test_parse_decimal(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_decimal("t")).first()[0]
    assert got == value


def test_parse_integer(spark):
    df = spark.createDataFrame([("15000000005",), ("1.5",), ("",), ("99999999999999999999",), ("-3",)], "t string")
    assert [r[0] for r in df.select(parse_integer("t")).collect()] == [15000000005, None, None, None, -3]


def test_missing_tokens_are_exact(spark):
    df = spark.createDataFrame([("NA",), (" NA",), ("na",), ("n/a",), ("US",)], "t string")
    assert [r[0] for r in df.select(null_if_missing("t")).collect()] == [None, " NA", "na", None, "US"]


def test_no_python_udf_in_key_plan(spark):
    df = spark.createDataFrame([("WO-0112345-A1",)], "p string").select(pct_key(F.col("p")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
