"""IPC rule matching on hand-labelled codes, with the shipped rule table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patfrac.functions.rules import Rule, RuleSet
from patfrac.sources.tables import read_table

# (code, matches a biotech rule, ICT group or None), labelled by hand from the
# rule definitions; they cover every biotech rule and every ICT group, the
# exclusions, the zero-padding allowance and the shadowing of later groups by
# open-ended earlier prefixes.
CODES = [
    ("H04L12/28", False, 1), ("H04W72/04", False, 2), ("H04B 7/06", False, 2), ("H04W12/06", False, 3),
    ("H04L9/32", False, 3), ("G08C17/02", False, 4), ("G06F9/44", False, 5), ("G11B5/00", False, 6),
    ("G06K15/00", False, 6), ("G06F17/30", False, 7), ("G06T7/00", False, 8), ("G08G1/0962", False, 9),
    ("H04M15/00", False, 9), ("H04N5/225", False, 10), ("H01L21/02", False, 11), ("G01S13/00", False, 12),
    ("G06N3/08", False, 13), ("G06F16/00", False, 13), ("G08G1/0969", False, None), ("G06F19/10", True, 7),
    ("C12N15/09", True, None), ("A61K 38/00", True, None), ("A61K038/00", True, None), ("A61K35/12", True, None),
    ("A61K35/80", False, None), ("A61K035/12", False, None), ("G01N33/531", True, None), ("G01N33/50", False, None),
    ("C07K14/47", True, None), ("A01H5/00", False, None), ("B60R21/00", False, None), ("c12n15/09", False, None),
    ("A01H1/00", True, None), ("A01K67/027", True, None), ("C02F3/34", True, None), ("C07G11/00", True, None),
    ("C40B10/00", True, None), ("C40B40/06", True, None), ("C40B50/06", True, None), ("G01N27/327", True, None),
]


@pytest.fixture(scope="module")
def rule_sets(spark, small_dir):
    rules = read_table(spark, small_dir, "ipc_rules")
    return RuleSet.from_table(rules, "biotech"), RuleSet.from_table(rules, "ict")


def test_code_classes(spark, rule_sets):
    bio, ict = rule_sets
    df = spark.createDataFrame([(c,) for c, _, _ in CODES], "code string")
    rows = df.select("code", bio.matches(F.col("code")).alias("b"), ict.first_group(F.col("code")).alias("g")).collect()
    for (code, b, g), row in zip(CODES, rows):
        assert (row.b, row.g) == (b, g), code


def test_primary_category_takes_lowest_group(spark, rule_sets):
    _, ict = rule_sets
    df = spark.createDataFrame([(["G06N3/08", "H04W72/04", None],), ([],), (None,), (["B60R21/00"],)], "codes array<string>")
    assert [r[0] for r in df.select(ict.array_min_group(F.col("codes"))).collect()] == [2, None, None, None]


def test_match_count_counts_repeats(spark, rule_sets):
    bio, _ = rule_sets
    df = spark.createDataFrame([(["C12N15/09", "C12N15/09", "B60R21/00", None],), (None,)], "codes array<string>")
    assert [r[0] for r in df.select(bio.array_match_count(F.col("codes"))).collect()] == [2, 0]


def test_exclusion_falls_through_to_later_rule(spark):
    rules = RuleSet(
        [
            Rule(1, "s", 1, "^X", "^X9", 1),
            Rule(2, "s", 2, "^X9", None, 2),
        ]
    )
    df = spark.createDataFrame([("X1",), ("X9",), ("Y",)], "c string")
    assert [r[0] for r in df.select(rules.first_group(F.col("c"))).collect()] == [1, 2, None]
