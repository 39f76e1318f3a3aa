"""The rule index gives the same classes as compiled rules, for small and large taxonomies."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from patfrac.functions.rules import RuleSet
from patfrac.operators.coverage_gap import near_miss_keys
from patfrac.operators.rule_index import first_rules, satisfied_rules
from patfrac.sources.tables import read_table

RULES = "rule_id long, sector string, precedence int, include_pattern string, exclude_pattern string, group_no int, group_name string"


def test_same_classes_as_compiled_rules(spark, data_root):
    tables = f"{data_root}/sf0.01"
    codes = read_table(spark, tables, "publications").select(F.explode("ipc.code").alias("code"))
    rules = read_table(spark, tables, "ipc_rules")
    for sector in ("ict", "biotech"):
        compiled = RuleSet.from_table(rules, sector)
        expected = codes.distinct().select("code", compiled.first_rule_id(F.col("code")).alias("rule_id")).where("rule_id is not null")
        found = first_rules(satisfied_rules(codes, rules.where(F.col("sector") == sector)))
        assert {tuple(r) for r in found.select("code", "rule_id").collect()} == {tuple(r) for r in expected.collect()}


def test_ten_thousand_rules(spark):
    """Made-up taxonomy with a rule per main group, some open at the start, some nested or optional."""
    rows = [(i, "own", i, rf"^{'ABCDEFGH'[i % 8]}{i % 97:02d}K\s*{i // 776}/", None, i, "g") for i in range(10_000)]
    rows += [(10_001, "own", -5, "7/00$", "^A", 1, "g"), (10_002, "own", -4, "^B?C01K|^(D|(E01K))", None, 2, "g"), (10_003, "own", -3, "^F0*1K (2|3)/1", None, 3, "g")]
    codes = [f"{s}{n:02d}K {m}/{e}" for s in "ABCDEFGH" for n in range(0, 97, 7) for m in (0, 2, 11) for e in ("00", "12")] + ["E01K", "C01K 7/00", "F1K 2/1", "", None]
    found = first_rules(satisfied_rules(spark.createDataFrame([(c,) for c in codes], "code string"), spark.createDataFrame(rows, RULES)))
    patterns = [(r, re.compile(r[3]).search, re.compile(r[4] or "(?!)").search) for r in rows]
    expected = set()
    for code in filter(None, codes):
        hits = [r for r, include, exclude in patterns if include(code) and not exclude(code)]
        if hits:
            expected.add((code, min(hits, key=lambda r: r[2])[0]))
    assert {(r.code, r.rule_id) for r in found.collect()} == expected


def test_near_misses_equal_all_pairs(spark):
    """Made-up keys one or two edits apart, with blanks, swapped neighbours, letters in lower case and characters of two code units."""
    a = ["WO2001000001", "WO2001000012", "wo2001000013 ", "WO20010000é1", "WO2001😀0001"]
    b = ["WO2001000001", "WO200100001", "WO2001000021", "WO2001000010", " wo2001000012", "WO20010000É1", "WO20010000é12", "WO20010001", "", "W", "WO2001😀001"]

    def edits(x, y):
        x, y = (re.sub("[a-z]", lambda m: m[0].upper(), t.strip(" ")) for t in (x, y))
        if x == y:
            return 0
        x, y = sorted((x, y), key=len)
        if len(x) == len(y):
            return 1 if sum(p != q for p, q in zip(x, y)) == 1 else None
        return 1 if any(y[:i] + y[i + 1 :] == x for i in range(len(y))) else None

    frames = spark.createDataFrame([(k,) for k in a + a], "pct_nbr string"), spark.createDataFrame([(k,) for k in b + b], "inventor_key string")
    found = sorted(tuple(r) for r in near_miss_keys(*frames).collect())
    assert found == sorted((x, y, edits(x, y)) for x in a for y in b if edits(x, y) is not None)
