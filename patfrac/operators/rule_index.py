"""Classification by taxonomies of any size.

:class:`patfrac.functions.rules.RuleSet` turns each rule into an expression, which
is fastest for some dozen rules.  Here the rules stay a table.  Each is indexed by
the fixed text that its pattern begins with, codes meet it through their own
beginnings, and only these pairs are tested against the whole pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEXED_LENGTH = 8
# A bar outside parentheses; where this sees one too many, the part after it has no fixed beginning.
_BRANCH = r"\|(?![^()]*\))"
# Fixed characters after the anchor; one that may be left out or repeated isn't fixed.
_FIXED = r"^\^([A-Za-z0-9]*)(?![*?{])"


def indexed_rules(rules: DataFrame) -> DataFrame:
    """The rules, once for each different beginning; one without a fixed beginning is indexed under the empty text."""
    branches = F.split("include_pattern", _BRANCH)
    beginnings = F.transform(branches, lambda b: F.substring(F.regexp_extract(b, _FIXED, 1), 1, INDEXED_LENGTH))
    return rules.select("*", F.explode(F.array_distinct(beginnings)).alias("beginning"))


def satisfied_rules(codes: DataFrame, rules: DataFrame) -> DataFrame:
    """``code, rule_id, precedence, group_no`` for every rule that each distinct non-null code satisfies."""
    lengths = F.sequence(F.lit(0), F.least(F.length("code"), F.lit(INDEXED_LENGTH)))
    distinct = codes.select("code").where("code is not null").distinct()
    beginnings = distinct.select("code", F.explode(F.transform(lengths, lambda n: F.substring(F.col("code"), F.lit(1), n))).alias("beginning"))
    met = beginnings.join(indexed_rules(rules), "beginning")
    satisfied = F.rlike("code", F.col("include_pattern")) & ~F.coalesce(F.rlike("code", F.col("exclude_pattern")), F.lit(False))
    return met.where(satisfied).select("code", "rule_id", "precedence", "group_no").distinct()


def first_rules(satisfied: DataFrame) -> DataFrame:
    """``code, rule_id, group_no`` of the first satisfied rule by precedence."""
    first = satisfied.groupBy("code").agg(F.min(F.struct("precedence", "rule_id", "group_no")).alias("r"))
    return first.select("code", "r.rule_id", "r.group_no")


def rule_overlaps(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs of rules of one taxonomy that catch the same codes: the one that wins and the one it shadows.

    ``entries`` has one ``code`` per row.  ``n_codes`` counts the distinct codes that
    both would catch and ``n_entries`` their occurrences.
    """
    counted = entries.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    satisfied = satisfied_rules(counted, rules)
    winners = first_rules(satisfied).select("code", F.col("rule_id").alias("winner"))
    shadowed = satisfied.join(winners, "code").where(F.col("rule_id") != F.col("winner")).join(counted, "code")
    return shadowed.groupBy(F.col("winner").alias("rule_id"), F.col("rule_id").alias("shadowed_rule_id")).agg(
        F.count(F.lit(1)).alias("n_codes"), F.sum("n").alias("n_entries")
    )
