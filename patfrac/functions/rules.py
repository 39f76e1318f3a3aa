"""IPC classification rules compiled into native column expressions.

A sector is described by rules, each with an ``include_pattern`` (a regular
expression anchored by ``^``) that a code must contain a match of, and an
optional ``exclude_pattern`` it must not.  Matching is case-sensitive and open
at the end, so ``^C12N`` catches every code under subclass C12N.

Biotech-style sectors ask "does any rule match?".  Taxonomy-style sectors (the
ICT groups) ask "which is the first rule, by precedence, that a code
satisfies?"; an excluded code falls through to later rules.

The rule table is configuration: it is collected to the driver once (with a
hard size bound) and turned into ``rlike`` / ``CASE WHEN`` expressions that run
inside the JVM, per code, without any shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule_id: int
    sector: str
    precedence: int
    include_pattern: str
    exclude_pattern: str | None = None
    group_no: int | None = None
    group_name: str | None = None


def _alternation(patterns: Iterable[str]) -> str:
    return "|".join(f"(?:{p})" for p in patterns)


class RuleSet:
    """The ordered rules of one sector and the column expressions they compile to."""

    def __init__(self, rules: Sequence[Rule]):
        if not rules:
            raise ValueError("a rule set needs at least one rule")
        self.rules = tuple(sorted(rules, key=lambda r: (r.precedence, r.rule_id)))

    @classmethod
    def from_table(cls, rules_df: DataFrame, sector: str) -> RuleSet:
        """Collect the rules of ``sector`` from a rules table."""
        rows = (
            rules_df.where(F.col("sector") == sector)
            .select(
                "rule_id",
                "sector",
                "precedence",
                "include_pattern",
                "exclude_pattern",
                "group_no",
                "group_name",
            )
            .collect()
        )
        if not rows:
            raise ValueError(f"no rules for sector {sector!r}")
        return cls([Rule(**r.asDict()) for r in rows])

    # -- single codes -----------------------------------------------------

    @staticmethod
    def rule_matches(rule: Rule, code: Column) -> Column:
        m = code.rlike(rule.include_pattern)
        if rule.exclude_pattern is not None:
            m = m & ~code.rlike(rule.exclude_pattern)
        return m

    def any_include(self, code: Column) -> Column:
        """True when the code contains a match of any include pattern (excludes ignored)."""
        return code.rlike(_alternation(r.include_pattern for r in self.rules))

    def matches(self, code: Column) -> Column:
        """True when the code satisfies at least one rule (include matched, exclude not)."""
        plain = [r for r in self.rules if r.exclude_pattern is None]
        guarded = [r for r in self.rules if r.exclude_pattern is not None]
        cond = None
        if plain:
            cond = code.rlike(_alternation(r.include_pattern for r in plain))
        for r in guarded:
            m = self.rule_matches(r, code)
            cond = m if cond is None else (cond | m)
        return cond

    def first_rule_attr(self, code: Column, attr: str) -> Column:
        """Attribute (``rule_id`` or ``group_no``) of the first rule the code satisfies.

        A single combined include test guards the chain, so codes of no
        interest (most of them) cost one regular expression, not one per rule.
        """
        chain = None
        for r in self.rules:
            value = F.lit(getattr(r, attr))
            m = self.rule_matches(r, code)
            chain = F.when(m, value) if chain is None else chain.when(m, value)
        return F.when(self.any_include(code), chain)

    def first_rule_id(self, code: Column) -> Column:
        return self.first_rule_attr(code, "rule_id")

    def first_group(self, code: Column) -> Column:
        return self.first_rule_attr(code, "group_no")

    # -- arrays of codes --------------------------------------------------

    def array_has_match(self, codes: Column) -> Column:
        """True when a non-null code of the array satisfies a rule; null/empty arrays give false."""
        return F.coalesce(F.exists(codes, lambda c: c.isNotNull() & self.matches(c)), F.lit(False))

    def array_match_count(self, codes: Column) -> Column:
        """Number of array entries satisfying a rule, repeats counted; 0 for null/empty."""
        return F.coalesce(F.array_size(F.filter(codes, lambda c: self.matches(c))), F.lit(0)).cast(
            "bigint"
        )

    def array_min_group(self, codes: Column) -> Column:
        """Smallest group number among the codes' first satisfied rules; null if none."""
        return F.array_min(F.transform(codes, lambda c: self.first_group(c)))
