"""Column-level helpers: key normalisation, text parsing and IPC rule matching."""

from patfrac.functions.keys import fix_century, pad_serial, pct_key, strip_kind_code, valid_key
from patfrac.functions.rules import Rule, RuleSet
from patfrac.functions.text import (
    MISSING_TOKENS,
    category_slug,
    date_text,
    filing_year,
    null_if_missing,
    parse_decimal,
    parse_integer,
    unquote,
)

__all__ = [
    "MISSING_TOKENS",
    "Rule",
    "RuleSet",
    "category_slug",
    "date_text",
    "filing_year",
    "fix_century",
    "null_if_missing",
    "pad_serial",
    "parse_decimal",
    "parse_integer",
    "pct_key",
    "strip_kind_code",
    "unquote",
    "valid_key",
]
