"""Publication number to inventor-file join key (``pct_nbr``).

WO publication numbers arrive as ``WO-<body>-<kind>``.  The inventor file keys
an application as ``WO<4-digit year><6-digit serial>``.  Three string steps
bridge the two, each a native column expression:

1. ``fix_century``: old bodies carry a 2-digit year; insert the century.
2. ``strip_kind_code``: drop hyphens and cut the kind code at the first ``A``.
3. ``pad_serial``: old bodies carry a 5-digit serial; pad it to six digits.

Nothing is trimmed or case-folded, so dirty numbers give keys that simply do
not match; ``valid_key`` rejects keys that are too short to be real.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum length of a usable join key.
MIN_KEY_LENGTH = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fix_century(pub: Column | str) -> Column:
    """Insert ``20`` after ``WO-`` when the body starts with 0, ``19`` when with 7, 8 or 9.

    Each step below reads its input once, so composing them keeps the
    expression linear in size (the optimizer copies it into pushed-down filters).
    """
    twentieth = F.regexp_replace(_col(pub), r"^WO-(?=0)", "WO-20")
    return F.regexp_replace(twentieth, r"^WO-(?=[789])", "WO-19")


def strip_kind_code(pub: Column | str) -> Column:
    """Remove every hyphen, then keep the text before the first capital ``A``."""
    return F.substring_index(F.translate(_col(pub), "-", ""), "A", 1)


def pad_serial(key: Column | str) -> Column:
    """Insert ``0`` after the sixth character of an 11-character key."""
    return F.regexp_replace(_col(key), r"(?s)^(?<head>.{6})(?=.{5}\z)", "${head}0")


def pct_key(pub: Column | str) -> Column:
    """Full normalisation: century fix, hyphen and kind-code removal, serial padding."""
    return pad_serial(strip_kind_code(fix_century(pub)))


def valid_key(key: Column | str) -> Column:
    """True when the key is non-null and long enough; never null."""
    key = _col(key)
    return F.coalesce(F.length(key) >= MIN_KEY_LENGTH, F.lit(False))
