"""Text helpers shared by the loaders and the counts.

Inventor files are delimited text written by statistical offices.  Their
missing-value conventions follow the common data-frame reader defaults, so a
fixed list of tokens stands for "missing" (this is why the country code ``NA``,
Namibia, reads as missing).  Shares are parsed strictly: only plain decimal
numbers become doubles, everything else becomes null instead of failing the job
or silently reading ``0.5d`` as a number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values read as missing: the empty field and the usual spreadsheet and
# data-frame spellings of "not available" (exact, case-sensitive matches).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent; surrounding blanks are allowed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """The text itself, or null when it is null or one of ``missing`` (default ``MISSING_TOKENS``)."""
    c = _col(c)
    return F.when(~c.isin(*missing), c)


def parse_decimal(c: Column | str) -> Column:
    """Double from decimal text; missing or malformed text gives null, never an error.

    No missing-value token is a plain decimal number, so the pattern alone
    rejects them; the cast ignores the surrounding blanks the pattern allows.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.cast(T.DoubleType()))


def parse_integer(c: Column | str) -> Column:
    """Long from integer text; anything else (or an overflow) gives null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def unquote(c: Column | str) -> Column:
    """Strip one pair of surrounding double quotes; a doubled quote inside becomes one."""
    c = _col(c)
    inner = c.substr(F.lit(2), F.length(c) - 2)
    return F.when(
        c.startswith('"') & c.endswith('"') & (F.length(c) >= 2),
        F.replace(inner, F.lit('""'), F.lit('"')),
    ).otherwise(c)


def date_text(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """Decimal text of a ``YYYYMMDD`` date held as a number or as text.

    Floating-point dates go through ``bigint`` first so ``20010315.0`` reads as
    ``20010315`` rather than ``2.0010315E7``.
    """
    c = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        c = c.cast("bigint")
    return c.cast("string")


def filing_year(c: Column | str, strict: bool = True, data_type: T.DataType | None = None) -> Column:
    """Year as the first four characters of the date's text.

    ``strict`` (the counting rule) requires those characters to be four digits,
    so a date of 0 gives null.  The lenient reading (the diagnostics rule) takes
    the integer of up to four leading characters, so 0 gives year 0.  Month and
    day are never checked.
    """
    head = F.substring(date_text(c, data_type), 1, 4)
    if strict:
        return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))
    return head.try_cast("int")


def category_slug(c: Column | str) -> Column:
    """File-safe slug: runs of non letters/digits become ``_``, trimmed, lower-cased.

    Unicode letters survive; an empty result becomes ``category``.
    """
    s = F.regexp_replace(_col(c), r"[^\p{L}\p{Nd}]+", "_")
    s = F.lower(F.btrim(s, F.lit("_")))
    return F.coalesce(F.nullif(s, F.lit("")), F.lit("category"))
