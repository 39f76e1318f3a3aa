"""Delimited inventor files: the Spark loader against a plain-Python reading of the same lines."""

from __future__ import annotations

import os
import re

import pytest
from patfrac.functions.text import MISSING_TOKENS
from patfrac.operators.inventors import clean_inventors, inventor_rows_rejected
from patfrac.schemas import INVENTOR_RECORDS

DECIMAL = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _split(text: str, sep: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == sep and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def _unquote(f: str) -> str:
    if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
        return f[1:-1].replace('""', '"')
    return f


def _text(f):
    return None if f is None or f in MISSING_TOKENS else f


def _num(f):
    f = _text(f)
    return float(f.strip()) if f is not None and DECIMAL.match(f) else None


def _int(f):
    f = _text(f)
    if f is None or not re.match(r"^[+-]?[0-9]+$", f):
        return None
    v = int(f)
    return v if -(2**63) <= v < 2**63 else None


def brute_force(lines: list[tuple[str, int, str]]):
    """Rows and rejects of delivered files, read line by line in plain Python."""
    files: dict[str, list[tuple[int, str]]] = {}
    for name, no, line in lines:
        files.setdefault(name, []).append((no, line))
    rows, rejects = [], []
    for name, items in files.items():
        items.sort()
        clean = {no: re.sub("\r$", "", re.sub("^\ufeff", "", line)) for no, line in items}
        header = clean.get(1)
        sep = "|" if header is not None and "|" in header else "\t"
        names = [_unquote(h) for h in _split(header, sep)] if header is not None else []
        for no, text in clean.items():
            fields = _split(text, sep)
            if no == 1 or text == header:
                rejects.append((name, no, "header"))
            elif text == "":
                rejects.append((name, no, "blank"))
            elif header is None or len(fields) != len(names):
                rejects.append((name, no, "field_count"))
            else:
                def get(col):
                    return _unquote(fields[names.index(col)]) if col in names else None

                rows.append((name, no, _int(get("appln_id")), _text(get("pct_nbr")), _text(get("reg_code")),
                             _text(get("ctry_code")), _num(get("reg_share")), _num(get("inv_share"))))
    return rows, rejects


def test_reject_reasons_take_the_first_that_applies(spark):
    # Made up for the test.
    rows = [
        (1, None, "R", "US", "1", "0.5"),
        (2, "NA", "R", None, "1", "0.5"),
        (3, "WO1", "R", "NA", "1", "x"),
        (4, "WO1", "R", "US", "1", "n.a."),
        (5, "WO1", "R", "US", "1", "-0.25"),
        (6, "WO1", "R", "US", "1", "0"),
        (7, "WO1", "R", "US", "1", "0.5"),
    ]
    df = spark.createDataFrame(rows, INVENTOR_RECORDS)
    got = {r.appln_id: r.reason for r in inventor_rows_rejected(df).collect()}
    assert got == {1: "missing_key", 2: "missing_key", 3: "missing_country", 4: "bad_share",
                   5: "non_positive_share", 6: "non_positive_share"}
    assert [r.inv_share for r in clean_inventors(df).collect()] == [None, -0.25, 0.0, 0.5]


def test_namibia_kept_when_only_empty_text_is_missing(spark):
    # Made up for the test.
    df = spark.createDataFrame([(1, "WO1", "R", "NA", "1", "0.5"), (2, "WO1", "R", "", "1", "0.5")], INVENTOR_RECORDS)
    assert [r.ctry_code for r in clean_inventors(df).collect()] == []
    assert [r.ctry_code for r in clean_inventors(df, missing=("",)).collect()] == ["NA"]
