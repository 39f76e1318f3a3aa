"""Repeated deliveries of inventor files, against a plain-Python reading of the same lines."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from compare import diff_multisets
from patfrac.operators.inventors import main_inventor_rows
from patfrac.plans import catalog
from patfrac.sources.tables import read_table
from test_inventor_files import brute_force


def parsed(lines):
    """Data rows per delivery (file name, time), and rejected lines."""
    by_delivery = defaultdict(list)
    for name, at, no, line in lines:
        by_delivery[name, at].append((name, no, line))
    rows, rejects = {}, []
    for delivery, items in by_delivery.items():
        found, dropped = brute_force(items)
        rows[delivery] = [r[2:] for r in found]
        rejects += [(*delivery, no, reason) for _, no, reason in dropped]
    return rows, rejects


def changes(rows):
    out, previous = [], {}
    for name, at in sorted(rows, key=lambda d: d[1]):
        per_application = defaultdict(Counter)
        for appln_id, *values in rows[name, at]:
            if appln_id is not None:
                per_application[appln_id][tuple(values)] += 1
        before = previous.get(name)
        for a in set(per_application) | set(before or {}) if before is not None else ():
            old, new = before.get(a, Counter()), per_application.get(a, Counter())
            if old != new:
                change = "added" if not old else "changed" if new else "removed"
                out.append((name, at, a, change, sum(old.values()), sum(new.values())))
        previous[name] = per_application
    return out


def merged(main, rows):
    latest = {}
    for name, at in rows:
        for row in rows[name, at]:
            if row[0] is not None:
                latest[row[0]] = max((at, name), latest.get(row[0], (at, name)))
    kept = [(*r, None, None) for r in main if r[0] not in latest]
    new = [(r[0], r[1], r[3], r[5], "supplement", n, at) for (n, at), found in rows.items() for r in found if latest.get(r[0]) == (at, n)]
    return kept + new


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_of_shipped_deliveries(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    expected = changes(parsed([tuple(r) for r in read_table(spark, tables, "inventor_deliveries").collect()])[0])
    a, b = diff_multisets([tuple(r) for r in catalog.inventor_redelivery_changes(spark, tables).collect()], expected)
    assert not a and not b
    assert {r[3] for r in expected} == {"added", "removed", "changed"}
