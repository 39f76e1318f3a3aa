"""Helpers comparing Spark results with DuckDB statements of the expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("publications", "inventor_records", "inventor_lines", "inventor_deliveries", "ipc_rules", "country_groups")


def duck_connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, places: int = 6):
    """Comparable form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def _split_floats(row):
    key, floats = [], []
    for v in row:
        (floats if isinstance(v, float) else key).append(v)
    return tuple(key), floats


def diff_multisets(a: list[tuple], b: list[tuple], places: int = 6, tol: float = 1e-9) -> tuple[Counter, Counter]:
    """Rows of ``a`` missing from ``b`` and vice versa.

    Values are compared after rounding; rows left over (a sum on a rounding
    boundary can round either way when two engines add in different orders)
    are paired by their non-float values and accepted when every float agrees
    within ``tol`` (relative, or absolute near zero).
    """
    ca = Counter(norm(r, places) for r in a)
    cb = Counter(norm(r, places) for r in b)
    only_a, only_b = ca - cb, cb - ca
    if not only_a or not only_b:
        return only_a, only_b
    rest_a = [r for r in a if norm(r, places) in only_a]
    rest_b = [r for r in b if norm(r, places) in only_b]
    pool: dict = {}
    for r in rest_b:
        k, f = _split_floats(norm(r, 15))
        pool.setdefault(k, []).append(f)
    left = []
    for r in rest_a:
        k, f = _split_floats(norm(r, 15))
        cands = pool.get(k, [])
        hit = next(
            (i for i, g in enumerate(cands)
             if len(g) == len(f) and all(x == y or abs(x - y) <= tol * max(1.0, abs(x), abs(y)) for x, y in zip(f, g))),
            None,
        )
        if hit is None:
            left.append(r)
        else:
            cands.pop(hit)
    right = [tuple(list(k)) for k, gs in pool.items() for _ in gs]
    return Counter(norm(r, places) for r in left), Counter(right)


def assert_same_rows(spark_df, con, sql: str, places: int = 6, ordered: bool = False) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if ordered:
        assert [norm(r, places) for r in s_rows] == [norm(r, places) for r in d_rows], "row order differs"
        return
    only_s, only_d = diff_multisets(s_rows, d_rows, places)
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:3]}; "
        f"{sum(only_d.values())} only in DuckDB, e.g. {list(only_d)[:3]}"
    )
