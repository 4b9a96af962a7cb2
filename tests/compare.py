"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, tol) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not _close(x, y, tol):
                return False
        elif x != y:
            return False
    return True


def _key(row):
    """Sort on the exact non-float values first, floats rounded, so near-equal floats pair up."""
    exact = tuple((x is None, str(x)) for x in row if not isinstance(x, float))
    approx = tuple(round(x, 4) if isinstance(x, float) else 0 for x in row)
    return exact, approx


def assert_same(df, root: str, sql: str, places: int = 4, check_names: bool = True, tol: float = 1e-9) -> int:
    """Row-for-row equality after rounding floats; returns the row count."""
    cols, expected = duck_rows(root, sql)
    if check_names:
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    got.sort(key=_key)
    exp.sort(key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
