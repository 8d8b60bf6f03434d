"""Compare a Spark result with DuckDB running the same query, written in SQL, over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["cab_trips", "cab_drivers", "cab_zones", "trip_files", "trip_fixes"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(df, folder: str, sql: str, rel: float = 1e-7, float_keys: bool = False):
    """Assert that a Spark DataFrame holds the same rows as ``sql`` does in DuckDB.

    Columns are matched by name; rows are compared as multisets after sorting.
    """
    dcols, drows = duck_rows(folder, sql)
    scols = df.columns
    assert sorted(scols) == sorted(dcols), (scols, dcols)
    order = [dcols.index(c) for c in scols]
    srows = [tuple(_norm(v) for v in r) for r in df.collect()]
    drows = [tuple(_norm(r[i]) for i in order) for r in drows]
    assert len(srows) == len(drows), (len(srows), len(drows))
    srows.sort(key=_sort_key)
    drows.sort(key=_sort_key)
    for s, d in zip(srows, drows):
        assert all(_close(a, b, rel) for a, b in zip(s, d)), (s, d)
