"""Compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def connect(tables_dir: str, tables) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def spark_rows(df):
    return [tuple(r) for r in df.collect()], list(df.columns)


def assert_same(df, con, sql: str, places: int = 9, ordered: bool = False):
    """Same columns, same rows (floats to `places` decimals), in any order unless `ordered`."""
    got, cols = spark_rows(df)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(r) for r in res.fetchall()]
    assert cols == want_cols, f"columns differ: {cols} vs {want_cols}"
    g = [tuple(_norm(v, places) for v in r) for r in got]
    w = [tuple(_norm(v, places) for v in r) for r in want]
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        assert _close(a, b, places), f"row differs:\n spark  {a}\n duckdb {b}"


def _close(a, b, places):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > 10 ** (-places + 1):
                return False
        elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
            if abs(x - y) > 10 ** (-places + 1):
                return False
        elif x != y:
            return False
    return True
