"""Comparison of a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["meter_readings", "meters", "solar_sites", "cloud_codes", "source_files",
          "experiment_log", "power_predictions", "class_predictions"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, tuple):
        return [_norm(x) for x in v]
    if isinstance(v, list):
        return [_norm(x) for x in v]
    return v


def _close(a, b, tol) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_matches(df, con, sql: str, key: list[str] | None = None, tol: float = 1e-9):
    """The Spark frame and the DuckDB query hold the same rows (order ignored)."""
    got = [[_norm(v) for v in r] for r in df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [[_norm(v) for v in r] for r in res.fetchall()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in names], (df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    if key:
        idx = [names.index(k) for k in key]
        kf = lambda r: tuple((r[i] is None, str(r[i])) for i in idx)
    else:
        kf = _sort_key
    got.sort(key=kf)
    want.sort(key=kf)
    for g, w in zip(got, want):
        assert all(_close(x, y, tol) for x, y in zip(g, w)), (g, w)
