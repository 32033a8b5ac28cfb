"""Helpers that compare a Spark job with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import posixpath

import duckdb

TABLES = ["station_obs", "hourly_smp", "grid_targets", "forecast_template", "peer_forecast",
          "score_weights", "market_quotes", "tuning_trials"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return posixpath.join(data_root(), name)


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = posixpath.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0.0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _close(x, y, rel: float) -> bool:
    """Equal, with doubles equal up to the relative difference ``rel``."""
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return x == y


def normalise(rows, digits: int = 10):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, digits: int = 10) -> int:
    """Same column names and the same multiset of rows (floats to ``digits``
    significant digits). Returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalise(s_rows, digits), normalise(d_rows, digits)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if not _close(x, y, 10.0 ** (1 - digits))]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:5]}"
    return len(a)
