"""Helpers shared by the tests: the data folder and DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, which must be set)."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck_rows(sql: str, data_dir: str | Path):
    """Run ``sql`` in DuckDB with every Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    """Sort key: non-float values first (exact), floats last (coarsely rounded)."""
    exact = tuple((x is None, repr(x) if x is not None else "") for x in row if not isinstance(x, float))
    approx = tuple(round(x, 3) if not math.isnan(x) else 0.0 for x in row if isinstance(x, float))
    return exact + approx


def _same(u, v) -> bool:
    if isinstance(u, float) and isinstance(v, float):
        if math.isnan(u) or math.isnan(v):
            return math.isnan(u) and math.isnan(v)
        return math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9)
    return u == v


def assert_same_rows(spark_df, sql: str, data_dir, ordered: bool = False):
    """The Spark result equals the DuckDB result: same column names, same rows
    (as multisets, or in order when ``ordered``); floats compared with a relative
    tolerance of 1e-9."""
    names, expected = duck_rows(sql, data_dir)
    assert spark_df.columns == names, (spark_df.columns, names)
    a = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    b = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if not all(_same(u, v) for u, v in zip(x, y))]
    assert not diffs, diffs[:5]
