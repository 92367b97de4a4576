"""Compare a Spark query with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("transactions", "landing_lines", "scoring_requests", "predictions", "model_runs",
          "ingestion_log")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _same(a, b, tol):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_matches(df, sql: str, data_dir: str, tol: float = 1e-9, ignore=()):
    """Rows of the Spark DataFrame equal the SQL result as a multiset, columns by name."""
    con = duck(data_dir)
    expected = con.execute(sql).fetchdf()
    cols = [c for c in df.columns if c not in ignore]
    assert sorted(cols) == sorted(c for c in expected.columns if c not in ignore), (cols, list(expected.columns))
    got = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    exp_rows = []
    for rec in expected[cols].astype(object).itertuples(index=False):
        exp_rows.append(tuple(_norm(None if (isinstance(x, float) and math.isnan(x)) else
                                    (None if x is None or (hasattr(x, "__class__") and str(x) in ("NaT", "<NA>")) else x))
                              for x in rec))
    exp_rows = [tuple(x.tolist() if hasattr(x, "tolist") else x for x in r) for r in exp_rows]
    exp_rows = [tuple(_norm(x) for x in r) for r in exp_rows]
    assert len(got) == len(exp_rows), (len(got), len(exp_rows))
    got.sort(key=_key)
    exp_rows.sort(key=_key)
    for g, e in zip(got, exp_rows):
        assert _same(g, e, tol), (g, e)
