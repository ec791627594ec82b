"""Compare a Spark job with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from importlib import resources

import duckdb

TABLES = ["grid_hours", "stations", "forecast_fields", "obs_lines", "archive_files"]


def sql_text(name: str) -> str:
    """The reference SQL shipped beside a job, ``gridcast/plans/<name>.sql``."""
    return resources.files("gridcast.plans").joinpath(f"{name}.sql").read_text()


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(r):
    return tuple((x is None, type(x).__name__, str(x)) for x in r)


def assert_same(spark_df, base: str, sql: str, rel_tol: float = 1e-9) -> None:
    """Spark's rows equal DuckDB's rows, ignoring order; doubles compared with a tolerance."""
    got_cols = spark_df.columns
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    want_cols, want_raw = duckdb_rows(base, sql)
    want = sorted((tuple(_norm(v) for v in r) for r in want_raw), key=_sort_key)
    assert got_cols == want_cols, (got_cols, want_cols)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (a, b)
            elif isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y), (a, b)
                for xi, yi in zip(x, y):
                    if isinstance(xi, float) and isinstance(yi, float):
                        assert math.isclose(xi, yi, rel_tol=rel_tol, abs_tol=1e-9), (a, b)
                    else:
                        assert xi == yi, (a, b)
            else:
                assert x == y, (a, b)
