"""Hours and cells delivered more than once, on made-up deliveries."""

from __future__ import annotations

import datetime as dt
import math

from gridcast.operators.grid import duplicate_grid_rows
from gridcast.schemas import GRID_HOURS, GRID_MEASURES

HOUR, ARRIVAL = dt.datetime(2024, 7, 1), dt.datetime(2024, 8, 1)


def _row(file, latitude, **measures):
    return (file, HOUR, latitude, -100.0, *[measures.get(m, 1.0) for m in GRID_MEASURES], ARRIVAL)


def test_copies_agree_only_if_every_measure_does(spark):
    rows = [
        _row("a.nc", 1.0),
        _row("a.nc", 2.0, t2m=math.nan, z=None), _row("b.nc", 2.0, t2m=math.nan, z=None),
        _row("a.nc", 3.0, z=None), _row("b.nc", 3.0),
        _row("a.nc", 4.0, tcc=math.nan), _row("b.nc", 4.0, tcc=None),
        _row("a.nc", 5.0, u10=0.0), _row("a.nc", 5.0, u10=-0.0), _row(None, 5.0, u10=0.0),
        _row("a.nc", 6.0, t2m=1.0, d2m=2.0), _row("b.nc", 6.0, t2m=1.0, d2m=3.0), _row("b.nc", 6.0, t2m=1.0, d2m=2.0),
        _row(None, None), _row(None, None),
    ]
    report = duplicate_grid_rows(spark.createDataFrame(rows, GRID_HOURS))
    assert {r.latitude: (r.copies, r.files, r.differing) for r in report.collect()} == {
        2.0: (2, 2, False), 3.0: (2, 2, True), 4.0: (2, 2, True), 5.0: (3, 1, False), 6.0: (3, 2, True), None: (2, 0, False),
    }
    assert dict(report.dtypes)["copies"] == dict(report.dtypes)["files"] == "bigint"


def test_rows_are_shuffled_once(spark):
    rows = spark.createDataFrame([_row("a.nc", 1.0), _row("b.nc", 1.0)], GRID_HOURS)
    plan = duplicate_grid_rows(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
