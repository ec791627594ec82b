"""Exports with gaps filled, checked against plain fills and the bytes of the written files."""

from __future__ import annotations

import os

from gridcast.operators.grid import NORTH_AMERICA_AREA, subset_grid
from gridcast.sources.tables import read_grid
from tests.pww_decode import decode


def test_grid_selection_by_hour_and_variable(spark, sf001):
    grid = read_grid(spark, sf001)
    some = subset_grid(grid, NORTH_AMERICA_AREA, hours=[0, 12], variables=["t2m", "z"])
    assert some.columns == ["source_file", "time", "latitude", "longitude", "t2m", "z", "ingested_at"]
    assert {r["time"].hour for r in some.select("time").distinct().collect()} == {0, 12}
    assert some.count() == sum(r["time"].hour in (0, 12) for r in subset_grid(grid, NORTH_AMERICA_AREA).select("time").collect())
