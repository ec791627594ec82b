"""Nearest cells against comparing all pairs; all points are made up for the test."""

from __future__ import annotations

import math
import random

from gridcast.operators.nearest import nearest_cells


def metres(a: tuple, b: tuple) -> int:
    p, q = ([math.radians(x) for x in point] for point in (a, b))
    half = lambda x, y: math.sin((y - x) / 2) ** 2
    chord = half(p[0], q[0]) + math.cos(p[0]) * math.cos(q[0]) * half(p[1], q[1])
    return round(2 * 6371000 * math.asin(min(1.0, math.sqrt(chord))))


def _check(spark, points: list[tuple], cells: list[tuple]) -> None:
    got = {r[0]: tuple(r)[1:] for r in nearest_cells(
        spark.createDataFrame([(str(i), *p) for i, p in enumerate(points)], "station_id string, latitude double, longitude double"),
        spark.createDataFrame(cells, "latitude double, longitude double")).collect()}
    assert len(got) == len(points)
    for i, p in enumerate(points):
        distance, south, lon = min((metres(p, c), -c[0], c[1]) for c in cells)
        assert got[str(i)] == (-south, lon, distance), p


def test_scattered_points_over_the_whole_sphere(spark):
    rng = random.Random(3)
    anywhere = lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180))
    edges = [(90.0, 0.0), (-90.0, 12.0), (0.0, 180.0), (0.0, -180.0), (89.9, -179.9), (0.1, 179.99), (45.0, 0.0)]
    _check(spark, [anywhere() for _ in range(300)] + edges, [anywhere() for _ in range(400)] + [(0.0, -179.5), (88.0, 10.0)])


def test_ties_and_far_points(spark):
    lattice = [(40 + i * 0.25, -100 + j * 0.25) for i in range(12) for j in range(12)]
    between = [(40.125 + i * 0.25, -99.875 + j * 0.25) for i in range(11) for j in range(11)]
    _check(spark, [*lattice, *between, (-40.0, 80.0), (40.0, 80.0)], lattice)


def test_no_cells(spark):
    points = spark.createDataFrame([("a", 1.0, 2.0)], "station_id string, latitude double, longitude double")
    assert nearest_cells(points, spark.createDataFrame([], "latitude double, longitude double")).count() == 0
