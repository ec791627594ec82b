"""Spells of low wind and sun, found by month and joined across months."""

from __future__ import annotations

import datetime as dt

from gridcast.operators.spells import low_wind_and_sun_spells

NEW_YEAR = dt.datetime(2024, 1, 1)


def _spells(spark, rows):
    schema = "station_id string, time timestamp, wind_speed_100m_mph int, global_irradiance_wm2 int"
    found = low_wind_and_sun_spells(spark.createDataFrame(rows, schema))
    return sorted(tuple(r) for r in found.collect())


def test_spells_cross_months_and_end_at_gaps(spark):
    at = lambda h: NEW_YEAR + dt.timedelta(hours=h)
    rows = [("a", at(h), 3, 0) for h in range(-800, 60)]  # three calendar months in a row
    rows += [("a", at(h), 3, 0) for h in (61, 62)]  # hour 60 is missing
    rows += [("a", at(63), 7, 0), ("a", at(64), 6, 100), ("a", at(65), None, 0), ("a", at(66), 6, None), ("a", at(67), 6, 99)]
    rows += [("b", at(-1), 0, 0), ("b", at(1), 0, 0)]
    assert _spells(spark, rows) == [
        ("a", at(-800), at(59), 860), ("a", at(61), at(62), 2), ("a", at(67), at(67), 1),
        ("b", at(-1), at(-1), 1), ("b", at(1), at(1), 1),
    ]


def test_series_at_other_minutes_and_before_1970_stand_alone(spark):
    old = dt.datetime(1955, 3, 31, 23)
    half = dt.timedelta(minutes=30)
    hour = dt.timedelta(hours=1)
    rows = [("a", old + k * half, 0, 0) for k in range(4)]
    assert _spells(spark, rows) == [("a", old, old + hour, 2), ("a", old + half, old + half + hour, 2)]


def test_no_observations_give_no_spells(spark):
    assert _spells(spark, []) == []
