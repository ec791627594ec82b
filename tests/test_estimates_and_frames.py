"""Jobs whose results are estimates or bytes, checked against exact brute-force versions."""

from __future__ import annotations

import bisect
import datetime as dt
import math

from gridcast.plans import grid_jobs
from tests.oracle import duckdb_rows


def test_station_count_estimates_lie_within_five_percent(spark, sf001):
    got = {r.period: (r.stations, r.rows) for r in grid_jobs.approximate_station_counts(spark, sf001).collect()}
    _cols, exact = duckdb_rows(sf001, """
        SELECT CAST(date_trunc('month', time) AS DATE), count(DISTINCT (latitude, longitude)), count(*)
        FROM grid_hours GROUP BY 1""")
    assert len(got) == len(exact)
    for period, stations, rows in exact:
        est, n = got[period]
        assert n == rows
        assert abs(est - stations) <= 0.05 * stations, (period, est, stations)


# Frame order of the measures, with the offset and divisor of each byte.
FRAME_LAYOUT = [
    ("temp_f", 115, 1), ("dew_point_f", 115, 1), ("wind_speed_mph", 0, 1), ("wind_direction_deg", 0, 5),
    ("cloud_cover_pct", 0, 1), ("wind_speed_100m_mph", 0, 1), ("global_irradiance_wm2", 0, 5),
    ("direct_irradiance_wm2", 0, 5),
]


def _byte(value, offset, divisor):
    if value is None:
        return 255
    return int((value + offset) / divisor) if divisor != 1 else value + offset


def _serial_day(t: dt.datetime) -> float:
    days = (t.date() - dt.date(1899, 12, 31)).days
    return days + (t.hour * 3600 + t.minute * 60 + t.second) / 86400 + t.microsecond / 86400e6 + 1
