"""Per-field forecast CSV files read into the long field table."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from gridcast.sources.forecast_files import read_forecast_field_files


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_field_files_become_long_rows(spark, scratch_dir):
    # Made-up field files for this test, one with a missing value.
    run = os.path.join(scratch_dir, "2024073000")
    _write(run, "t2m_003.csv", [
        "latitude,longitude,time,step,heightAboveGround,valid_time,t2m",
        "40.0,260.0,2024-07-30 00:00:00,3,2,2024-07-30 03:00:00,291.25",
        "40.25,260.0,2024-07-30 00:00:00,3,2,2024-07-30 03:00:00,",
    ])
    _write(run, "tcc_121.csv", [
        "latitude,longitude,time,step,atmosphere,valid_time,tcc",
        "40.0,260.0,2024-07-30 00:00:00,121,0,2024-08-04 01:00:00,37.5",
    ])
    _write(run, "notes.txt", ["not a field file"])
    rows = sorted(
        (r.variable, r.lead_hours, r.latitude, r.type_of_level, r.level, r.value, r.run_time, r.valid_time)
        for r in read_forecast_field_files(spark, scratch_dir).collect()
    )
    t0 = dt.datetime(2024, 7, 30)
    assert rows == [
        ("t2m", 3, 40.0, "heightAboveGround", 2, 291.25, t0, t0 + dt.timedelta(hours=3)),
        ("t2m", 3, 40.25, "heightAboveGround", 2, None, t0, t0 + dt.timedelta(hours=3)),
        ("tcc", 121, 40.0, "atmosphere", 0, 37.5, t0, t0 + dt.timedelta(hours=121)),
    ]


def test_file_named_for_another_variable_is_rejected(spark, scratch_dir):
    _write(scratch_dir, "d2m_000.csv", [
        "latitude,longitude,time,step,heightAboveGround,valid_time,t2m",
        "40.0,260.0,2024-07-30 00:00:00,0,2,2024-07-30 00:00:00,291.25",
    ])
    with pytest.raises(ValueError, match="not a forecast field file"):
        read_forecast_field_files(spark, scratch_dir)
