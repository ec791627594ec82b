"""Forecast CSV files written per field, and exported per complete run; all weather is made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from gridcast.operators import forecast as FC
from gridcast.operators.forecast_folders import export_forecast_folders, runs_by_completeness
from gridcast.schemas import FORECAST_FIELDS
from gridcast.sources.forecast_files import field_files, read_forecast_field_files, write_forecast_field_files

RUN = dt.datetime(2024, 7, 30, 6)
VALUES = {"t2m": 283.15, "d2m": 273.15, "u10": 3.0, "v10": 4.0, "u100": 6.0, "v100": 8.0, "tcc": 37.9}
#: The bytes of these values in frame order; forecasts carry no irradiance.
BYTES = (50 + 115, 32 + 115, 11, 217 // 5, 37, 22, 255, 255)


def _row(run, variable, lead, longitude, value, level_type="heightAboveGround"):
    return (run, lead, run + dt.timedelta(hours=lead), 40.0, longitude, variable, level_type, 2, "instant", value, run)


def _rows(run):
    for variable, level_type, level in FC.SELECTED_MESSAGES:
        for lead in FC.SCHEDULED_LEADS:
            for longitude in (260.0, 260.25):
                row = _row(run, variable, lead, longitude, VALUES[variable] if longitude == 260.0 else None, level_type)
                yield (*row[:7], level, *row[8:])


def test_complete_runs_are_exported(spark, scratch_dir):
    folder, out = os.path.join(scratch_dir, "fields"), os.path.join(scratch_dir, "exports")
    later = RUN + dt.timedelta(hours=6)
    rows = [*_rows(RUN), *(r for r in _rows(later) if (r[5], r[1]) != ("u10", 384))]
    assert write_forecast_field_files(spark.createDataFrame(rows, FORECAST_FIELDS), folder) == 2 * 1463 - 1
    complete, incomplete = runs_by_completeness(folder)
    assert [os.path.basename(r) for r in complete + incomplete] == ["2024073006", "2024073012"]

    stations = spark.createDataFrame(
        [("+40.00-100.00/", 0, 40.0, -100.0, 12, "r", "us"), ("+40.00-099.75/", 1, 40.0, -99.75, 12, "r", "us")],
        "station_id string, station_row long, latitude double, longitude double, elevation_m int, region string, country2 string")
    frames = export_forecast_folders(spark, folder, stations, out).collect()
    assert {r.name for r in frames} == {"Forecast_NorthAmerica_Run2024-07-30T06Z"}
    assert sorted(r.time for r in frames) == [RUN + dt.timedelta(hours=h) for h in FC.SCHEDULED_LEADS]
    # The second station comes first in key order and has no values.
    assert {bytes(r.frame) for r in frames} == {b"".join(bytes((255, b)) for b in BYTES)}

    os.unlink(os.path.join(complete[0], "tcc_000.csv"))
    assert export_forecast_folders(spark, folder, stations, out).count() == 0


def test_fields_read_back_as_written(spark, scratch_dir):
    rows = [_row(RUN, "t2m", 3, 260.0, 1e-7), _row(RUN, "t2m", 3, 260.25, float("nan")), _row(RUN, "t2m", 3, 260.5, None),
            _row(RUN, "u10", 120, 260.0, -0.1 - 0.2)]
    fields = spark.createDataFrame(rows, FORECAST_FIELDS)
    for _ in range(2):  # writing again changes nothing
        assert write_forecast_field_files(fields, scratch_dir) == 2
        assert [os.path.relpath(f, scratch_dir) for f in field_files(scratch_dir)] == ["2024073006/t2m_003.csv", "2024073006/u10_120.csv"]
    got = {(r.variable, r.longitude): r.value for r in read_forecast_field_files(spark, scratch_dir).collect()}
    assert got == {("t2m", 260.0): 1e-7, ("t2m", 260.25): None, ("t2m", 260.5): None, ("u10", 260.0): -0.1 - 0.2}


def test_a_field_on_two_types_of_level_is_rejected(spark, scratch_dir):
    rows = [_row(RUN, "t2m", 3, 260.0, 1.0), _row(RUN, "t2m", 3, 260.25, 1.0, "surface")]
    with pytest.raises(Exception, match="more than one type of level"):
        write_forecast_field_files(spark.createDataFrame(rows, FORECAST_FIELDS), scratch_dir)
    assert not any(names for _, _, names in os.walk(scratch_dir))
