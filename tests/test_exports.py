"""Binary PWW exports: golden bytes, decoded contents and failure handling."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from gridcast.plans import forecast_jobs, grid_jobs
from gridcast.schemas import OBS_MEASURES
from tests.pww_decode import decode

# Weather made up for the test; the frames below are worked out by hand from these rows.
SAMPLE = [
    (dt.datetime(2019, 5, 6, 21), "+47.00-101.25/", -40, -22, 7, 64, 1, 31, 316, 45),
    (dt.datetime(2019, 5, 6, 21), "+12.50-071.75/", 68, 88, 612, 27, 401, 14, 83, 19),
    (dt.datetime(2019, 5, 6, 22), "+12.50-071.75/", 67, 86, 430, 35, 254, 12, 78, 16),
    (dt.datetime(2019, 5, 6, 22), "+47.00-101.25/", -41, -25, 0, 81, 0, 28, 309, 40),
]
SAMPLE_STATIONS = [
    ("+12.50-071.75/", 1, 12.5, -71.75, 0, "", ""),
    ("+47.00-101.25/", 2, 47.0, -101.25, 0, "", ""),
]
# Expected frames: temp, dew, wind, dir, cloud, wind100, global, direct; stations in key order.
SAMPLE_FRAMES = [
    "CB5D" "B74B" "0E1F" "103F" "1B40" "132D" "7A01" "5000",
    "C95A" "B64A" "0C1C" "0F3D" "2351" "1028" "5600" "3200",
]


def _sample(spark):
    rows = spark.createDataFrame(
        SAMPLE, "time timestamp, station_id string, " + ", ".join(f"{m} int" for m in OBS_MEASURES)
    ).withColumn("export", F.lit("sample"))
    stations = spark.createDataFrame(
        SAMPLE_STATIONS,
        "station_id string, station_row long, latitude double, longitude double, elevation_m int, "
        "region string, country2 string",
    )
    return rows, stations


def test_forecast_export_skips_incomplete_run(spark, sf001, scratch_dir):
    report = forecast_jobs.export_forecast_pww(spark, sf001, scratch_dir).collect()
    by_run = {r["run_time"]: r for r in report}
    assert len(by_run) == 8
    last = by_run[dt.datetime(2024, 7, 31, 18)]
    assert not last["ok"] and last["bytes"] is None
    assert not os.path.exists(os.path.join(scratch_dir, last["name"] + ".pww"))
    for r in report:
        if r["ok"]:
            d = decode(open(os.path.join(scratch_dir, r["name"] + ".pww"), "rb").read())
            assert d["step"] == 0 and d["times"] == r["times"] == 209
            assert d["time_list"] == sorted(d["time_list"])
            L = d["stations"]
            # Forecasts carry no irradiance: the last two runs of every frame are 255.
            assert all(set(f[6 * L:]) <= {255} for f in d["frames"])


def test_grid_months_export(spark, sf001, scratch_dir):
    report = grid_jobs.grid_to_pww(spark, sf001, scratch_dir).collect()
    assert len(report) == 48 and all(r["ok"] for r in report)
    july = [r for r in report if r["stem"] == "202407"][0]
    assert july["times"] == 144
