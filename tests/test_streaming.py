"""Streaming jobs on small hand-built arrivals: restarts, replays, upserts and late fields."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from gridcast.functions import month_start
from gridcast.operators.forecast import SCHEDULED_LEADS, VARIABLES
from gridcast.operators.obs_lines import ingest_observations
from gridcast.operators.observations import reanalysis_to_observations
from gridcast.schemas import FORECAST_FIELDS, GRID_HOURS, GRID_MEASURES, OBS_LINES
from gridcast.streaming import grid_backfill
from gridcast.streaming.common import read_table
from gridcast.streaming.forecasts import EXPORTS_DIR, read_run_observations, start_forecast_stream
from gridcast.streaming.grid_backfill import grid_batch_handler, read_monthly_observations, start_grid_backfill
from gridcast.streaming.observation_csv import (
    observation_batch_handler,
    read_observations,
    read_quarantine,
    start_observation_stream,
)
from tests.pww_decode import decode


def _folders(root):
    return [os.path.join(root, k) for k in ("landing", "out", "checkpoint")]


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _same_rows(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _line(file_name, line_no, utc_iso, key, temp="50", row_index=None):
    return (file_name, line_no, row_index, utc_iso, key, "40", temp, "100", "50", "20", "5", "9", "180")


# Made-up lines of three observation files for this test: a dense one, a
# sparse one with blank times, a deliberately damaged value, a repeated line
# and a blank key, and one whose first line has no time to inherit.
WAVE_1 = [
    _line("tile/202001.csv", 2, "2020-01-31T00:00:00.000Z", "+40.00-100.00/"),
    _line("tile/202001.csv", 3, "2020-01-31T00:00:00.000Z", "+40.25-100.00/", temp="44.0"),
    _line("tile/202001.csv", 4, "2020-01-31T01:00:00.000Z", " "),
    _line("tile/202005.csv", 2, "2020-05-31T00:00:00.000Z", "+40.00-100.00/", row_index="0"),
    _line("tile/202005.csv", 3, "", "+40.25-100.00/", temp="nan", row_index="1"),
    _line("tile/202005.csv", 3, "", "+40.25-100.00/", temp="nan", row_index="1"),
    _line("tile/202005.csv", 4, "2020-05-31T01:00:00.000Z", "+40.00-100.00/", temp="", row_index="2"),
    _line("tile/202005.csv", 5, "", "+40.25-100.00/", row_index="3"),
]
WAVE_2 = [
    _line("tile/202009.csv", 2, "", "+40.00-100.00/", row_index="0"),
    _line("tile/202009.csv", 3, "2020-09-30T00:00:00.000Z", "+40.25-100.00/", row_index="1"),
    _line("tile/202009.csv", 4, "", "+40.00-100.00/", row_index="2"),
]


def test_observation_stream_restarts_and_replays(spark, scratch_dir):
    landing, out, ckpt = _folders(scratch_dir)
    first = spark.createDataFrame(WAVE_1, OBS_LINES)
    first.repartition("file_name").write.parquet(landing)
    _run(start_observation_stream(spark, landing, out, ckpt))
    # A batch replayed after a failure rewrites its files' rows, adding none.
    observation_batch_handler(out)(first, 0)
    assert read_observations(spark, out).count() == 6

    spark.createDataFrame(WAVE_2, OBS_LINES).write.mode("append").parquet(landing)
    _run(start_observation_stream(spark, landing, out, ckpt))
    good, bad = ingest_observations(spark.createDataFrame(WAVE_1 + WAVE_2, OBS_LINES))
    _same_rows(read_observations(spark, out), good)
    _same_rows(read_quarantine(spark, out), bad.select(*read_quarantine(spark, out).columns))
    assert sorted(r.reason for r in read_quarantine(spark, out).collect()) == ["blank station key", "no earlier time"]


def _grid_row(source, time, ingested, ssrd, t2m=280.0, lat=40.0, lon=-100.0):
    row = dict.fromkeys(GRID_MEASURES, 1.0)
    row.update(t2m=t2m, d2m=275.0, u10=3.0, v10=4.0, tcc=0.5, ssrd=ssrd, fdir=None, z=None)
    return (source, time, lat, lon, *[row[m] for m in GRID_MEASURES], ingested)


def test_grid_stream_upserts_and_refills_its_month(spark, scratch_dir):
    landing, out, ckpt = _folders(scratch_dir)
    h = [dt.datetime(2024, 7, 31, i) for i in range(4)]
    early, late = dt.datetime(2024, 8, 20), dt.datetime(2024, 9, 20)
    june = dt.datetime(2024, 6, 30, 5)
    first = [
        _grid_row("era5_202406.nc", june, early, 3600.0),
        _grid_row("era5_202407.nc", h[0], early, 7200.0),
        _grid_row("era5_202407.nc", h[1], early, float("nan")),
        _grid_row("era5_202407.nc", h[2], early, None),
        _grid_row("era5_202407.nc", h[3], early, 18000.0),
    ]
    # A later delivery of the first hour changes the irradiance carried into hours 1 and 2.
    second = [_grid_row("era5_202407_fix.nc", h[0], late, 36000.0, t2m=290.0)]
    spark.createDataFrame(first, GRID_HOURS).write.parquet(landing)
    _run(start_grid_backfill(spark, landing, out, ckpt))
    spark.createDataFrame(second, GRID_HOURS).write.mode("append").parquet(landing)
    _run(start_grid_backfill(spark, landing, out, ckpt))
    grid_batch_handler(out)(spark.createDataFrame(second, GRID_HOURS), 1)

    got = read_monthly_observations(spark, out)
    want = reanalysis_to_observations(spark.createDataFrame(first + second, GRID_HOURS))
    _same_rows(got, want.select(month_start(F.col("time")).alias("period"), *want.columns))
    july = {r.time: r.global_irradiance_wm2 for r in got.where(F.month("time") == 7).collect()}
    assert [july[t] for t in h] == [10, 10, 10, 5]


def test_grid_batch_scans_only_to_stage_and_to_convert(spark, scratch_dir, monkeypatch):
    """A batch's staged rows are read once, by the conversion, whatever months it holds."""
    read = []

    def counted(session, path, schema):
        read.append(os.path.basename(path))
        return read_table(session, path, schema)

    monkeypatch.setattr(grid_backfill, "read_table", counted)
    early = dt.datetime(2024, 8, 20)
    rows = [
        _grid_row("era5_202406.nc", dt.datetime(2024, 6, 30, 5), early, 3600.0),
        _grid_row("era5_202407.nc", dt.datetime(2024, 7, 1), early, None),
        _grid_row("era5_202407.nc", None, early, 7200.0),
    ]
    handle = grid_batch_handler(scratch_dir)
    handle(spark.createDataFrame(rows, GRID_HOURS), 0)
    assert read == [grid_backfill.DELIVERIES_DIR]
    got = read_monthly_observations(spark, scratch_dir)
    assert sorted(r.period for r in got.collect()) == [dt.date(2024, 6, 1), dt.date(2024, 7, 1)]

    # Batches without rows, or without a usable time, convert no month.
    read.clear()
    handle(spark.createDataFrame([], GRID_HOURS), 1)
    handle(spark.createDataFrame(rows[2:], GRID_HOURS), 2)
    assert read == []


def _fields(run, ingested, value_of, leads=SCHEDULED_LEADS, variables=VARIABLES):
    level = {"t2m": 2, "d2m": 2, "u10": 10, "v10": 10, "u100": 100, "v100": 100, "tcc": 0}
    rows = []
    for lead in leads:
        for v in variables:
            tol = "atmosphere" if v == "tcc" else "heightAboveGround"
            rows.append((run, lead, run + dt.timedelta(hours=lead), 40.0, 260.0, v, tol, level[v], "instant",
                         value_of(v, lead), ingested))
    return rows


BASE_VALUES = {"t2m": 280.0, "d2m": 275.0, "u10": 3.0, "v10": 4.0, "u100": 6.0, "v100": 8.0, "tcc": 50.0}


def test_forecast_stream_exports_complete_runs_and_late_fixes(spark, scratch_dir):
    landing, out, ckpt = _folders(scratch_dir)
    run = dt.datetime(2024, 7, 30, 0)
    t0 = dt.datetime(2024, 7, 30, 4)
    stations = spark.createDataFrame(
        [("+40.00-100.00/", 40.0, -100.0, 300, "Plains", "US")],
        "station_id string, latitude double, longitude double, elevation_m int, region string, country2 string",
    )

    def value(variable, _lead):
        return BASE_VALUES[variable]

    all_but_last = [r for r in _fields(run, t0, value) if not (r[5] == "tcc" and r[1] == 384)]
    spark.createDataFrame(all_but_last, FORECAST_FIELDS).write.parquet(landing)
    _run(start_forecast_stream(spark, landing, stations, out, ckpt))
    assert read_run_observations(spark, out).count() == 0

    # The missing cloud field completes the run; a corrected t2m at lead 0 arrives with it.
    later = t0 + dt.timedelta(hours=3)
    wave2 = _fields(run, later, value, leads=[384], variables=["tcc"])
    wave2 += _fields(run, later, lambda v, _l: 290.0, leads=[0], variables=["t2m"])
    spark.createDataFrame(wave2, FORECAST_FIELDS).write.mode("append").parquet(landing)
    _run(start_forecast_stream(spark, landing, stations, out, ckpt))
    # A second correction after the export re-exports the run.
    wave3 = _fields(run, later + dt.timedelta(hours=5), lambda v, _l: 300.0, leads=[0], variables=["t2m"])
    spark.createDataFrame(wave3, FORECAST_FIELDS).write.mode("append").parquet(landing)
    _run(start_forecast_stream(spark, landing, stations, out, ckpt))

    rows = read_run_observations(spark, out)
    assert rows.count() == len(SCHEDULED_LEADS)
    first = rows.where(F.col("time") == run).first()
    assert first.temp_f == 80 and first.station_id == "+40.00-100.00/"
    path = os.path.join(out, EXPORTS_DIR, "Forecast_NorthAmerica_Run2024-07-30T00Z.pww")
    with open(path, "rb") as fh:
        decoded = decode(fh.read())
    assert decoded["times"] == len(SCHEDULED_LEADS) and decoded["step"] == 0 and decoded["rest"] == 0
    assert decoded["frames"][0][0] == 80 + 115


def test_observation_stream_runs_continuously(spark, scratch_dir):
    from gridcast.streaming import StreamSettings

    landing, out, ckpt = _folders(scratch_dir)
    spark.createDataFrame(WAVE_1, OBS_LINES).write.parquet(landing)
    query = start_observation_stream(
        spark, landing, out, ckpt, StreamSettings(available_now=False, processing_time="1 second")
    )
    try:
        query.processAllAvailable()
        spark.createDataFrame(WAVE_2, OBS_LINES).write.mode("append").parquet(landing)
        query.processAllAvailable()
    finally:
        query.stop()
    good, _bad = ingest_observations(spark.createDataFrame(WAVE_1 + WAVE_2, OBS_LINES))
    _same_rows(read_observations(spark, out), good)
