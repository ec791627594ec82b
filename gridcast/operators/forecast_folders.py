"""Folders of per-field forecast CSV files to binary weather files, one per complete run."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import serial_day
from gridcast.operators import forecast as FC
from gridcast.operators.export import export_pww
from gridcast.sources import pww
from gridcast.sources.forecast_files import field_files, read_forecast_field_files


def runs_by_completeness(folder: str) -> tuple[list[str], list[str]]:
    """Run folders under ``folder`` that hold a file for every scheduled field, and those that don't.

    File names tell; no file is opened.
    """
    found: dict[str, set[str]] = defaultdict(set)
    for path in field_files(folder):
        found[os.path.dirname(path)].add(os.path.basename(path).removesuffix(".csv"))
    expected = set(FC.expected_field_labels())
    complete = sorted(run for run, fields in found.items() if expected <= fields)
    return complete, sorted(found.keys() - set(complete))


def _export_of(run_folder: str) -> str:
    run = dt.datetime.strptime(os.path.basename(run_folder), "%Y%m%d%H")
    return f"{FC.RUN_PREFIX}{run:%Y-%m-%dT%H}Z"


def export_forecast_folders(spark: SparkSession, folder: str, stations: DataFrame, out: str) -> DataFrame:
    """Write one time-list PWW file to ``out`` per complete run of ``folder``; return the frames of these files.

    ``folder`` holds a folder per run, named ``YYYYMMDDHH``, with the files
    of ``write_forecast_field_files``. Fields are matched by coordinates, so
    the order of lines doesn't matter. Incomplete runs are not read; an
    earlier export of such a run no longer counts. Columns: ``name``,
    ``time``, ``serial_day`` and ``frame``.
    """
    complete, incomplete = runs_by_completeness(folder)
    pww.withdraw(out, [_export_of(run) for run in incomplete])
    fields = FC.select_forecast_fields(read_forecast_field_files(spark, *complete))
    rows = FC.forecast_observations(FC.assemble_forecast_fields(fields)).withColumn("export", FC.run_name(F.col("run_time")))
    report = export_pww(rows.drop("run_time"), stations, out, step_seconds=0)
    written = report.where("ok").select(F.col("export").alias("stem"))
    return pww.read_frames(spark, out).join(written, "stem", "left_semi").select(
        F.col("stem").alias("name"), "time", serial_day(F.col("time")).alias("serial_day"), "frame")
