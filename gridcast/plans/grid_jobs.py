"""Jobs over the reanalysis grid."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import backfill as BF
from gridcast.operators import grid as G
from gridcast.operators import observations as O
from gridcast.operators import spells
from gridcast.operators.export import FIXED_STEP, export_pww
from gridcast.operators.nearest import nearest_cells
from gridcast.operators.requests import serve_requests
from gridcast.operators.stations import station_table
from gridcast.schemas import OBS_MEASURES
from gridcast.session import run_folder
from gridcast.sources.pww import read_pww
from gridcast.sources.tables import read_grid, read_stations
from pyspark.sql import functions as F


def subset_grid(spark: SparkSession, base: str) -> DataFrame:
    """Grid rows inside the US box from January to December 2024."""
    return G.subset_grid(read_grid(spark, base))


def latest_grid_values(spark: SparkSession, base: str) -> DataFrame:
    """One current row per hour and cell."""
    return G.latest_grid_values(read_grid(spark, base)).select(
        "time", "latitude", "longitude", "source_file", *G.GRID_MEASURES, "ingested_at"
    )


def duplicate_grid_rows(spark: SparkSession, base: str) -> DataFrame:
    """Hours and cells delivered more than once, and whether the copies disagree."""
    return G.duplicate_grid_rows(read_grid(spark, base))


def preliminary_vs_final(spark: SparkSession, base: str) -> DataFrame:
    """How much final values changed from the preliminary release, per month and variable."""
    return G.preliminary_vs_final(read_grid(spark, base))


def grid_file_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered file: rows, time span, cells and missing values of each measure."""
    return G.grid_file_quality(read_grid(spark, base))


def hourly_cell_coverage(spark: SparkSession, base: str) -> DataFrame:
    """For every hour in the grid, how many of the archive's cells it holds."""
    return G.hourly_cell_coverage(read_grid(spark, base))


def recover_cloud_cover(spark: SparkSession, base: str) -> DataFrame:
    """Missing total cloud cover estimated from the three cloud layers, on the newest delivery."""
    grid = read_grid(spark, base)
    return G.recover_cloud_cover(G.latest_grid_values(grid, ["source_file", "tcc", "hcc", "mcc", "lcc", "ingested_at"]))


def geopotential_height(spark: SparkSession, base: str) -> DataFrame:
    """Surface height of each grid cell in metres, from geopotential."""
    return G.geopotential_height(read_grid(spark, base))


def approximate_station_counts(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of distinct stations reporting per month (HyperLogLog, cheap at archive scale)."""
    return G.approximate_station_counts(read_grid(spark, base))


def output_batches(spark: SparkSession, base: str) -> DataFrame:
    """The grid's months grouped into output batches of at most three consecutive months within a year."""
    return G.output_batches(read_grid(spark, base))


def reanalysis_to_observations(spark: SparkSession, base: str) -> DataFrame:
    """The hourly per-station observation table of the whole grid."""
    return O.reanalysis_to_observations(read_grid(spark, base))


def station_series(spark: SparkSession, base: str) -> DataFrame:
    """Every station's hourly series for July 2024."""
    return O.station_series(read_grid(spark, base), None, dt.datetime(2024, 7, 1), dt.datetime(2024, 8, 1))


def export_range_violations(spark: SparkSession, base: str) -> DataFrame:
    """Converted observation values whose PWW byte falls outside 0..255."""
    return O.export_range_violations(O.reanalysis_to_observations(read_grid(spark, base)))


def irradiance_fill_report(spark: SparkSession, base: str) -> DataFrame:
    """Per month and irradiance measure: values missing at the source, filled forward, and left missing."""
    return O.irradiance_fill_report(read_grid(spark, base))


def approximate_measure_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Count, min, max and approximate percentiles of each converted measure, to spot values that will not fit a byte."""
    return O.approximate_measure_ranges(O.reanalysis_to_observations(read_grid(spark, base)))


def stations_from_grid(spark: SparkSession, base: str) -> DataFrame:
    """A station list built from the grid itself, one station per cell, elevation from geopotential."""
    return O.stations_from_grid(read_grid(spark, base))


def station_elevation_check(spark: SparkSession, base: str) -> DataFrame:
    """Listed elevations against the grid cell's height from geopotential."""
    table = station_table(read_stations(spark, base))
    heights = G.geopotential_height(read_grid(spark, base)).select("latitude", "longitude", "max_height_m")
    joined = table.join(heights, ["latitude", "longitude"], "inner")
    return joined.select(
        "station_id", "elevation_m", F.col("max_height_m").alias("grid_height_m"),
        (F.col("elevation_m") - F.col("max_height_m")).alias("difference"),
    )


def listed_station_weather(spark: SparkSession, base: str) -> DataFrame:
    """Hourly weather of every listed station, taken from its nearest grid cell."""
    grid = read_grid(spark, base)
    path = os.path.join(run_folder(spark, "listed_station_weather"), "cells")
    grid.select(*G.CELL).distinct().write.parquet(path)
    nearest = nearest_cells(station_table(read_stations(spark, base)), spark.read.parquet(path))
    weather = O.reanalysis_to_observations(grid, keep_cell=True).withColumnRenamed("station_id", "cell_id")
    return nearest.join(weather, G.CELL).select("time", "station_id", "cell_id", "distance_m", *OBS_MEASURES)


def low_wind_and_sun_spells(spark: SparkSession, base: str) -> DataFrame:
    """Every station's spells of hours with less than 7 mph of wind and 100 W/m2 of sun."""
    return spells.low_wind_and_sun_spells(O.reanalysis_to_observations(read_grid(spark, base)))


def grid_to_pww(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One fixed-step PWW file per calendar month of the grid, for the listed stations."""
    out = out or run_folder(spark, "grid_to_pww")
    rows = O.reanalysis_to_observations(read_grid(spark, base)).withColumn(
        "export", F.date_format("time", "yyyyMM")
    )
    table = station_table(read_stations(spark, base))
    report = export_pww(rows, table, out, step_seconds=FIXED_STEP)
    return report.select(
        F.col("export").alias("stem"), "ok", "dropped", "times", "stations", "first_day", "last_day", "bytes"
    )


def serve_grid_requests(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The US in 2024 and six-hourly temperature and sunshine of North America since 2021, as grid files."""
    return serve_requests(spark, read_grid(spark, base), out or run_folder(spark, "serve_grid_requests"))


def pww_to_observations(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The monthly PWW files of the grid, read back as hourly observations."""
    out = out or run_folder(spark, "pww_to_observations")
    grid_to_pww(spark, base, out)
    return read_pww(spark, out)


def backfill_archive(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every month of the grid as one observation CSV, skipping months already written."""
    out = out or run_folder(spark, "backfill_archive")
    return BF.backfill(spark, read_grid(spark, base), out, fmt="csv")


def consolidate_years(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Monthly Parquet observation tables of the grid combined into one table per year."""
    out = out or run_folder(spark, "consolidate_years")
    monthly = os.path.join(out, "monthly")
    BF.backfill(spark, read_grid(spark, base), monthly, fmt="parquet")
    return BF.consolidate_years(spark, monthly, os.path.join(out, "yearly"))
