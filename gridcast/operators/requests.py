"""Serve download requests: part of the archive, as one grid file per batch of months."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import month_start, nan_to_null
from gridcast.operators.grid import NORTH_AMERICA_AREA, US_AREA, latest_grid_values, output_batches, subset_grid
from gridcast.schemas import GRID_MEASURES
from gridcast.sources.files import remove_tree, staging_folder
from gridcast.sources.netcdf import read_netcdf_grid
from gridcast.sources.netcdf_sink import write_netcdf_grids


@dataclass(frozen=True)
class GridRequest:
    """An area ``[north, west, south, east]``, months (``end`` excluded), hours of the day, variables and months per file."""

    name: str
    area: Sequence[float]
    start: str | dt.date
    end: str | dt.date
    hours: Sequence[int] | None = None
    variables: Sequence[str] = tuple(GRID_MEASURES)
    months_per_file: int = 3


DEFAULT_REQUESTS = (
    GridRequest("us", US_AREA, "2024-01", "2025-01"),
    GridRequest("north_america", NORTH_AMERICA_AREA, "2021-01", "2025-01", (0, 6, 12, 18), ("t2m", "d2m", "ssrd"), 1),
)


def serve_request(grid: DataFrame, request: GridRequest, folder: str) -> DataFrame:
    """Write the newest values that ``request`` selects to files in ``folder`` and read them back.

    Files are named after their months and hold only the requested
    variables. NaN becomes NULL. Returns ``file_name``, hour, cell and all
    thirteen measures, NULL where not requested.
    """
    spark = grid.sparkSession
    chosen = subset_grid(grid, request.area, request.start, request.end, request.hours)
    newest = latest_grid_values(chosen, ["source_file", *request.variables, "ingested_at"]).select(
        "time", "latitude", "longitude", *[nan_to_null(F.col(v)).alias(v) for v in request.variables],
        month_start(F.col("time")).alias("period"))
    # The rows give months, cells and hours of the files besides their values.
    staging = staging_folder(folder)
    newest.write.parquet(staging)
    selected = spark.read.parquet(staging)
    stem = F.col("label") if request.months_per_file > 1 else F.date_format("period", "yyyyMM")
    batches = output_batches(selected, request.months_per_file).select("period", F.concat(stem, F.lit(".nc")).alias("file"))
    write_netcdf_grids(selected.join(batches, "period").drop("period"), folder, request.variables)
    remove_tree(spark, staging)
    stored = read_netcdf_grid(spark, folder, list(request.variables), written_only=True)
    measures = [F.col(m) if m in request.variables else F.lit(None).cast("double").alias(m) for m in GRID_MEASURES]
    return stored.select(F.col("source_file").alias("file_name"), "time", "latitude", "longitude", *measures)


def serve_requests(spark: SparkSession, grid: DataFrame, out: str, requests: Sequence[GridRequest] = DEFAULT_REQUESTS) -> DataFrame:
    """Serve every request in a folder of its own under ``out``; rows of all files, with the request's name."""
    served = [serve_request(grid, r, os.path.join(out, r.name)).select(F.lit(r.name).alias("request"), "*") for r in requests]
    rows = served[0]
    for more in served[1:]:
        rows = rows.unionByName(more)
    return rows
