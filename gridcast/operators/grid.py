"""The reanalysis grid: selection, supersession of deliveries and quality checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import geopotential_height_m, month_start, nan_to_null, recovered_cloud_fraction
from gridcast.functions.times import utc_instant
from gridcast.schemas import GRID_MEASURES

CELL = ["latitude", "longitude"]
HOUR_CELL = ["time", "latitude", "longitude"]

# Download boxes as [north, west, south, east].
US_AREA = (58.0, -130.0, 24.0, -60.0)
NORTH_AMERICA_AREA = (80.0, -170.0, 0.0, -30.0)


def _month(m: str | dt.date) -> dt.datetime:
    if isinstance(m, str):
        y, mo = m.split("-")[:2]
        return dt.datetime(int(y), int(mo), 1)
    return dt.datetime(m.year, m.month, 1)


def subset_grid(
    grid: DataFrame,
    area: Sequence[float] = US_AREA,
    start: str | dt.date = "2024-01",
    end: str | dt.date = "2025-01",
    hours: Sequence[int] | None = None,
    variables: Sequence[str] | None = None,
) -> DataFrame:
    """Rows inside the box ``[north, west, south, east]`` and months ``start <= month < end``.

    ``hours`` keeps only these hours of the day (UTC), ``variables`` only
    these measures. Box and months are plain column comparisons against
    literals, so the scan can skip row groups and files by their statistics.
    """
    north, west, south, east = area
    rows = grid.where(
        F.col("latitude").between(south, north)
        & F.col("longitude").between(west, east)
        & (F.col("time") >= utc_instant(_month(start)))
        & (F.col("time") < utc_instant(_month(end)))
    )
    if hours is not None:
        rows = rows.where(F.hour("time").isin(list(hours)))
    if variables is not None:
        rows = rows.select("source_file", *HOUR_CELL, *variables, "ingested_at")
    return rows


def delivery_order() -> Column:
    """Newest delivery first: latest ``ingested_at``, then greatest ``source_file``."""
    return F.struct("ingested_at", "source_file")


def latest_grid_values(grid: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per hour and cell: the newest delivery replaces older and preliminary ones.

    An aggregate rather than a window, so copies of one hour and cell are
    collapsed map-side before the shuffle: a much re-delivered cell never
    gathers all its copies in one task.
    """
    cols = list(columns) if columns is not None else ["source_file", *GRID_MEASURES, "ingested_at"]
    payload = [c for c in cols if c not in HOUR_CELL]
    latest = grid.groupBy(*HOUR_CELL).agg(F.max_by(F.struct(*payload), delivery_order()).alias("r"))
    return latest.select(*HOUR_CELL, *[F.col(f"r.{c}").alias(c) for c in payload])


def duplicate_grid_rows(grid: DataFrame) -> DataFrame:
    """Hours and cells delivered more than once, and whether the copies disagree.

    Copies agree if the least and the greatest are equal, all measures taken
    together, NULL equal to NULL and NaN to NaN. File names are gathered as a
    set, at most one per file of the archive: counting them as distinct values
    would send every row through a second shuffle.
    """
    measures = F.struct(*GRID_MEASURES)
    agg = grid.groupBy(*HOUR_CELL).agg(
        F.count(F.lit(1)).alias("copies"),
        F.size(F.collect_set("source_file")).cast("long").alias("files"),
        (F.min(measures) != F.max(measures)).alias("differing"),
    )
    return agg.where(F.col("copies") > 1)


def preliminary_vs_final(grid: DataFrame) -> DataFrame:
    """How much final values moved from the preliminary release, per month and variable.

    Preliminary rows come from ``era5t_`` files, final rows from ``era5_``
    files; each preliminary row is paired with the newest final row of the
    same hour and cell.
    """
    prelim = grid.where(F.col("source_file").startswith("era5t_")).select(
        *HOUR_CELL, *[F.col(m).alias(f"p_{m}") for m in GRID_MEASURES]
    )
    final = latest_grid_values(
        grid.where(F.col("source_file").startswith("era5_")), ["source_file", *GRID_MEASURES, "ingested_at"]
    ).select(*HOUR_CELL, *[F.col(m).alias(f"f_{m}") for m in GRID_MEASURES])
    pairs = prelim.join(final, HOUR_CELL, "inner").withColumn("period", month_start(F.col("time")))
    aggs = []
    for m in GRID_MEASURES:
        f, p = nan_to_null(F.col(f"f_{m}")), nan_to_null(F.col(f"p_{m}"))
        d = F.when(f.isNotNull() & p.isNotNull(), F.abs(f - p))
        aggs += [F.count(d).alias(f"n_{m}"), F.max(d).alias(f"x_{m}"), F.avg(d).alias(f"a_{m}")]
    per_month = pairs.groupBy("period").agg(*aggs)
    long = per_month.select(
        "period",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("variable"), F.col(f"n_{m}").alias("pairs"),
                     F.col(f"x_{m}").alias("max_abs_diff"), F.col(f"a_{m}").alias("mean_abs_diff"))
            for m in GRID_MEASURES
        ])).alias("v"),
    ).select("period", "v.*")
    return long.where(F.col("pairs") > 0)


def grid_file_quality(grid: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct times and cells, time span, NULL and NaN counts."""
    nulls = sum((F.col(m).isNull().cast("long") for m in GRID_MEASURES), F.lit(0).cast("long"))
    nans = sum((F.coalesce(F.isnan(m), F.lit(False)).cast("long") for m in GRID_MEASURES), F.lit(0).cast("long"))
    return grid.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("time").alias("times"),
        F.count_distinct("latitude", "longitude").alias("cells"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.sum(nulls).alias("null_values"),
        F.sum(nans).alias("nan_values"),
        F.max("ingested_at").alias("last_ingested"),
    )


def hourly_cell_coverage(grid: DataFrame) -> DataFrame:
    """For every hour, how many of the archive's cells it holds and how many are missing."""
    expected = grid.select(*CELL).distinct().agg(F.count(F.lit(1))).scalar()
    per_hour = grid.groupBy("time").agg(
        F.count_distinct("latitude", "longitude").alias("cells"),
        F.count_distinct("source_file").alias("files"),
    )
    return per_hour.select("time", "cells", (expected - F.col("cells")).alias("missing"), "files")


def recover_cloud_cover(latest: DataFrame) -> DataFrame:
    """Estimate of total cloud from the three layers, where total cloud is missing."""
    tcc = nan_to_null(F.col("tcc"))
    layers = [nan_to_null(F.col(c)) for c in ("hcc", "mcc", "lcc")]
    return latest.where(tcc.isNull()).select(
        *HOUR_CELL, recovered_cloud_fraction(F.lit(None).cast("double"), *layers).alias("recovered")
    )


def geopotential_height(grid: DataFrame) -> DataFrame:
    """Surface height in metres per cell from geopotential, over rows that carry it."""
    h = geopotential_height_m(nan_to_null(F.col("z")))
    return grid.where(h.isNotNull()).groupBy(*CELL).agg(
        F.min(h).alias("min_height_m"), F.max(h).alias("max_height_m"), F.count(F.lit(1)).alias("rows")
    )


def approximate_station_counts(grid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month, a HyperLogLog estimate of distinct cells reporting, and exact rows."""
    return grid.groupBy(month_start(F.col("time")).alias("period")).agg(
        F.approx_count_distinct(F.struct(*CELL), rsd).alias("stations"),
        F.count(F.lit(1)).alias("rows"),
    )


def output_batches(grid: DataFrame, n: int = 3) -> DataFrame:
    """Batch the grid's months in runs of at most ``min(n, 3)``, never across a year end."""
    size = min(n, 3)
    months = grid.select(month_start(F.col("time")).alias("period")).distinct()
    w = Window.partitionBy(F.year("period")).orderBy("period")
    numbered = months.withColumn("batch", F.floor((F.row_number().over(w) - 1) / size))
    wb = Window.partitionBy(F.year("period"), "batch")
    return numbered.select(
        "period",
        F.concat(
            F.date_format(F.min("period").over(wb), "yyyyMM"), F.lit("_"),
            F.date_format(F.max("period").over(wb), "yyyyMM"),
        ).alias("label"),
    )
