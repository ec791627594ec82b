"""Reanalysis grid to the hourly per-station observation table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import (
    cloud_cover_pct,
    half_even,
    irradiance_wm2,
    kelvin_to_fahrenheit,
    month_start,
    nan_to_null,
    recovered_cloud_fraction,
    station_id,
    truncate,
    wind_direction_deg,
    wind_speed_mph,
)
from gridcast.functions.quantize import BYTE_LAYOUT, raw_byte
from gridcast.functions.times import utc_instant
from gridcast.operators.grid import CELL, latest_grid_values
from gridcast.schemas import OBS_MEASURES

# Raw grid columns the conversion reads.
CONVERSION_INPUTS = ["t2m", "d2m", "u10", "v10", "u100", "v100", "tcc", "hcc", "mcc", "lcc", "ssrd", "fdir"]


def convert_grid_measures(
    grid: DataFrame, recover_clouds: bool = True, keep: Sequence[str] = (), to: str = "int"
) -> DataFrame:
    """Whole-unit measures per row, before the irradiance fill, with the columns named in ``keep``.

    NaN counts as NULL and a NULL operand gives NULL. Temperatures, 10 m
    wind, direction and cloud are rounded half to even; 100 m wind and the
    irradiances are truncated toward zero. With ``to="double"`` a value may
    exceed an INT.
    """
    c = {m: nan_to_null(F.col(m)) for m in CONVERSION_INPUTS}
    tcc = recovered_cloud_fraction(c["tcc"], c["hcc"], c["mcc"], c["lcc"]) if recover_clouds else c["tcc"]
    return grid.select(
        "time", *CELL, *keep,
        station_id(F.col("latitude"), F.col("longitude")).alias("station_id"),
        half_even(kelvin_to_fahrenheit(c["d2m"]), to).alias("dew_point_f"),
        half_even(kelvin_to_fahrenheit(c["t2m"]), to).alias("temp_f"),
        truncate(irradiance_wm2(c["ssrd"]), to).alias("global_irradiance_wm2"),
        half_even(cloud_cover_pct(tcc), to).alias("cloud_cover_pct"),
        truncate(irradiance_wm2(c["fdir"]), to).alias("direct_irradiance_wm2"),
        half_even(wind_speed_mph(c["u10"], c["v10"]), to).alias("wind_speed_mph"),
        half_even(wind_direction_deg(c["u10"], c["v10"]), to).alias("wind_direction_deg"),
        truncate(wind_speed_mph(c["u100"], c["v100"]), to).alias("wind_speed_100m_mph"),
    )


IRRADIANCE = ["global_irradiance_wm2", "direct_irradiance_wm2"]


def fill_irradiance(converted: DataFrame, flag_prefix: str | None = None) -> DataFrame:
    """Carry the last known irradiance forward within each cell and calendar month.

    After supersession a cell holds at most one row per hour, so a
    (cell, month) window never holds more than 744 rows. Both columns share
    one window, hence one shuffle.
    """
    with_month = converted.withColumn("_month", month_start(F.col("time")))
    w = Window.partitionBy(*CELL, "_month").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    cols = []
    for c in with_month.columns:
        if c in IRRADIANCE:
            cols.append(F.last(c, ignorenulls=True).over(w).alias(c))
            if flag_prefix is not None:
                cols.append(F.col(c).isNull().alias(f"{flag_prefix}{c}"))
        elif c != "_month":
            cols.append(F.col(c))
    return with_month.select(*cols)


def _month_floor(t: dt.datetime | dt.date) -> dt.datetime:
    return dt.datetime(t.year, t.month, 1)


def reanalysis_to_observations(
    grid: DataFrame,
    recover_clouds: bool = True,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    stations: Sequence[str] | None = None,
    keep_cell: bool = False,
) -> DataFrame:
    """The observation table: one row per hour and cell of the newest delivery.

    ``start``/``end`` and ``stations`` restrict the output. The time bound
    is widened to whole months before the scan (the irradiance fill looks
    back to the start of the month) and both reach the Parquet scan ahead
    of the shuffles. Rows are converted before the newest delivery is chosen,
    and station keys are made last: whole numbers compress well in the
    shuffles. They become INTs once chosen, so a value out of range does no
    harm if a later delivery replaced it.
    """
    src = grid
    if start is not None:
        src = src.where(F.col("time") >= utc_instant(_month_floor(start)))
    if end is not None:
        src = src.where(F.col("time") < utc_instant(end))
    if stations is not None:
        src = src.where(station_id(F.col("latitude"), F.col("longitude")).isin(list(stations)))
    converted = convert_grid_measures(src, recover_clouds, keep=["source_file", "ingested_at"], to="double")
    latest = latest_grid_values(converted, OBS_MEASURES)
    obs = fill_irradiance(latest.select("time", *CELL, *[F.col(m).cast("int").alias(m) for m in OBS_MEASURES]))
    if start is not None:
        obs = obs.where(F.col("time") >= utc_instant(start))
    obs = obs.withColumn("station_id", station_id(F.col("latitude"), F.col("longitude")))
    cols = ["time", "station_id", *OBS_MEASURES]
    if keep_cell:
        cols = [*cols, *CELL]
    return obs.select(*cols)


def with_period(obs: DataFrame) -> DataFrame:
    return obs.withColumn("period", month_start(F.col("time")))


def export_range_violations(obs: DataFrame) -> DataFrame:
    """Converted values whose byte falls outside 0..255, one row per value."""
    entries = []
    for b, m, off, div in BYTE_LAYOUT:
        byte = raw_byte(F.col(m), off, div)
        entries.append(
            F.when(~byte.between(0, 255), F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")))
        )
    bad = obs.select(
        month_start(F.col("time")).alias("period"), "time", "station_id",
        F.filter(F.array(*entries), lambda x: x.isNotNull()).alias("bad"),
    ).where(F.size("bad") > 0)
    return bad.select("period", "time", "station_id", F.explode("bad").alias("b")).select(
        "period", "time", "station_id", "b.measure", "b.value"
    )


def irradiance_fill_report(grid: DataFrame) -> DataFrame:
    """Per month and irradiance measure: missing source values, how many were filled, how many left."""
    latest = latest_grid_values(grid, ["source_file", *CONVERSION_INPUTS, "ingested_at"])
    flagged = fill_irradiance(convert_grid_measures(latest), flag_prefix="_raw_missing_")
    aggs = []
    for col in IRRADIANCE:
        miss = F.col(f"_raw_missing_{col}")
        aggs += [
            F.sum(miss.cast("long")).alias(f"m_{col}"),
            F.sum((miss & F.col(col).isNotNull()).cast("long")).alias(f"f_{col}"),
            F.sum((miss & F.col(col).isNull()).cast("long")).alias(f"l_{col}"),
        ]
    per_month = flagged.groupBy(month_start(F.col("time")).alias("period")).agg(*aggs)
    long = per_month.select(
        "period",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("measure"), F.col(f"m_{c}").alias("raw_missing"),
                     F.col(f"f_{c}").alias("filled"), F.col(f"l_{c}").alias("left"))
            for c in IRRADIANCE
        ])).alias("v"),
    ).select("period", "v.*")
    return long.where(F.col("raw_missing") > 0)


def approximate_measure_ranges(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Count, exact min/max and approximate 1st/50th/99th percentiles of each measure.

    One aggregate over the table (no unpivot of the rows); the single
    result row is then turned into one row per measure.
    """
    aggs = []
    for m in OBS_MEASURES:
        aggs += [
            F.count(m).alias(f"n_{m}"), F.min(m).alias(f"lo_{m}"), F.max(m).alias(f"hi_{m}"),
            F.percentile_approx(m, [0.01, 0.5, 0.99], accuracy).alias(f"p_{m}"),
        ]
    one = obs.agg(*aggs)
    long = one.select(F.explode(F.array(*[
        F.struct(
            F.lit(m).alias("measure"), F.col(f"n_{m}").alias("count"),
            F.col(f"lo_{m}").alias("min"), F.col(f"hi_{m}").alias("max"),
            F.col(f"p_{m}")[0].alias("p01"), F.col(f"p_{m}")[1].alias("p50"), F.col(f"p_{m}")[2].alias("p99"),
        )
        for m in OBS_MEASURES
    ])).alias("v"))
    return long.select("v.*")


def station_series(obs_source: DataFrame, station_ids: Sequence[str] | None, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Hourly series of the chosen stations (all if None) over ``[start, end)``."""
    return reanalysis_to_observations(obs_source, start=start, end=end, stations=station_ids)


def stations_from_grid(grid: DataFrame) -> DataFrame:
    """A station list with one station per grid cell, elevation from geopotential."""
    from gridcast.operators.grid import geopotential_height

    cells = grid.select(*CELL).distinct()
    heights = geopotential_height(grid).select(*CELL, "max_height_m")
    return cells.join(heights, CELL, "left").select(
        station_id(F.col("latitude"), F.col("longitude")).alias("station_id"),
        *CELL,
        F.col("max_height_m").cast("int").alias("elevation_m"),
        F.lit("").alias("region"), F.lit("").alias("country2"),
    )


