"""Jobs over decoded forecast fields."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import forecast as FC
from gridcast.operators.export import export_pww
from gridcast.operators.stations import station_table
from gridcast.session import run_folder
from gridcast.operators.observations import reanalysis_to_observations
from gridcast.sources.tables import read_forecast_fields, read_grid, read_stations


def _selected(spark: SparkSession, base: str) -> DataFrame:
    return FC.select_forecast_fields(read_forecast_fields(spark, base))


def select_forecast_fields(spark: SparkSession, base: str) -> DataFrame:
    """The forecast messages and scheduled lead hours the exports use."""
    return _selected(spark, base)


def assemble_forecast_fields(spark: SparkSession, base: str) -> DataFrame:
    """The seven selected variables side by side per run, lead and grid point, newest arrival winning."""
    return FC.assemble_forecast_fields(_selected(spark, base))


def forecast_observations(spark: SparkSession, base: str) -> DataFrame:
    """Per-station observation rows of every run and scheduled lead."""
    return FC.forecast_observations(FC.assemble_forecast_fields(_selected(spark, base)))


def forecast_run_completeness(spark: SparkSession, base: str) -> DataFrame:
    """For each run: fields present, which scheduled fields are missing, and whether it is complete."""
    return FC.forecast_run_completeness(read_forecast_fields(spark, base))


def late_forecast_fields(spark: SparkSession, base: str) -> DataFrame:
    """Fields that first arrived only after the next run had started arriving."""
    return FC.late_forecast_fields(_selected(spark, base))


def forecast_field_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Fields delivered more than once, and whether a later delivery changed values."""
    return FC.forecast_field_revisions(read_forecast_fields(spark, base))


def forecast_run_labels(spark: SparkSession, base: str) -> DataFrame:
    """Export, staging and field-file names of every selected run, variable and lead."""
    return FC.forecast_run_labels(_selected(spark, base))


def off_schedule_leads(spark: SparkSession, base: str) -> DataFrame:
    """Forecast rows at lead hours outside the delivery schedule, per run and lead, which the exports drop."""
    return FC.off_schedule_leads(read_forecast_fields(spark, base))


def forecast_station_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Per run: grid points matching no listed station, and listed stations the run does not cover."""
    return FC.forecast_station_alignment(_selected(spark, base), station_table(read_stations(spark, base)))


def export_forecast_pww(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One time-list PWW file per complete forecast run, named after the run.

    Incomplete runs are reported as failed and never written.
    """
    out = out or run_folder(spark, "export_forecast_pww")
    fields = read_forecast_fields(spark, base)
    selected = FC.select_forecast_fields(fields)
    rows = FC.forecast_observations(FC.assemble_forecast_fields(selected)).withColumn(
        "export", FC.run_name(F.col("run_time"))
    )
    incomplete = FC.run_completeness(selected).where(~F.col("complete")).select(
        FC.run_name(F.col("run_time")).alias("export"), F.lit("incomplete run").alias("error")
    )
    table = station_table(read_stations(spark, base))
    report = export_pww(rows.drop("run_time"), table, out, step_seconds=0, failures=incomplete)
    runs = fields.select("run_time").distinct().withColumn("name", FC.run_name(F.col("run_time")))
    joined = runs.join(report, runs["name"] == report["export"], "left")
    return joined.select(
        "run_time", "name", F.coalesce("ok", F.lit(False)).alias("ok"), "dropped", "times", "stations",
        "first_day", "last_day", "bytes",
    )


def forecast_vs_reanalysis(spark: SparkSession, base: str) -> DataFrame:
    """Forecast skill by lead hour and measure, against the reanalysis at the same hour and station.

    The valid-time span of the selected fields (one small aggregate) bounds the
    reanalysis scan, so only the months the forecasts cover are converted.
    """
    selected = _selected(spark, base)
    fobs = FC.forecast_observations(FC.assemble_forecast_fields(selected))
    # As numbers: collected timestamps would come in the zone of the calling process.
    micros = F.unix_micros("valid_time")
    first, last = selected.agg(F.min(micros), F.max(micros)).first()
    grid = read_grid(spark, base)
    if first is None:
        robs = reanalysis_to_observations(grid.limit(0))
    else:
        start, end = (dt.datetime.fromtimestamp(m // 1_000_000, dt.timezone.utc) for m in (first, last))
        robs = reanalysis_to_observations(grid, start=start, end=end + dt.timedelta(hours=1))
    return FC.forecast_vs_reanalysis(fobs, robs)


def continuous_station_weather(spark: SparkSession, base: str) -> DataFrame:
    """One hourly series per station: the reanalysis, continued by the newest complete forecast run."""
    selected = _selected(spark, base)
    complete = FC.run_completeness(selected).where("complete").select("run_time")
    forecasts = FC.forecast_observations(FC.assemble_forecast_fields(selected)).join(complete, "run_time", "left_semi")
    return FC.continue_with_forecasts(reanalysis_to_observations(read_grid(spark, base)), forecasts)


def stage_forecast_fields(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Selected fields staged as a table partitioned by run, variable and lead; one row per partition."""
    out = out or run_folder(spark, "stage_forecast_fields")
    table = os.path.join(out, "staged_fields")
    FC.stage_fields(_selected(spark, base), table)
    return FC.staged_partitions(FC.read_staged(spark, table))
