"""Grid deliveries landing as files, into the monthly observation table.

A batch is first staged as raw grid rows under ``deliveries``, partitioned by
month and batch id (a replayed batch overwrites its own staging). The months
the batch touches are then converted again from everything staged for them
and written over their partitions of ``observations``. Recomputing a whole
month is what lets a delivery replace older values of an hour and cell and
also change the irradiance that later hours of the month carried forward.
A month is the unit of work, so one batch rewrites only its own months and
never the rest of the archive.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridcast.functions import month_start
from gridcast.operators.observations import reanalysis_to_observations
from gridcast.schemas import GRID_HOURS, OBS_MEASURES
from gridcast.sources import files
from gridcast.streaming.common import (
    StreamSettings,
    overwrite_partitions,
    read_table,
    start_file_stream,
)

DELIVERIES_DIR, OBSERVATIONS_DIR = "deliveries", "observations"
# Spark's folder name for rows whose partition column is NULL.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"

STAGED = T.StructType([*GRID_HOURS.fields, T.StructField("period", T.DateType()), T.StructField("batch_id", T.LongType())])
MONTHLY = T.StructType([
    T.StructField("period", T.DateType()), T.StructField("time", T.TimestampType()),
    T.StructField("station_id", T.StringType()),
    *[T.StructField(m, T.IntegerType()) for m in OBS_MEASURES],
])


def convert_months(spark: SparkSession, out: str, months: list) -> None:
    """Convert the staged deliveries of ``months`` and replace those months' observations."""
    if not months:
        return
    staged = read_table(spark, os.path.join(out, DELIVERIES_DIR), STAGED).where(F.col("period").isin(months))
    obs = reanalysis_to_observations(staged).withColumn("period", month_start(F.col("time")))
    overwrite_partitions(obs.select(*MONTHLY.fieldNames()), os.path.join(out, OBSERVATIONS_DIR), ["period"])


def staged_months(spark: SparkSession, deliveries: str, batch_id: int) -> list[dt.date]:
    """Months a batch has staged rows for, told by its partition folders without reading rows.

    Rows without a time are in a partition that is no month, and are never converted.
    """
    names = [n.removeprefix("period=") for n in files.list_folders(spark, deliveries) if n.startswith("period=")]
    return [
        dt.date.fromisoformat(n) for n in names
        if n != NO_MONTH and files.exists(spark, os.path.join(deliveries, f"period={n}", f"batch_id={batch_id}"))
    ]


def grid_batch_handler(out: str):
    """``foreachBatch`` function: stage the batch, then reconvert the months it touched."""
    deliveries = os.path.join(out, DELIVERIES_DIR)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("period", month_start(F.col("time"))).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        overwrite_partitions(rows, deliveries, ["period", "batch_id"])
        convert_months(spark, out, staged_months(spark, deliveries, batch_id))

    return handle


def start_grid_backfill(
    spark: SparkSession, landing: str, out: str, checkpoint: str, settings: StreamSettings = StreamSettings()
) -> StreamingQuery:
    """Convert ``grid_hours`` files landing in ``landing`` into ``out/observations``, by month."""
    return start_file_stream(spark, landing, GRID_HOURS, grid_batch_handler(out), checkpoint, "grid_backfill", settings)


def read_monthly_observations(spark: SparkSession, out: str) -> DataFrame:
    """The observation table the stream maintains: period, time, station and the eight measures."""
    return read_table(spark, os.path.join(out, OBSERVATIONS_DIR), MONTHLY).select(*MONTHLY.fieldNames())
