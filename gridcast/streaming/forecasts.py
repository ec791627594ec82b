"""Forecast fields landing as files, into one up-to-date export per complete run.

Each batch keeps only the messages and lead hours the exports use and stages
them partitioned by run and batch id; a replayed batch overwrites exactly its
own staging partitions. Variable and lead stay ordinary columns: a
partition per field would make thousands of tiny files per run. The state of a run -- which
fields have arrived and their newest values -- is the staging table itself,
not Spark's state store, so nothing is lost on restart and nothing needs a
watermark.

Beside the staged values, each batch writes a field index: one row per
(run, variable, lead) it delivered, with the last arrival, partitioned the
same way. Completeness is decided on the index (at most 1,463 rows per run
and batch), so checking a run that is still arriving never re-reads its
staged values. After staging, every run the batch touched is checked for
completeness (all seven messages at each of the 209 scheduled leads). A complete run is
converted from its staged fields, newest arrival winning, and both its
observation rows (partition ``run_time`` of ``observations``) and its PWW
file are replaced. A field arriving after its run was exported therefore
re-exports the run; a run that is not complete yet writes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridcast.operators.export import export_pww
from gridcast.operators.forecast import (
    assemble_forecast_fields,
    forecast_observations,
    run_completeness,
    run_name,
    select_forecast_fields,
)
from gridcast.schemas import FORECAST_FIELDS, OBS_MEASURES
from gridcast.streaming.common import (
    StreamSettings,
    overwrite_partitions,
    partition_values,
    read_table,
    start_file_stream,
)

STAGED_DIR, OBSERVATIONS_DIR, EXPORTS_DIR = "staged_fields", "observations", "exports"
FIELD_INDEX_DIR, EXPORT_REPORTS_DIR = "field_index", "export_reports"

STAGED = T.StructType([*FORECAST_FIELDS.fields, T.StructField("batch_id", T.LongType())])
FIELD_INDEX = T.StructType([
    T.StructField("run_time", T.TimestampType()), T.StructField("variable", T.StringType()),
    T.StructField("lead_hours", T.IntegerType()), T.StructField("ingested_at", T.TimestampType()),
    T.StructField("rows", T.LongType()), T.StructField("batch_id", T.LongType()),
])
RUN_OBSERVATIONS = T.StructType([
    T.StructField("run_time", T.TimestampType()), T.StructField("time", T.TimestampType()),
    T.StructField("station_id", T.StringType()),
    *[T.StructField(m, T.IntegerType()) for m in OBS_MEASURES],
])


def export_runs(spark: SparkSession, out: str, runs: list, stations: DataFrame) -> DataFrame | None:
    """Convert and export those of ``runs`` whose staged fields are complete; returns the export report."""
    if not runs:
        return None
    index = read_table(spark, os.path.join(out, FIELD_INDEX_DIR), FIELD_INDEX).where(F.col("run_time").isin(runs))
    complete = partition_values(run_completeness(index).where("complete"), "run_time")
    if not complete:
        return None
    staged = read_table(spark, os.path.join(out, STAGED_DIR), STAGED)
    fields = staged.where(F.col("run_time").isin(complete))
    obs_path = os.path.join(out, OBSERVATIONS_DIR)
    overwrite_partitions(forecast_observations(assemble_forecast_fields(fields)), obs_path, ["run_time"])
    rows = read_table(spark, obs_path, RUN_OBSERVATIONS).where(F.col("run_time").isin(complete))
    report = export_pww(
        rows.withColumn("export", run_name(F.col("run_time"))).drop("run_time"),
        stations, os.path.join(out, EXPORTS_DIR), step_seconds=0,
    )
    return report


def forecast_batch_handler(out: str, stations: DataFrame):
    """``foreachBatch`` function: stage the batch's fields, then export the runs it completed or changed."""
    staged_path = os.path.join(out, STAGED_DIR)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        selected = select_forecast_fields(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(selected, staged_path, ["run_time", "batch_id"])
        mine = read_table(spark, staged_path, STAGED).where(F.col("batch_id") == batch_id)
        index = mine.groupBy("run_time", "variable", "lead_hours", "batch_id").agg(
            F.max("ingested_at").alias("ingested_at"), F.count(F.lit(1)).alias("rows")
        )
        index_path = os.path.join(out, FIELD_INDEX_DIR)
        overwrite_partitions(index.select(*FIELD_INDEX.fieldNames()), index_path, ["run_time", "batch_id"])
        mine_index = read_table(spark, index_path, FIELD_INDEX).where(F.col("batch_id") == batch_id)
        report = export_runs(spark, out, partition_values(mine_index, "run_time"), stations)
        if report is not None:
            overwrite_partitions(
                report.withColumn("batch_id", F.lit(batch_id).cast("long")),
                os.path.join(out, EXPORT_REPORTS_DIR), ["batch_id"],
            )

    return handle


def start_forecast_stream(
    spark: SparkSession,
    landing: str,
    stations: DataFrame,
    out: str,
    checkpoint: str,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Ingest ``forecast_fields`` files landing in ``landing``; exports go to ``out/exports``.

    ``stations`` is the cleaned station list (``station_table``) the
    exports are written for.
    """
    handler = forecast_batch_handler(out, stations)
    return start_file_stream(spark, landing, FORECAST_FIELDS, handler, checkpoint, "forecasts", settings)


def read_run_observations(spark: SparkSession, out: str) -> DataFrame:
    """Observation rows of every exported run, as last exported."""
    return read_table(spark, os.path.join(out, OBSERVATIONS_DIR), RUN_OBSERVATIONS).select(
        *RUN_OBSERVATIONS.fieldNames()
    )
