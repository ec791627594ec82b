"""Observation CSV lines landing as files, into the typed observation table with quarantine.

Each landing file holds the lines of whole CSV files (``obs_lines`` rows), so
every CSV file is complete inside one batch and restoring blank times from
the line above needs nothing outside the batch. The typed rows and the
quarantined lines are written partitioned by CSV file name: replaying a
batch, or receiving a file again, replaces that file's rows instead of adding
them a second time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridcast.operators.obs_lines import ingest_observations
from gridcast.schemas import OBS_LINES, OBS_MEASURES
from gridcast.streaming.common import StreamSettings, overwrite_partitions, read_table, start_file_stream

OBSERVATIONS_DIR, QUARANTINE_DIR = "observations", "quarantine"

TYPED = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("time", T.TimestampType()), T.StructField("station_id", T.StringType()),
    *[T.StructField(m, T.IntegerType()) for m in OBS_MEASURES],
])
QUARANTINED = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("utc_iso", T.StringType()), T.StructField("time_text", T.StringType()),
    T.StructField("who_am_i", T.StringType()), T.StructField("reason", T.StringType()),
])


def observation_batch_handler(out: str):
    """``foreachBatch`` function: type one batch of whole files and replace their partitions."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = ingest_observations(batch)
        overwrite_partitions(good, os.path.join(out, OBSERVATIONS_DIR), ["file_name"])
        overwrite_partitions(bad, os.path.join(out, QUARANTINE_DIR), ["file_name"])

    return handle


def start_observation_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, settings: StreamSettings = StreamSettings()
) -> StreamingQuery:
    """Ingest ``obs_lines`` files landing in ``landing`` into ``out/observations`` and ``out/quarantine``."""
    return start_file_stream(
        spark, landing, OBS_LINES, observation_batch_handler(out), checkpoint, "observation_csv", settings
    )


def read_observations(spark: SparkSession, out: str) -> DataFrame:
    """The typed observation table the stream maintains, in its column order."""
    return read_table(spark, os.path.join(out, OBSERVATIONS_DIR), TYPED).select(*TYPED.fieldNames())


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_table(spark, os.path.join(out, QUARANTINE_DIR), QUARANTINED).select(*QUARANTINED.fieldNames())
