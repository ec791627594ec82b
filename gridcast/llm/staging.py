"""Intermediate tables in the session's shared folder, and settings for Arrow steps."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from gridcast.session import checkpoint_root, ship_package

#: Most bytes of text that one Arrow batch carries to a Python worker.
BATCH_BYTES = 8 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Make the package importable on executors and bound Arrow batches by bytes.

    A batch limited only by its number of rows can hold gigabytes when the
    texts are long.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def shared_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses; nothing is created."""
    root = re.sub("^/+", "/", checkpoint_root(spark))
    return f"{root}/corpus/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    The lineage ends there, so a lost executor costs only the tasks that were
    running, and the planner knows the table's real size.
    """
    spark = df.sparkSession
    path = shared_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
