"""Shared plumbing of the streaming jobs: file source, trigger and partition writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridcast.session import configure
from gridcast.sources.files import exists


@dataclass(frozen=True)
class StreamSettings:
    """How a stream is triggered.

    ``available_now`` processes everything that has landed, in as many
    batches as ``max_files_per_trigger`` allows, then stops; run it again
    (from the same checkpoint) to pick up what landed since. Otherwise the
    stream runs continuously, starting a batch every ``processing_time``.
    """

    available_now: bool = True
    processing_time: str = "1 minute"
    max_files_per_trigger: int | None = None


def start_file_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    settings: StreamSettings = StreamSettings(),
    source_format: str = "parquet",
) -> StreamingQuery:
    """Start a ``foreachBatch`` stream over the files landing in ``landing``.

    The checkpoint records which files each batch holds before the batch
    runs, so after a stop the same files are replayed under the same batch
    id and no file is ever split across batches or read twice.
    """
    configure(spark)
    reader = spark.readStream.schema(schema).format(source_format)
    if settings.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", settings.max_files_per_trigger)
    writer = (
        reader.load(landing).writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    if settings.available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=settings.processing_time)
    return writer.start()


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace exactly the partitions of ``path`` that ``df`` holds rows for.

    Rows are gathered by the partition keys first, so a partition is written
    as few files; one too large for a task is split over several.
    """
    (
        df.hint("rebalance", *[F.col(c) for c in by]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by).parquet(path)
    )


def partition_values(df: DataFrame, column: str) -> list:
    """Distinct values of a low-cardinality key (months, runs) of a batch, sorted."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A partitioned Parquet table with declared types, also for its partition columns.

    An output that does not exist yet (no batch has written it) reads as an
    empty table.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
