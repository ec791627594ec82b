"""Jobs over the archive listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import catalog as C
from gridcast.sources.tables import read_archive_files


def grid_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The archive listing as one row per file: folder, stem, extension and the month its name encodes."""
    return C.grid_catalog(read_archive_files(spark, base))


def missing_periods(spark: SparkSession, base: str) -> DataFrame:
    """Months of the 1940-2023 calendar that lack a grid input, a CSV output or a PWW output."""
    return C.missing_periods(read_archive_files(spark, base))


def pending_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Grid input files with no CSV output yet, for an incremental conversion run."""
    return C.pending_conversions(read_archive_files(spark, base))


def match_periods(spark: SparkSession, base: str) -> DataFrame:
    """Every month from the earliest to the latest dated input, with its input files; gaps stay as rows."""
    return C.match_periods(read_archive_files(spark, base))


def failed_downloads(spark: SparkSession, base: str) -> DataFrame:
    """Grid input files that are empty or whose name encodes no usable month."""
    return C.failed_downloads(read_archive_files(spark, base))


def yearly_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Monthly CSV outputs grouped into an ordered list of files per calendar year."""
    return C.yearly_manifest(read_archive_files(spark, base))


def yearly_archive_inventory(spark: SparkSession, base: str) -> DataFrame:
    """What the archive holds per folder and year: files, empty files, bytes and the last change."""
    return C.yearly_inventory(read_archive_files(spark, base))
