"""Read the archive's Parquet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridcast import schemas
from gridcast.session import configure


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` under folder ``base``, read with its declared schema."""
    configure(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def read_grid(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "grid_hours")


def read_stations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stations")


def read_forecast_fields(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "forecast_fields")


def read_obs_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "obs_lines")


def read_archive_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "archive_files")
