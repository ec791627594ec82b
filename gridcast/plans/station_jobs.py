"""Jobs over the station list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import stations as S
from gridcast.sources.tables import read_stations


def station_table(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned station list: derived key, blank labels filled, truncated elevation, one row per key."""
    return S.station_table(read_stations(spark, base))


def station_extent(spark: SparkSession, base: str) -> DataFrame:
    """Station count and bounding box in whole degrees, as written in a PWW header."""
    return S.station_extent(S.station_table(read_stations(spark, base)))


def station_labels_ascii(spark: SparkSession, base: str) -> DataFrame:
    """Key, country and region of every station as the NUL-terminated ASCII labels of a PWW file."""
    return S.station_labels(S.station_table(read_stations(spark, base)))


def station_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Stations whose stored key disagrees with the key derived from their coordinates."""
    return S.station_key_check(read_stations(spark, base))
