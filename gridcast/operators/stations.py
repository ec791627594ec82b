"""The station list: keys, labels, extent and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import ascii_label, station_id


def station_table(stations: DataFrame) -> DataFrame:
    """One cleaned row per station key.

    The key is derived from the coordinates (any stored key is ignored),
    elevations are truncated toward zero, NULL labels become ''. Points
    listed twice keep the row with the lowest ``station_row``.
    """
    keyed = stations.select(
        station_id(F.col("latitude"), F.col("longitude")).alias("station_id"),
        "station_row", "latitude", "longitude",
        F.col("elevation_m").cast("int").alias("elevation_m"),
        F.coalesce("region", F.lit("")).alias("region"),
        F.coalesce("country2", F.lit("")).alias("country2"),
    )
    first = keyed.groupBy("station_id").agg(
        F.min_by(
            F.struct("station_row", "latitude", "longitude", "elevation_m", "region", "country2"),
            F.col("station_row"),
        ).alias("s")
    )
    return first.select("station_id", "s.*")


def station_extent(table: DataFrame) -> DataFrame:
    """Station count and the bounding box truncated toward zero to whole degrees."""
    def trunc(c):
        return F.col(c).cast("long").cast("double")

    return table.agg(
        F.count_distinct("station_id").alias("stations"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"),
    ).select(
        "stations",
        *[trunc(c).alias(c) for c in ("min_lat", "max_lat", "min_lon", "max_lon")],
    )


def station_labels(table: DataFrame) -> DataFrame:
    """NUL-terminated ASCII key, country and region labels per station."""
    return table.select(
        "station_id",
        ascii_label(F.col("station_id")).alias("key_label"),
        ascii_label(F.col("country2")).alias("country_label"),
        ascii_label(F.col("region")).alias("region_label"),
    )


# A stored key in longitude_latitude form, e.g. -130.00_58.00.
LON_LAT_FORM = r"^[+-]?[0-9]+(\.[0-9]+)?_[+-]?[0-9]+(\.[0-9]+)?$"
# A stored key in the derived form, '+...' ending with '/'.
KEY_FORM = r"^\+.*/$"


def station_key_check(stations: DataFrame) -> DataFrame:
    """Rows whose stored key differs from the key derived from their coordinates."""
    derived = stations.select(
        "station_row", "who_am_i", station_id(F.col("latitude"), F.col("longitude")).alias("station_id")
    )
    return derived.where(F.col("who_am_i").isNotNull() & (F.col("who_am_i") != F.col("station_id"))).select(
        "station_row", "who_am_i", "station_id",
        F.when(F.col("who_am_i").rlike(LON_LAT_FORM), "lon_lat")
        .when(F.col("who_am_i").rlike(KEY_FORM), "key")
        .otherwise("other").alias("form"),
    )


def station_record_length() -> F.Column:
    """Bytes of one station record: lat and lon doubles, int16 elevation, three labels with NUL."""
    return 21 + F.length("station_id") + F.length("country2") + F.length("region")
