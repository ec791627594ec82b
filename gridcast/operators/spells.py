"""Spells of hours in which a station has too little wind and sun to generate power."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import month_start

HOUR = 3_600_000_000  # in microseconds


def low_wind_and_sun_spells(observations: DataFrame, wind_mph: int = 7, sun_wm2: int = 100) -> DataFrame:
    """One row per longest series of low rows of a station, each one hour after the one before.

    A row is low if its 100 m wind and its global irradiance are both below
    their limits; a missing value makes it not low. Series are found within
    each station and month first. Only their ends and lengths are then put in
    order per station, to join what a month's end has cut, so a long archive
    never gathers a station's hours in one task.
    """
    low = observations.where(
        (F.col("wind_speed_100m_mph") < wind_mph) & (F.col("global_irradiance_wm2") < sun_wm2)
    ).select(
        "station_id", "time", month_start(F.col("time")).alias("month"),
        # Rows at different minutes are never whole hours apart.
        F.pmod(F.unix_micros("time"), F.lit(HOUR)).alias("minute"),
    )
    # Within a series, the time less an hour for each row before it stays the same.
    place = F.dense_rank().over(Window.partitionBy("station_id", "minute", "month").orderBy("time"))
    series = low.withColumn("origin", F.unix_micros("time") - HOUR * place)
    pieces = series.groupBy("station_id", "minute", "month", "origin").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.count(F.lit(1)).alias("hours"))

    in_order = Window.partitionBy("station_id", "minute").orderBy("first_time")
    gap = F.unix_micros("first_time") - F.unix_micros(F.lag("last_time").over(in_order))
    opens = F.when(gap == HOUR, 0).otherwise(1)
    spells = pieces.withColumn("opens", opens).withColumn("spell", F.sum("opens").over(in_order))
    return spells.groupBy("station_id", "minute", "spell").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("hours").alias("hours"),
    ).select("station_id", "first_time", "last_time", "hours")
