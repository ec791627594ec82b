"""The nearest of many points on the sphere, without comparing all pairs.

The points are sorted into tiles, and tiles into coarser ones. A search goes down
from the coarsest. At each level it measures the way to one known point of
every tile it still looks at, and drops the tiles that lie farther off as a whole than the
best of these. A few tiles are left at the end, and only their points are
compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.grid import CELL

EARTH_RADIUS_M = 6_371_000.0
#: Tile sizes in degrees. The sphere has room for 131,072 of the finest, so a table of tiles never outgrows a broadcast.
TILE_DEGREES = (45.0, 11.25, 2.8125, 0.703125)
#: Distances are compared in whole metres, so points up to this much farther can still tie.
TIE_M = 1.0


def great_circle_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres between two points given in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def _tile(degrees: float) -> Column:
    """Row and column of the tile that a cell lies in, as one number."""
    row = F.least(F.floor((F.col("latitude") + 90) / degrees), F.lit(round(180 / degrees) - 1))
    return row * 1024 + F.floor(F.pmod(F.col("longitude") + 180, F.lit(360.0)) / degrees)


def nearest_cells(points: DataFrame, cells: DataFrame, key: str = "station_id") -> DataFrame:
    """The nearest of ``cells`` for every one of ``points``, however far.

    ``points`` has a unique ``key`` and coordinates, ``cells`` distinct
    coordinates; ``cells`` is read several times and should be a stored table.
    Returns key, ``latitude`` and ``longitude`` of the cell, and ``distance_m``
    in whole metres. Of equally near cells the northernmost wins, then the
    westernmost. Without cells there are no rows.
    """
    search = points.select(key, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")).repartition(key)
    search = search.withColumn("_tile", F.lit(0).cast("long"))
    here = F.col("_lat"), F.col("_lon")
    above = F.lit(0).cast("long")
    for degrees in TILE_DEGREES:
        tiles = cells.groupBy(above.alias("_above"), _tile(degrees).alias("_below")).agg(F.min(F.struct(*CELL)).alias("_one"))
        middle = [(F.floor(F.col("_below") / 1024) + 0.5) * degrees - 90, (F.col("_below") % 1024 + 0.5) * degrees - 180]
        # No point of a tile is farther from its middle than half the diagonal of a flat tile.
        reach = EARTH_RADIUS_M * math.radians(degrees) * math.sqrt(0.5)
        known = F.min(great_circle_m(*here, F.col("_one.latitude"), F.col("_one.longitude"))).over(Window.partitionBy(key))
        search = (
            search.join(F.broadcast(tiles), F.col("_tile") == F.col("_above"))
            .withColumn("_known", known).where(great_circle_m(*here, *middle) - reach <= F.col("_known") + TIE_M)
            .select(key, "_lat", "_lon", F.col("_below").alias("_tile")))
        above = _tile(degrees)
    inside = cells.select(*CELL, _tile(TILE_DEGREES[-1]).alias("_tile"))
    distance = F.round(great_circle_m(*here, *[F.col(c) for c in CELL])).cast("long")
    best = search.join(inside, "_tile").groupBy(key).agg(
        F.min(F.struct(distance.alias("distance_m"), (-F.col("latitude")).alias("south"), "longitude")).alias("_best"))
    return best.select(key, (-F.col("_best.south")).alias("latitude"), "_best.longitude", "_best.distance_m")
