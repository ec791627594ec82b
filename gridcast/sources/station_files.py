"""The station list read from its CSV file into the ``stations`` table layout.

The file has a header with ``Latitude``, ``Longitude``, ``ElevationMeters``,
``Region`` and ``Country2`` (a ``WhoAmI`` column, when present, is kept as
the stored key). Columns are selected by name, every value read as text
first. ``station_row`` is the 0-based position of the row in file order
(files in path order), numbered with the distributed ranking used for
observation lines, so a long list is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.ordering import ordinal
from gridcast.schemas import STATIONS
from gridcast.session import configure

# Station CSV header names and the stations column each fills.
STATION_COLUMNS = {
    "Latitude": "latitude", "Longitude": "longitude", "ElevationMeters": "elevation_m",
    "Region": "region", "Country2": "country2", "WhoAmI": "who_am_i",
}
REQUIRED = ["Latitude", "Longitude"]


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Station CSV file(s) at ``path`` as rows of the ``stations`` table."""
    configure(spark)
    raw = spark.read.option("header", "true").option("inferSchema", "false").option("escape", '"').csv(path)
    missing = [c for c in REQUIRED if c not in raw.columns]
    if missing:
        raise ValueError(f"{path}: station file lacks {', '.join(missing)}")
    cols = [
        (F.col(f"`{h}`") if h in raw.columns else F.lit(None).cast("string")).alias(c)
        for h, c in STATION_COLUMNS.items()
    ]
    ordered = raw.select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_in_split"), *cols,
    )
    numbered = ordinal(ordered, ["_file", "_block", "_in_split"], name="_position")
    numbers = {"latitude", "longitude", "elevation_m"}
    return numbered.select(
        (F.col("_position") - 1).alias("station_row"),
        *[
            (F.trim(F.col(f.name)).try_cast("double") if f.name in numbers else F.col(f.name)).alias(f.name)
            for f in STATIONS.fields if f.name != "station_row"
        ],
    ).select(*[F.col(f.name).cast(f.dataType) for f in STATIONS.fields])
