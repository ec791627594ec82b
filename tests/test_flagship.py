import datetime as dt
import math

from gridcast.functions import truncate
from gridcast.operators.observations import reanalysis_to_observations
from gridcast.schemas import GRID_HOURS, GRID_MEASURES
from pyspark.sql import functions as F


def test_raw_measures_stay_out_of_the_shuffles(spark):
    """Rows are converted before deliveries are compared, so only whole-unit measures are exchanged."""
    obs = reanalysis_to_observations(spark.createDataFrame([], GRID_HOURS).union(spark.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in GRID_HOURS])))
    plan = obs._jdf.queryExecution().optimizedPlan().toString()
    newest = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert len(newest) == 1 and "temp_f" in newest[0]
    assert not [m for m in GRID_MEASURES if f"{m}#" in newest[0]]


def test_replaced_values_may_be_out_of_range(spark):
    """A made-up delivery of unusable values does no harm once a later one replaced it."""
    hour = dt.datetime(2024, 7, 1)
    rows = [
        ("era5t_202407.nc", hour, 40.0, -100.0, *[1e30] * 13, dt.datetime(2024, 8, 1)),
        ("era5_202407.nc", hour, 40.0, -100.0, *[280.0] * 13, dt.datetime(2024, 9, 1)),
        ("era5_202407.nc", hour, 41.0, -100.0, *[None, math.nan] * 6, None, dt.datetime(2024, 9, 1)),
    ]
    got = {r.station_id: r for r in reanalysis_to_observations(spark.createDataFrame(rows, GRID_HOURS)).collect()}
    assert got["+40.00-100.00/"].temp_f == 44
    assert list(got["+41.00-100.00/"])[2:] == [None] * 8


def test_truncated_doubles_equal_truncated_integers(spark):
    values = [0.0, 0.3, -0.3, 0.9999999999999999, 1.0, -7.5, 2147483647.5, -2147483648.5, None]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select(
        truncate(F.col("x")), truncate(F.col("x"), "double").cast("int"), truncate(F.col("x"), "double"))
    assert all(i == j and i == d for i, j, d in rows.collect())
    top = spark.range(1).select(truncate(F.lit(math.inf), "double")).first()[0]
    assert top == math.inf
