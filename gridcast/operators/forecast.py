"""Decoded forecast fields: selection, assembly, completeness and conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions import (
    half_even,
    kelvin_to_fahrenheit,
    nan_to_null,
    signed_longitude,
    station_id,
    truncate,
    wind_direction_deg,
    wind_speed_mph,
)
from gridcast.schemas import OBS_MEASURES

# The seven messages the exports use: (variable, type of level, level).
SELECTED_MESSAGES = [
    ("t2m", "heightAboveGround", 2),
    ("d2m", "heightAboveGround", 2),
    ("u10", "heightAboveGround", 10),
    ("v10", "heightAboveGround", 10),
    ("u100", "heightAboveGround", 100),
    ("v100", "heightAboveGround", 100),
    ("tcc", "atmosphere", None),
]
VARIABLES = [v for v, _t, _l in SELECTED_MESSAGES]

# Delivery schedule: hourly to 120 h, then every third hour to 384 h.
FIRST_LEAD, HOURLY_UNTIL, LAST_LEAD, LATER_STEP = 0, 120, 384, 3
SCHEDULED_LEADS = [h for h in range(FIRST_LEAD, LAST_LEAD + 1) if h <= HOURLY_UNTIL or h % LATER_STEP == 0]

POINT = ["latitude", "longitude"]
RUN_LEAD_POINT = ["run_time", "lead_hours", "latitude", "longitude"]

RUN_PREFIX = "Forecast_NorthAmerica_Run"


def on_schedule(lead: Column) -> Column:
    return lead.between(FIRST_LEAD, LAST_LEAD) & ((lead <= HOURLY_UNTIL) | (lead % LATER_STEP == 0))


def is_selected_message() -> Column:
    cond = F.lit(False)
    for v, tol, level in SELECTED_MESSAGES:
        m = (F.col("variable") == v) & (F.col("type_of_level") == tol)
        if level is not None:
            m = m & (F.col("level") == level)
        cond = cond | m
    return cond & (F.col("step_type") == "instant")


def select_forecast_fields(fields: DataFrame) -> DataFrame:
    """Only the messages and lead hours the exports use; repeated rows stay."""
    return fields.where(is_selected_message() & on_schedule(F.col("lead_hours")))


def field_label(variable: Column, lead: Column) -> Column:
    return F.concat(variable, F.lit("_"), F.lpad(lead.cast("string"), 3, "0"))


def expected_field_labels() -> list[str]:
    """All 7 x 209 field labels of a complete run, e.g. 'u100_243'."""
    return sorted(f"{v}_{h:03d}" for v in VARIABLES for h in SCHEDULED_LEADS)


def newest_value_order() -> Column:
    """Newest arrival first; equal arrivals prefer the greatest value."""
    return F.struct("ingested_at", "value")


def assemble_forecast_fields(selected: DataFrame) -> DataFrame:
    """The seven variables side by side per run, lead and point, from the newest arrival.

    One aggregate per (run, lead, point) with a conditional ``max_by`` per
    variable: one shuffle instead of six joins. Only points with a ``t2m``
    message are kept.
    """
    aggs = []
    for v in VARIABLES:
        is_v = F.col("variable") == v
        aggs.append(F.max_by(F.col("value"), F.when(is_v, newest_value_order())).alias(v))
    aggs.append(F.max(F.when(F.col("variable") == "t2m", F.col("valid_time"))).alias("valid_time"))
    aggs.append(F.max((F.col("variable") == "t2m").cast("int")).alias("_has_t2m"))
    wide = selected.groupBy(*RUN_LEAD_POINT).agg(*aggs)
    return wide.where(F.col("_has_t2m") == 1).select(*RUN_LEAD_POINT[:2], "valid_time", *POINT, *VARIABLES)


def forecast_observations(assembled: DataFrame) -> DataFrame:
    """Per-station observation rows of every run and scheduled lead.

    Temperatures, 10 m wind and direction are rounded half to even; 100 m
    wind and cloud (already percent) are truncated; forecasts carry no
    irradiance.
    """
    c = {v: nan_to_null(F.col(v)) for v in VARIABLES}
    lon = signed_longitude(F.col("longitude"))
    return assembled.select(
        "run_time", F.col("valid_time").alias("time"),
        station_id(F.col("latitude"), lon).alias("station_id"),
        half_even(kelvin_to_fahrenheit(c["d2m"])).alias("dew_point_f"),
        half_even(kelvin_to_fahrenheit(c["t2m"])).alias("temp_f"),
        F.lit(None).cast("int").alias("global_irradiance_wm2"),
        truncate(c["tcc"]).alias("cloud_cover_pct"),
        F.lit(None).cast("int").alias("direct_irradiance_wm2"),
        half_even(wind_speed_mph(c["u10"], c["v10"])).alias("wind_speed_mph"),
        half_even(wind_direction_deg(c["u10"], c["v10"])).alias("wind_direction_deg"),
        truncate(wind_speed_mph(c["u100"], c["v100"])).alias("wind_speed_100m_mph"),
    ).select("run_time", "time", "station_id", *OBS_MEASURES)


def run_completeness(selected: DataFrame) -> DataFrame:
    """Per run: fields present, sorted missing labels, completeness and last arrival."""
    fields = selected.groupBy("run_time", "variable", "lead_hours").agg(F.max("ingested_at").alias("_last"))
    per_run = fields.groupBy("run_time").agg(
        F.collect_set(field_label(F.col("variable"), F.col("lead_hours"))).alias("_present"),
        F.max("_last").alias("last_arrival"),
    )
    expected = F.lit(expected_field_labels())
    missing = F.array_sort(F.array_except(expected, F.col("_present")))
    return per_run.select(
        "run_time", F.size("_present").cast("int").alias("present"), missing.alias("missing"),
        (F.size(missing) == 0).alias("complete"), "last_arrival",
    )


def forecast_run_completeness(fields: DataFrame) -> DataFrame:
    """Completeness of every run in the table, also runs with no selected rows."""
    runs = fields.select("run_time").distinct()
    comp = run_completeness(select_forecast_fields(fields))
    out = runs.join(comp, "run_time", "left")
    return out.select(
        "run_time",
        F.coalesce("present", F.lit(0)).alias("present"),
        F.coalesce("missing", F.lit(expected_field_labels())).alias("missing"),
        F.coalesce("complete", F.lit(False)).alias("complete"),
        "last_arrival",
    )


def late_forecast_fields(selected: DataFrame, cycle_hours: int = 6) -> DataFrame:
    """Fields that first arrived after the next run had started arriving."""
    arrivals = selected.groupBy("run_time", "variable", "lead_hours").agg(F.min("ingested_at").alias("arrival"))
    starts = selected.groupBy("run_time").agg(F.min("ingested_at").alias("_next_start")).withColumnRenamed(
        "run_time", "_next_run"
    )
    joined = arrivals.join(
        starts, F.col("_next_run") == F.col("run_time") + F.expr(f"INTERVAL {cycle_hours} HOURS"), "inner"
    )
    return joined.where(F.col("arrival") > F.col("_next_start")).select(
        "run_time", "variable", "lead_hours", "arrival",
        (F.unix_seconds("arrival") - F.unix_seconds("run_time")).alias("delay_seconds"),
    )


FIELD = ["run_time", "variable", "type_of_level", "level", "step_type", "lead_hours"]


def forecast_field_revisions(fields: DataFrame) -> DataFrame:
    """Fields delivered more than once, and whether a later delivery changed a value."""
    v = F.col("value")
    per_point = fields.groupBy(*FIELD, *POINT).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("ingested_at").alias("_arrivals"),
        F.count(v).alias("_nonnull"), F.min(v).alias("_lo"), F.max(v).alias("_hi"),
    )
    per_point = per_point.withColumn(
        "_changed",
        ((F.col("_nonnull") > 0) & (F.col("_nonnull") < F.col("_rows"))) | (F.col("_lo") != F.col("_hi")),
    ).withColumn("_repeated", F.col("_rows") > F.col("_arrivals"))
    per_field = per_point.groupBy(*FIELD).agg(
        F.sum("_rows").alias("rows"), F.max("_changed").alias("changed"), F.max("_repeated").alias("_repeated")
    )
    deliveries = fields.select(*FIELD, "ingested_at").distinct().groupBy(*FIELD).agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    out = per_field.join(deliveries, FIELD)
    return out.where((F.col("deliveries") > 1) | F.col("_repeated")).select(
        *FIELD, "deliveries", "rows", F.coalesce("changed", F.lit(False)).alias("changed")
    )


def run_name(run_time: Column) -> Column:
    """Export name of a run, from its time in UTC: Forecast_NorthAmerica_Run2024-07-30T00Z."""
    return F.concat(F.lit(RUN_PREFIX), F.date_format(run_time, "yyyy-MM-dd'T'HH'Z'"))


def forecast_run_labels(selected: DataFrame) -> DataFrame:
    """Export, staging and field-file names of every selected run, variable and lead."""
    keys = selected.select("run_time", "variable", "lead_hours").distinct()
    lead3 = F.lpad(F.col("lead_hours").cast("string"), 3, "0")
    return keys.select(
        "run_time", "variable", "lead_hours",
        run_name(F.col("run_time")).alias("run_name"),
        F.concat(F.date_format("run_time", "yyyyMMddHH"), F.lit("_"), lead3).alias("field_label"),
        F.concat(F.col("variable"), F.lit("_"), lead3, F.lit(".csv")).alias("file_name"),
    )


def off_schedule_leads(fields: DataFrame) -> DataFrame:
    """Rows at lead hours outside the delivery schedule, per run and lead."""
    return fields.where(~on_schedule(F.col("lead_hours"))).groupBy("run_time", "lead_hours").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("variable").alias("variables")
    )


def forecast_station_alignment(selected: DataFrame, table: DataFrame) -> DataFrame:
    """Per run: forecast points, how many match a listed station, and listed stations not covered."""
    points = selected.select(
        "run_time", station_id(F.col("latitude"), signed_longitude(F.col("longitude"))).alias("station_id")
    ).distinct()
    listed = table.select("station_id").distinct().withColumn("_listed", F.lit(1))
    n_listed = table.select("station_id").distinct().agg(F.count(F.lit(1))).scalar()
    flagged = points.join(listed, "station_id", "left")
    per_run = flagged.groupBy("run_time").agg(
        F.count(F.lit(1)).alias("points"), F.count("_listed").alias("matched")
    )
    return per_run.select(
        "run_time", "points", "matched", (F.col("points") - F.col("matched")).alias("unmatched_points"),
        (n_listed - F.col("matched")).alias("uncovered_stations"),
    )


# Measures scored against the reanalysis; forecasts carry no irradiance.
SCORED_MEASURES = ["temp_f", "dew_point_f", "wind_speed_mph", "wind_speed_100m_mph", "cloud_cover_pct"]


def forecast_vs_reanalysis(forecast_obs: DataFrame, reanalysis_obs: DataFrame) -> DataFrame:
    """Bias and mean absolute error of forecasts against the reanalysis, per lead hour and measure.

    Pairs are equal (time, station_id). One aggregate per lead hour carries
    count, sum of differences and sum of absolute differences of every
    measure, so the pairs are shuffled once and partially aggregated before
    the shuffle; the five measures are unpivoted only afterwards.
    """
    f = forecast_obs.select(
        "time", "station_id",
        ((F.unix_seconds("time") - F.unix_seconds("run_time")) / 3600).cast("int").alias("lead_hours"),
        *[F.col(m).alias(f"f_{m}") for m in SCORED_MEASURES],
    )
    r = reanalysis_obs.select("time", "station_id", *[F.col(m).alias(f"r_{m}") for m in SCORED_MEASURES])
    pairs = f.join(r, ["time", "station_id"])
    aggs = []
    for m in SCORED_MEASURES:
        d = (F.col(f"f_{m}") - F.col(f"r_{m}")).cast("double")
        aggs += [F.count(d).alias(f"n_{m}"), F.sum(d).alias(f"s_{m}"), F.sum(F.abs(d)).alias(f"a_{m}")]
    per_lead = pairs.groupBy("lead_hours").agg(*aggs)
    long = per_lead.select(
        "lead_hours",
        F.explode(F.array(*[
            F.struct(
                F.lit(m).alias("measure"), F.col(f"n_{m}").alias("pairs"),
                (F.col(f"s_{m}") / F.col(f"n_{m}")).alias("bias"), (F.col(f"a_{m}") / F.col(f"n_{m}")).alias("mae"),
            )
            for m in SCORED_MEASURES
        ])).alias("v"),
    ).select("lead_hours", "v.*")
    return long.where(F.col("pairs") > 0)


STAGE_KEYS = ["run_time", "variable", "lead_hours"]


# Fields written per task when staging: a task writing one file per field
# slows down faster than linearly with its file count.
FIELDS_PER_TASK = 16


def stage_fields(selected: DataFrame, table_path: str) -> None:
    """Write selected fields to a table partitioned by run, variable and lead.

    Dynamic partition overwrite replaces only the partitions present in
    ``selected``, so writing the same rows again leaves the same table. Rows
    are hash-partitioned on the partition keys first, so each partition
    folder receives one file; the number of write tasks follows the number
    of fields (a small distinct count), about ``FIELDS_PER_TASK`` each.
    """
    spark = selected.sparkSession
    fields = selected.select(*STAGE_KEYS).distinct().count()
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(floor, -(-fields // FIELDS_PER_TASK))
    (
        selected.repartition(tasks, *STAGE_KEYS)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*STAGE_KEYS).parquet(table_path)
    )


def read_staged(spark, table_path: str) -> DataFrame:
    """The staging table with its declared column types."""
    from gridcast.schemas import FORECAST_FIELDS

    return spark.read.schema(FORECAST_FIELDS).parquet(table_path)


def staged_partitions(staged: DataFrame) -> DataFrame:
    """Rows and distinct points of each staged partition."""
    return staged.groupBy(*STAGE_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(*POINT).alias("points")
    )


def continue_with_forecasts(reanalysis: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One row per time and station: the reanalysis row, or else that of the latest run.

    Rows are taken whole, so a missing measure is never filled from another
    source. Older runs fall away before the shuffle, by partial aggregation.
    """
    row = ["source", "run_time", *OBS_MEASURES]
    both = reanalysis.withColumn("source", F.lit("reanalysis")).withColumn("run_time", F.lit(None).cast("timestamp")).unionByName(
        forecasts.withColumn("source", F.lit("forecast")), allowMissingColumns=True)
    # "reanalysis" sorts after "forecast", so it wins whatever the run.
    best = both.groupBy("time", "station_id").agg(F.max_by(F.struct(*row), F.struct("source", "run_time")).alias("row"))
    return best.select("time", "station_id", "row.*")
