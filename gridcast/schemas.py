"""Declared schemas of the tables the jobs read and write.

Schemas are declared, never inferred: a reader that infers types from the
data can change the result of a job when the data changes.
"""

from pyspark.sql import types as T

_S, _D, _TS, _I, _L = T.StringType(), T.DoubleType(), T.TimestampType(), T.IntegerType(), T.LongType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The thirteen measure columns of the reanalysis grid, in table order.
GRID_MEASURES = ["t2m", "d2m", "u10", "v10", "u100", "v100", "tcc", "hcc", "mcc", "lcc", "ssrd", "fdir", "z"]

GRID_HOURS = _struct(
    ("source_file", _S), ("time", _TS), ("latitude", _D), ("longitude", _D),
    *[(m, _D) for m in GRID_MEASURES],
    ("ingested_at", _TS),
)

STATIONS = _struct(
    ("station_row", _L), ("latitude", _D), ("longitude", _D), ("elevation_m", _D),
    ("region", _S), ("country2", _S), ("who_am_i", _S),
)

FORECAST_FIELDS = _struct(
    ("run_time", _TS), ("lead_hours", _I), ("valid_time", _TS), ("latitude", _D), ("longitude", _D),
    ("variable", _S), ("type_of_level", _S), ("level", _I), ("step_type", _S), ("value", _D),
    ("ingested_at", _TS),
)

# Measure columns of a raw observation CSV line, as stored in obs_lines.
OBS_LINE_MEASURES = ["dew_point_f", "temp_f", "ghi_wm2", "dni_wm2", "cloud_pct", "wind_mph", "wind100_mph", "wind_dir_deg"]

OBS_LINES = _struct(
    ("file_name", _S), ("line_no", _L), ("row_index", _S), ("utc_iso", _S), ("who_am_i", _S),
    *[(m, _S) for m in OBS_LINE_MEASURES],
)

ARCHIVE_FILES = _struct(("path", _S), ("size_bytes", _L), ("modified_at", _TS))

# The eight integer measures of the observation table, in CSV column order.
OBS_MEASURES = [
    "dew_point_f", "temp_f", "global_irradiance_wm2", "cloud_cover_pct",
    "direct_irradiance_wm2", "wind_speed_mph", "wind_direction_deg", "wind_speed_100m_mph",
]

OBSERVATIONS = _struct(("time", _TS), ("station_id", _S), *[(m, _I) for m in OBS_MEASURES])

# Observation CSV header names, in column order (first the time, then the key).
CSV_HEADER = [
    "UTCISO8601", "WhoAmI", "DewPointF", "tempF", "GlobalHorizontalIrradianceWM2", "CloudCoverPerc",
    "DirectHorizontalIrradianceWM2", "WindSpeedmph", "WindDirection", "WindSpeed100mph",
]

# Which obs_lines text column feeds which observation measure.
OBS_LINE_TO_MEASURE = {
    "dew_point_f": "dew_point_f",
    "temp_f": "temp_f",
    "ghi_wm2": "global_irradiance_wm2",
    "cloud_pct": "cloud_cover_pct",
    "dni_wm2": "direct_irradiance_wm2",
    "wind_mph": "wind_speed_mph",
    "wind_dir_deg": "wind_direction_deg",
    "wind100_mph": "wind_speed_100m_mph",
}

TABLES = {
    "grid_hours": GRID_HOURS,
    "stations": STATIONS,
    "forecast_fields": FORECAST_FIELDS,
    "obs_lines": OBS_LINES,
    "archive_files": ARCHIVE_FILES,
}
