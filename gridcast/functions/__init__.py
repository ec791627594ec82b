"""Column expressions used across the jobs. All run inside the JVM."""

from gridcast.functions.keys import fixed_two_decimals, signed_longitude, station_id
from gridcast.functions.periods import file_parts, month_start, period_from_name, second_period_from_name
from gridcast.functions.times import from_iso_utc, serial_day, to_iso_utc, us_time_to_iso_hour
from gridcast.functions.units import (
    cloud_cover_pct,
    geopotential_height_m,
    half_even,
    irradiance_wm2,
    kelvin_to_fahrenheit,
    nan_to_null,
    recovered_cloud_fraction,
    truncate,
    wind_direction_deg,
    wind_speed_mph,
)

__all__ = [
     "cloud_cover_pct", "file_parts", "fixed_two_decimals",
    "from_iso_utc", "geopotential_height_m", "half_even", "irradiance_wm2", "kelvin_to_fahrenheit",
    "month_start", "nan_to_null", "period_from_name", "recovered_cloud_fraction", "second_period_from_name",
    "serial_day", "signed_longitude", "station_id", "to_iso_utc", "truncate", "us_time_to_iso_hour",
    "wind_direction_deg", "wind_speed_mph",
]
