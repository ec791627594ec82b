"""Unit conversions from raw grid and forecast fields to whole-unit measures.

Each conversion keeps one fixed order of operations (for temperature:
subtract 273.15, multiply by 9, divide by 5, add 32) so that values near a
rounding boundary always fall the same way and match files converted
earlier; do not fold the constants by hand.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metres per second to miles per hour.
MPS_TO_MPH = 2.23694
# Standard gravity, geopotential (m^2/s^2) to metres.
GRAVITY = 9.81


def nan_to_null(c: Column) -> Column:
    """NaN (a decoder fill value) becomes NULL; everything else is kept."""
    return F.nanvl(c, F.lit(None).cast("double"))


def half_even(c: Column, to: str = "int") -> Column:
    """Round to a whole number, ties to even, as an INT or a DOUBLE."""
    return F.rint(c).cast(to)


def truncate(c: Column, to: str = "int") -> Column:
    """Truncate toward zero, as an INT or a DOUBLE; infinite doubles stay."""
    return c.cast("int") if to == "int" else c - F.nanvl(c % 1, F.lit(0.0))


def kelvin_to_fahrenheit(k: Column) -> Column:
    return (k - 273.15) * 9 / 5 + 32


def wind_speed_mph(u: Column, v: Column) -> Column:
    """Vector length of (u, v) in m/s, in mph."""
    return F.sqrt(u * u + v * v) * MPS_TO_MPH


def wind_direction_deg(u: Column, v: Column) -> Column:
    """Direction the wind blows from, 0..360; calm (0, 0) gives 180."""
    return F.atan2(u, v) * 180 / math.pi + 180


def recovered_cloud_fraction(tcc: Column, hcc: Column, mcc: Column, lcc: Column) -> Column:
    """Total cloud, or the mean of the three layers where it is missing."""
    return F.coalesce(tcc, (hcc + mcc + lcc) / 3)


def cloud_cover_pct(fraction: Column) -> Column:
    return fraction * 100


def irradiance_wm2(joules: Column, seconds: float = 3600.0) -> Column:
    """Energy accumulated over ``seconds`` (J/m^2) to mean power (W/m^2)."""
    return joules / seconds


def geopotential_height_m(z: Column) -> Column:
    return z / GRAVITY
