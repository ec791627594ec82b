"""Time formats: ISO UTC text, serial days and month/day/year text."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
ISO_HOUR_FORMAT = "yyyy-MM-dd'T'HH:00:00.000'Z'"
US_TIME_FORMAT = "M/d/yyyy H:m"


def to_iso_utc(ts: Column) -> Column:
    """A timestamp as ``2023-11-02T00:00:00.000Z`` (session zone UTC)."""
    return F.date_format(ts, ISO_UTC_FORMAT)


def from_iso_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text; NULL where it does not parse."""
    return F.try_to_timestamp(text, F.lit(ISO_UTC_FORMAT))


def serial_day(ts: Column) -> Column:
    """Fractional days since 1899-12-31, plus 1 (spreadsheet serial dates).

    Whole days, then seconds of the day / 86400, then microseconds /
    86400e6, added in that order in doubles.
    """
    days = F.datediff(F.to_date(ts), F.lit("1899-12-31").cast("date")).cast("double")
    seconds = (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("double")
    micros = (F.unix_micros(ts) % 1000000).cast("double")
    return days + seconds / 86400.0 + micros / 86400e6 + 1


def us_time_to_iso_hour(text: Column) -> Column:
    """Parse ``M/d/yyyy H:m`` text, drop the minutes, format as an ISO UTC hour."""
    parsed = F.try_to_timestamp(text, F.lit(US_TIME_FORMAT))
    return F.date_format(F.date_trunc("hour", parsed), ISO_HOUR_FORMAT)


def utc_instant(value: dt.date) -> Column:
    """A timestamp literal for a date or naive datetime that means UTC, whatever zone the driver runs in."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc))
