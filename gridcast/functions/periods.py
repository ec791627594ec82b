"""Periods encoded in file names, and the names of output partitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A year 1000..3999 immediately followed by a month 01..12.
YEAR_MONTH = r"([1-3][0-9]{3})(0[1-9]|1[0-2])"


def file_parts(path: Column) -> dict:
    """folder, name, stem and extension of a path, split at the last '/' and '.'."""
    has_slash = F.instr(path, "/") > 0
    folder = F.when(has_slash, F.regexp_extract(path, r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))
    name = F.when(has_slash, F.regexp_extract(path, r"([^/]*)$", 1)).otherwise(path)
    has_dot = F.instr(name, ".") > 0
    stem = F.when(has_dot, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
    extension = F.when(has_dot, F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))).otherwise(F.lit(""))
    return {"folder": folder, "name": name, "stem": stem, "extension": extension}


def _nth_period(name: Column, n: int) -> Column:
    matches = F.regexp_extract_all(name, F.lit(YEAR_MONTH), 0)
    ym = F.element_at(matches, n)
    return F.when(
        F.size(matches) >= n,
        F.make_date(F.substring(ym, 1, 4).cast("int"), F.substring(ym, 5, 2).cast("int"), F.lit(1)),
    )


def period_from_name(name: Column) -> Column:
    """First day of the leftmost year-month in a file name; NULL if none."""
    return _nth_period(name, 1)


def second_period_from_name(name: Column) -> Column:
    """First day of the second year-month in a name, as in batch files ``200801_200803``."""
    return _nth_period(name, 2)


def month_start(ts: Column) -> Column:
    """The first day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(ts), "month")


def month_label(d: Column) -> Column:
    """``YYYYMM`` of a date."""
    return F.date_format(d, "yyyyMM")
