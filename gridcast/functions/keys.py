"""Station keys derived from coordinates.

A key is ``'+' + latitude + longitude + '/'``, each number printed with two
decimals and zero-padded to width 5 (latitude) or 6 (longitude), one more
when negative, e.g. ``+24.00-060.00/``. Keys set the byte order of binary
exports, so they must be reproduced exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2**27 + 1, for an exact product error below.
_SPLIT = 134217729.0


def _cents(ax: Column) -> Column:
    """round(ax * 100) as an integer, ties to even, decided on the exact binary value.

    ``ax * 100`` in floating point can land exactly on a .5 tie that the
    true product does not sit on (or miss one it does). Dekker's product
    gives the rounding error of the multiplication exactly, which breaks
    such ties the way correctly rounded decimal printing does.
    """
    p = ax * 100.0
    c = ax * _SPLIT
    hi = c - (c - ax)
    lo = ax - hi
    err = (hi * 100.0 - p) + lo * 100.0
    fl = F.floor(p).cast("double")
    tie = (p - fl) == 0.5
    rounded = (
        F.when(tie & (err > 0), fl + 1.0)
        .when(tie & (err < 0), fl)
        .otherwise(F.rint(p))
    )
    return rounded.cast("long")


def fixed_two_decimals(x: Column, width: int) -> Column:
    """``x`` with two decimals, zero-padded after the sign to ``width`` digits and point.

    Negative values get a leading '-' on top of the width. Values needing
    more room are never cut.
    """
    n = _cents(F.abs(x))
    digits = F.concat((n / 100).cast("long").cast("string"), F.lit("."), F.lpad((n % 100).cast("string"), 2, "0"))
    padded = F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0"))
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), padded)
    )


def station_id(latitude: Column, longitude: Column) -> Column:
    """The station key of a point, e.g. ``+24.00-060.00/``."""
    return F.concat(F.lit("+"), fixed_two_decimals(latitude, 5), fixed_two_decimals(longitude, 6), F.lit("/"))


def signed_longitude(longitude: Column) -> Column:
    """0..360 east longitude to signed degrees (west negative)."""
    return F.when(longitude >= 180.0, longitude - 360.0).otherwise(longitude)
