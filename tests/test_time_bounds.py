"""Month bounds mean UTC, whatever zone the driver runs in."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession
from gridcast.functions.times import utc_instant
import datetime as dt
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC").getOrCreate())
row = spark.range(1).select(utc_instant(dt.datetime(2024, 1, 1)).cast("string"), utc_instant(dt.date(2024, 2, 1)).cast("string")).first()
print("bounds", *row, sep="|")
"""


def test_bounds_on_a_driver_in_another_zone():
    env = os.environ | {"TZ": "America/Chicago"}
    out = subprocess.run([sys.executable, "-c", SCRIPT], env=env, cwd=os.getcwd(), capture_output=True, text=True, timeout=120)
    assert "bounds|2024-01-01 00:00:00|2024-02-01 00:00:00" in out.stdout, out.stderr[-500:]
