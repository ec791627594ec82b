"""Jobs give the same rows whatever time zone the calling process runs in."""

from __future__ import annotations

import os
import subprocess
import sys

from gridcast.plans.forecast_jobs import forecast_vs_reanalysis

JOB = """
import sys
from pyspark.sql import SparkSession
from gridcast.plans.forecast_jobs import forecast_vs_reanalysis
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").getOrCreate())
print(sorted(map(str, forecast_vs_reanalysis(spark, sys.argv[1]).collect())))
"""


def test_forecast_skill_in_another_time_zone(spark, sf0001):
    there = subprocess.run([sys.executable, "-c", JOB, sf0001], env={**os.environ, "TZ": "Asia/Tokyo"}, capture_output=True, text=True, timeout=300)
    here = sorted(map(str, forecast_vs_reanalysis(spark, sf0001).collect()))
    assert len(here) > 100 and there.stdout.strip().splitlines()[-1] == str(here), there.stderr[-2000:]
