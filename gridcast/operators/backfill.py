"""Monthly archive files of the observation table: backfill, sparse CSV and yearly tables.

``backfill`` converts every month of a grid archive into one observation file
per month (``YYYYMM.csv``, or ``YYYYMM.parquet`` for the columnar form),
skipping months whose file already exists. Rows are staged once as Parquet in
the run's staging folder; each month is written by one task into the staging
folder and renamed into place, so a stop never leaves a partial file and a
rerun resumes with the months that are still missing. Figures of every
published month are kept in a small side table (``_stats``) so later runs
report skipped months without rereading them.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions import month_start, to_iso_utc
from gridcast.functions.times import utc_instant
from gridcast.operators.observations import reanalysis_to_observations
from gridcast.operators.ordering import ordinal
from gridcast.schemas import CSV_HEADER, OBS_MEASURES
from gridcast.sources import files
from gridcast.sources.netcdf import grid_file_hours, read_netcdf_grid

STATS = "_stats"
# The side table of published months; the partition column is read as text.
STATS_SCHEMA = "period date, rows long, stations long, first_time timestamp, last_time timestamp, stem string"
GAPS, SOURCES = "_gaps", "_sources"


def csv_columns(obs: DataFrame, blank_time: Column | None = None) -> list[Column]:
    """Observation columns under the CSV header names; times as ISO text, NULL written as an empty field."""
    iso = to_iso_utc(F.col("time"))
    if blank_time is not None:
        iso = F.when(~blank_time, iso)
    names = dict(zip(["time", "station_id", *OBS_MEASURES], CSV_HEADER))
    return [iso.alias(names["time"]), F.col("station_id").alias(names["station_id"]),
            *[F.col(m).alias(names[m]) for m in OBS_MEASURES]]


def _month_ranges(months: list[dt.date]) -> list[tuple[dt.datetime, dt.datetime]]:
    """Consecutive months merged into [start, end) time ranges."""
    out: list[tuple[dt.datetime, dt.datetime]] = []
    for m in sorted(months):
        start = dt.datetime(m.year, m.month, 1)
        end = dt.datetime(m.year + (m.month == 12), m.month % 12 + 1, 1)
        if out and out[-1][1] == start:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


def in_months(months: list[dt.date]) -> Column:
    """A predicate on ``time`` selecting the given months, as plain ranges the scan can use.

    The span of all of them comes first, for sources that take only single comparisons.
    """
    ranges, time = _month_ranges(months), F.col("time")
    cond = F.lit(False)
    for start, end in ranges:
        cond = cond | ((time >= utc_instant(start)) & (time < utc_instant(end)))
    return (time >= utc_instant(ranges[0][0])) & (time < utc_instant(ranges[-1][1])) & cond if ranges else cond


def missing_months(months: list[dt.date]) -> list[dt.date]:
    """Months between the first and last of ``months`` that are not among them."""
    if not months:
        return []
    have = set(months)
    first, last = min(months), max(months)
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        d = dt.date(y, m, 1)
        if d not in have:
            out.append(d)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _stats_of(obs: DataFrame) -> DataFrame:
    return obs.groupBy("stem").agg(
        F.min(month_start(F.col("time"))).alias("period"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("station_id").alias("stations"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def months_of(rows: DataFrame) -> list[dt.date]:
    """The calendar months that ``time`` falls in."""
    return [r["period"] for r in rows.select(month_start(F.col("time")).alias("period")).distinct().collect()]


def backfill(spark: SparkSession, grid: DataFrame, out_dir: str, fmt: str = "csv", months: list[dt.date] | None = None) -> DataFrame:
    """Write every missing month of ``grid`` to ``out_dir`` and report every month present.

    ``months`` names the months of ``grid`` where they are known without
    reading it. One run at a time may write to ``out_dir``: a run takes over the
    staging folder that a stopped one left. Report columns: period, stem,
    rows, stations, first_time, last_time and written (true if this run wrote
    the month's file).
    """
    ext = "." + fmt
    present = months_of(grid) if months is None else months
    done = {n[: -len(ext)] for n in files.list_names(spark, out_dir, ext)}
    pending = sorted(m for m in present if m.strftime("%Y%m") not in done)
    stats_path = os.path.join(out_dir, STATS)

    if pending:
        staging = os.path.join(out_dir, "_incoming", "backfill")
        obs = reanalysis_to_observations(grid.where(in_months(pending)))
        rows_path = os.path.join(staging, "rows")
        obs.withColumn("stem", F.date_format("time", "yyyyMM")).write.mode("overwrite").parquet(rows_path)
        staged = spark.read.parquet(rows_path)
        _stats_of(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "stem"
        ).parquet(stats_path)
        if fmt == "csv":
            body = staged.select("stem", *csv_columns(staged))
            order = [CSV_HEADER[0], CSV_HEADER[1]]
            options = {"header": "true"}
        else:
            body = staged.select("stem", "time", "station_id", *OBS_MEASURES)
            order = ["time", "station_id"]
            options = {}
        files.write_one_file_per_value(body, "stem", order, os.path.join(staging, "files"), fmt, options)
        for m in pending:
            stem = m.strftime("%Y%m")
            files.publish(spark, os.path.join(staging, "files"), "stem", stem, os.path.join(out_dir, stem + ext), ext)
        # This run's staging (converted rows and part files) is no longer needed.
        files.remove_tree(spark, staging)

    gaps = missing_months(present)
    spark.createDataFrame([(g,) for g in gaps], "period date").write.mode("overwrite").parquet(
        os.path.join(out_dir, GAPS)
    )

    present_stems = [m.strftime("%Y%m") for m in present]
    known = spark.read.schema(STATS_SCHEMA).parquet(stats_path) if files.exists(spark, stats_path) else None
    have_stats = set() if known is None else {
        r["stem"] for r in known.select("stem").distinct().collect()
    }
    unknown = [s for s in present_stems if s not in have_stats and s in done]
    if unknown:
        scanned = read_monthly(spark, out_dir, unknown, fmt)
        _stats_of(scanned).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "stem"
        ).parquet(stats_path)
        known = spark.read.schema(STATS_SCHEMA).parquet(stats_path)
    written = spark.createDataFrame([(m.strftime("%Y%m"),) for m in pending], "stem string").withColumn(
        "written", F.lit(True)
    )
    report = known.where(F.col("stem").isin(present_stems)).join(written, "stem", "left")
    return report.select(
        "period", "stem", "rows", "stations", "first_time", "last_time",
        F.coalesce("written", F.lit(False)).alias("written"),
    )


def convert_grid_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Convert the NetCDF grid files under ``path`` to one observation CSV per month, as ``backfill`` does.

    Months come from the times in the files, whatever the files are called,
    and only files with hours of missing months are read beyond their heads.
    Where files overlap, the one written last counts. ``_sources`` under
    ``out_dir`` lists the files that each month draws on.
    """
    hours = grid_file_hours(spark, path)
    by_month = hours.groupBy(month_start(F.col("time")).alias("period"), "path", "ingested_at").agg(F.count(F.lit(1)).alias("hours"))
    by_month.write.mode("overwrite").parquet(os.path.join(out_dir, SOURCES))
    sources = spark.read.parquet(os.path.join(out_dir, SOURCES))
    months = [r["period"] for r in sources.select("period").distinct().collect()]
    return backfill(spark, read_netcdf_grid(spark, path, arrival=True, written_only=True), out_dir, months=months)


def read_monthly(spark: SparkSession, out_dir: str, stems: list[str], fmt: str = "csv") -> DataFrame:
    """The observation rows of the given monthly files, with ``stem``."""
    paths = [os.path.join(out_dir, f"{s}.{fmt}") for s in stems]
    if fmt == "csv":
        raw = spark.read.option("header", "true").schema(
            ", ".join(f"`{c}` string" for c in CSV_HEADER)
        ).csv(paths)
        names = dict(zip(CSV_HEADER, ["time", "station_id", *OBS_MEASURES]))
        df = raw.select(
            F.try_to_timestamp(F.col(CSV_HEADER[0]), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")).alias("time"),
            F.col(CSV_HEADER[1]).alias("station_id"),
            *[F.col(c).cast("int").alias(names[c]) for c in CSV_HEADER[2:]],
            F.col("_metadata.file_name").alias("_name"),
        )
    else:
        df = spark.read.parquet(*paths).withColumn("_name", F.col("_metadata.file_name"))
    return df.withColumn("stem", F.regexp_extract("_name", r"^(.*)\.[^.]*$", 1)).drop("_name")


def consolidate_years(spark: SparkSession, monthly_dir: str, out_dir: str) -> DataFrame:
    """Combine the monthly Parquet tables under ``monthly_dir`` into one table per year.

    The yearly table is partitioned by ``year`` and written with dynamic
    partition overwrite, so only the years present in the input are
    replaced. Returns per-year figures read back from the yearly table.
    """
    stems = [n[: -len(".parquet")] for n in files.list_names(spark, monthly_dir, ".parquet")]
    monthly = read_monthly(spark, monthly_dir, stems, "parquet").drop("stem")
    with_year = monthly.withColumn("year", F.year("time"))
    years = [r["year"] for r in with_year.select("year").distinct().collect()]
    (
        with_year.hint("rebalance", F.col("year")).sortWithinPartitions("time", "station_id")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(out_dir)
    )
    table = spark.read.parquet(out_dir).where(F.col("year").isin(years))
    return table.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("station_id").alias("stations"),
        F.count_distinct(month_start(F.col("time"))).alias("months"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    ).select(F.col("year").cast("int").alias("year"), "rows", "stations", "months", "first_time", "last_time")


def sparse_lines(obs: DataFrame) -> DataFrame:
    """Number each observation's line in its monthly file and blank repeated times.

    Lines of a month are ordered by time, station_id, file_name, line_no.
    ``line`` is the 1-based position after the header (a distributed
    ranking, see ``ordinal``); ``utc_iso`` is the ISO time on the first line
    of each hour and '' on the others.
    """
    with_period = obs.withColumn("period", month_start(F.col("time")))
    numbered = ordinal(with_period, ["time", "station_id", "file_name", "line_no"], by=["period"], name="line")
    first = F.min("line").over(Window.partitionBy("period", "time"))
    return numbered.select(
        "period", "line", (F.col("line") - 1).alias("index"),
        F.when(F.col("line") == first, to_iso_utc(F.col("time"))).otherwise(F.lit("")).alias("utc_iso"),
        "station_id", "file_name", "line_no", "time", *OBS_MEASURES,
    )


def write_sparse_csv(spark: SparkSession, lines: DataFrame, out_dir: str) -> list[str]:
    """Write ``sparse_lines`` output as one CSV per month, ``YYYYMM.csv``, with an unnamed index column."""
    staging = files.staging_folder(out_dir)
    names = dict(zip(["station_id", *OBS_MEASURES], CSV_HEADER[1:]))
    body = lines.select(
        F.date_format("period", "yyyyMM").alias("stem"), "line",
        F.col("index").alias(""),
        F.when(F.col("utc_iso") != "", F.col("utc_iso")).alias(CSV_HEADER[0]),
        *[F.col(c).alias(n) for c, n in names.items()],
    )
    stems = [r["stem"] for r in body.select("stem").distinct().collect()]
    files.write_one_file_per_value(
        body, "stem", ["line"], os.path.join(staging, "files"), "csv", {"header": "true"}, drop=["line"]
    )
    written = []
    for stem in sorted(stems):
        target = os.path.join(out_dir, stem + ".csv")
        files.publish(spark, os.path.join(staging, "files"), "stem", stem, target, ".csv")
        written.append(target)
    return written
