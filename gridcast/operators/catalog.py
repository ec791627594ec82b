"""The archive listing as a table: file names, the months they encode, gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions import file_parts, period_from_name, second_period_from_name
from gridcast.operators.ordering import ordinal

# The archive calendar the exports cover, first and last month.
ARCHIVE_FIRST_MONTH = dt.date(1940, 1, 1)
ARCHIVE_LAST_MONTH = dt.date(2023, 12, 1)

# Folders and extensions of grid inputs, CSV outputs and binary outputs.
INPUT_FOLDER, INPUT_EXT = "nc", "nc"
CSV_FOLDER, CSV_EXT = "csv1", "csv"
PWW_FOLDER, PWW_EXT = "pww", "pww"


def catalog(files: DataFrame) -> DataFrame:
    """One row per path with folder, name, stem, extension and the encoded month."""
    parts = file_parts(F.col("path"))
    with_parts = files.select(
        "path", parts["folder"].alias("folder"), parts["name"].alias("name"),
        parts["stem"].alias("stem"), parts["extension"].alias("extension"),
        "size_bytes", "modified_at",
    )
    return with_parts.withColumn("period", period_from_name(F.col("name"))).withColumn(
        "period_end", second_period_from_name(F.col("name"))
    )


def grid_catalog(files: DataFrame) -> DataFrame:
    """The listing with a 1-based position ordered by stem, then path."""
    cat = ordinal(catalog(files), ["stem", "path"], name="position")
    return cat.select(
        "path", "folder", "name", "stem", "extension", "period", "size_bytes", "modified_at", "position"
    )


def _in(folder: str, ext: str) -> Column:
    return (F.col("folder") == folder) & (F.col("extension") == ext)


def month_calendar(first: Column, last: Column) -> Column:
    """Every first-of-month from ``first`` to ``last`` (empty when last < first)."""
    return F.when(
        last >= first, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))


def covered_months(cat: DataFrame, folder: str, ext: str, ranges: bool) -> DataFrame:
    """Months covered by non-empty files of one folder and extension."""
    files = cat.where(_in(folder, ext) & (F.col("size_bytes") > 0) & F.col("period").isNotNull())
    if ranges:
        last = F.when(F.col("period_end") > F.col("period"), F.col("period_end")).otherwise(F.col("period"))
        months = files.select(F.explode(month_calendar(F.col("period"), last)).alias("period"))
    else:
        months = files.select("period")
    return months.distinct()


def missing_periods(files: DataFrame, first: dt.date = ARCHIVE_FIRST_MONTH, last: dt.date = ARCHIVE_LAST_MONTH) -> DataFrame:
    """Calendar months lacking a grid input, a CSV output or a binary output."""
    cat = catalog(files)
    spark = files.sparkSession
    months = spark.range(1).select(F.explode(month_calendar(F.lit(first), F.lit(last))).alias("period"))
    out = months
    for flag, folder, ext, ranges in (
        ("has_input", INPUT_FOLDER, INPUT_EXT, True),
        ("has_csv", CSV_FOLDER, CSV_EXT, False),
        ("has_pww", PWW_FOLDER, PWW_EXT, False),
    ):
        cov = covered_months(cat, folder, ext, ranges).withColumn(flag, F.lit(True))
        out = out.join(cov, "period", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out.where(~(F.col("has_input") & F.col("has_csv") & F.col("has_pww")))


def pending_conversions(files: DataFrame) -> DataFrame:
    """Non-empty grid inputs whose stem has no CSV output yet."""
    cat = catalog(files)
    inputs = cat.where(_in(INPUT_FOLDER, INPUT_EXT) & (F.col("size_bytes") > 0))
    outputs = cat.where(_in(CSV_FOLDER, CSV_EXT)).select("stem")
    return inputs.join(outputs, "stem", "left_anti").select("path", "stem", "period")


def match_periods(files: DataFrame) -> DataFrame:
    """Each month from the earliest to the latest dated input, with its inputs (NULL for a gap)."""
    cat = catalog(files)
    inputs = cat.where(_in(INPUT_FOLDER, INPUT_EXT) & F.col("period").isNotNull()).select("period", "path")
    span = inputs.agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    months = span.select(F.explode(month_calendar(F.col("lo"), F.col("hi"))).alias("period"))
    return months.join(inputs, "period", "left").select("period", "path")


def failed_downloads(files: DataFrame) -> DataFrame:
    """Grid files (also in subfolders) that are empty or encode no usable month."""
    cat = catalog(files)
    under = (F.col("folder") == INPUT_FOLDER) | F.col("folder").startswith(INPUT_FOLDER + "/")
    reason = F.when(F.col("size_bytes") == 0, "empty").when(F.col("period").isNull(), "undated")
    return cat.where(under).select("path", reason.alias("reason"), "size_bytes", "modified_at").where(
        F.col("reason").isNotNull()
    )


def yearly_inventory(files: DataFrame) -> DataFrame:
    """Files, empty files, bytes and last change per folder and the year in the file name.

    The year is the first run of four digits that starts with 1, 2 or 3, also
    inside a longer number; files without one form a row of their own.
    """
    parts = file_parts(F.col("path"))
    year = F.regexp_extract(parts["name"], "[123][0-9]{3}", 0).try_cast("int")
    return files.groupBy(parts["folder"].alias("folder"), year.alias("year")).agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.sum("size_bytes").alias("total_bytes"), F.max("modified_at").alias("last_modified"),
    )


def yearly_manifest(files: DataFrame) -> DataFrame:
    """Monthly CSV outputs grouped per calendar year, ordered by month then path."""
    cat = catalog(files)
    csv = cat.where(_in(CSV_FOLDER, CSV_EXT) & F.col("period").isNotNull())
    per_year = csv.groupBy(F.year("period").alias("year")).agg(
        F.count(F.lit(1)).alias("files"), F.sort_array(F.collect_list(F.struct("period", "path"))).alias("_e")
    )
    return per_year.select("year", "files", F.transform("_e", lambda e: e["path"]).alias("paths"))
