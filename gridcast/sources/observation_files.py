"""Observation CSV files read into observation lines (the ``obs_lines`` layout).

Observation CSVs come in two header layouts: the plain one
(``UTCISO8601,WhoAmI,DewPointF,...``) and one with an unnamed leading index
column, usually written with the time filled only on the first line of each
hour. Spark's CSV reader takes the header of one file for the whole scan and
binds every other file by position, so files are grouped by their header
line first (the driver reads one line per file) and each layout is scanned
on its own, selecting columns by name, every value as text. Quoted fields
follow RFC 4180 (a quote inside a quoted field is doubled).

Line numbers come from the scan itself: each row keeps the start of its file
split and its position in the split (``monotonically_increasing_id`` grows
within a task), and a distributed ranking turns that order into data-line
numbers per file, the header being line 1. A file split over many tasks is
therefore numbered correctly without reading it in one task. Blank lines,
which the CSV reader skips, do not get a number.
"""

from __future__ import annotations

import csv
import os
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.ordering import ordinal
from gridcast.schemas import CSV_HEADER, OBS_LINE_MEASURES, OBS_LINES, OBS_MEASURES, OBS_LINE_TO_MEASURE
from gridcast.session import configure

# Which obs_lines text column each CSV header name fills.
MEASURE_OF_LINE = {measure: line for line, measure in OBS_LINE_TO_MEASURE.items()}
HEADER_TO_LINE = dict(zip(CSV_HEADER, ["utc_iso", "who_am_i", *[MEASURE_OF_LINE[m] for m in OBS_MEASURES]]))


def list_csv_files(path: str) -> list[str]:
    """``path`` itself, or every ``.csv`` file under it when it is a folder."""
    if not os.path.isdir(path):
        return [path]
    found = []
    for root, _dirs, names in os.walk(path):
        found += [os.path.join(root, n) for n in names if n.endswith(".csv") and not n.startswith((".", "_"))]
    return sorted(found)


def header_of(path: str) -> tuple[str, ...]:
    with open(path, encoding="utf-8", newline="") as fh:
        return tuple(c.strip() for c in next(csv.reader([fh.readline()]), []))


def layouts(files: list[str]) -> dict[tuple[str, ...], list[str]]:
    """Files grouped by header line; a header lacking a known column is an error."""
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for f in files:
        header = header_of(f)
        missing = [c for c in CSV_HEADER if c not in header]
        if missing:
            raise ValueError(f"{f}: header lacks {', '.join(missing)}")
        groups[header].append(f)
    return dict(groups)


def _decoded_path(uri):
    """The scan's file URI with percent-escapes undone; a literal '+' stays a '+'."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def read_observation_csv(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """Observation CSV files under ``path`` as observation lines, in the ``obs_lines`` columns.

    ``file_name`` is the path relative to ``relative_to`` (default: ``path``
    when it is a folder, else the file's folder); ``row_index`` is the
    leading unnamed column where the layout has one, else NULL.
    """
    configure(spark)
    files = list_csv_files(path)
    base = relative_to or (path if os.path.isdir(path) else os.path.dirname(path))
    base_uri = "file:" + os.path.abspath(base).rstrip("/") + "/"
    parts = []
    for header, group in sorted(layouts(files).items()):
        raw = (
            spark.read.option("header", "true").option("inferSchema", "false")
            .option("escape", '"').option("multiLine", "false").csv(group)
        )
        index_col = raw.columns[0] if header[0] == "" else None
        parts.append(raw.select(
            F.replace(_decoded_path(F.col("_metadata.file_path")), F.lit(base_uri), F.lit("")).alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_in_split"),
            (F.col(f"`{index_col}`") if index_col else F.lit(None).cast("string")).alias("row_index"),
            *[F.coalesce(F.col(f"`{h}`"), F.lit("")).alias(line) for h, line in HEADER_TO_LINE.items()],
        ))
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    numbered = ordinal(lines, ["_block", "_in_split"], by=["file_name"], name="_data_line")
    return numbered.select(
        "file_name", (F.col("_data_line") + 1).alias("line_no"), "row_index", "utc_iso", "who_am_i",
        *OBS_LINE_MEASURES,
    ).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in OBS_LINES.fields])
