"""Per-field forecast CSV files: written from the long forecast-field table, and read back into it.

Decoding a forecast run leaves one CSV file per message and lead hour, named
``<variable>_<lead:03>.csv`` (``t2m_000.csv`` .. ``tcc_384.csv``), one folder
per run. Each file holds one row per grid point: ``latitude``,
``longitude``, ``time`` (the run), ``step``, a level column named after the
type of level (``heightAboveGround`` or ``atmosphere``), ``valid_time`` and
the value under the variable's own name.

Because the value and level columns are named differently per variable, the
files are grouped by header and each group is scanned on its own, then the
scans are appended by name into one table. Variable and lead come
from the file name, and the file's modification time stands in for the
arrival time.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions import nan_to_null
from gridcast.schemas import FORECAST_FIELDS
from gridcast.session import configure, ship_package

# A field file's name: variable, underscore, three-digit lead hour.
FIELD_FILE = r"^(.+)_([0-9]{3})\.csv$"
FIELD_NAME = re.compile(FIELD_FILE)

# Columns of a field file, in order; the level column takes the name of the
# type of level and the value column the name of the variable.
COLUMNS = ["latitude", "longitude", "time", "step", "level", "valid_time", "value"]
STEP_TYPE = "instant"


def _timestamp(c):
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    )


def field_files(*folders: str) -> list[str]:
    """Every ``<variable>_<lead>.csv`` under ``folders``, at any depth."""
    found = []
    for folder in folders:
        for root, _dirs, names in os.walk(folder):
            found += [os.path.join(root, n) for n in names if FIELD_NAME.match(n)]
    return sorted(found)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str, list[str]]]:
    """File, header and lines of every stretch of rows that belong to one file."""
    for batch in batches:
        start = 0
        for stop in pc.run_end_encode(pc.binary_join_element_wise(batch["file"], batch["header"], "\n")).run_ends.to_pylist():
            yield batch["file"][start].as_py(), batch["header"][start].as_py(), batch["line"].slice(start, stop - start).to_pylist()
            start = stop


def _write_file(path: str, stretches: Iterator[tuple[str, str, list[str]]]) -> None:
    """Write one field under a name of its own and rename it once it is whole."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    partial, header = f"{path}.{uuid.uuid4().hex}", None
    try:
        with open(partial, "w", encoding="utf-8") as out:
            for _, columns, lines in stretches:
                if header is None:
                    header = columns
                    out.write(header + "\n")
                elif columns != header:
                    raise ValueError(f"{path}: one field has more than one type of level")
                out.writelines(line + "\n" for line in lines)
        os.replace(partial, path)
    except BaseException:
        os.unlink(partial)
        raise


def write_forecast_field_files(fields: DataFrame, folder: str) -> int:
    """Write each run, variable and lead of ``fields`` as ``<YYYYMMDDHH>/<variable>_<lead>.csv``; return the number of files.

    All given rows are written, in order of their points; missing values and
    NaN become empty. Spark forms the lines. Each field is streamed by one
    task and appears under its name once it is whole, so a task that runs
    again leaves the same file. ``folder`` must be shared by all executors.
    """
    spark = configure(fields.sparkSession)
    ship_package(spark)
    field, point = ["run_time", "variable", "lead_hours"], ["latitude", "longitude"]
    written_time = lambda name: F.date_format(name, "yyyy-MM-dd HH:mm:ss")
    cells = [*map(F.col, point), written_time("run_time"), F.col("lead_hours"), F.col("level"), written_time("valid_time"),
             nan_to_null(F.col("value"))]
    lines = fields.repartition(*field).sortWithinPartitions(*field, *point).select(
        F.format_string("%s/%s_%03d.csv", F.date_format("run_time", "yyyyMMddHH"), "variable", "lead_hours").alias("file"),
        F.concat_ws(",", F.lit(",".join(COLUMNS[:4])), "type_of_level", F.lit("valid_time"), "variable").alias("header"),
        F.concat_ws(",", *[F.coalesce(c.cast("string"), F.lit("")) for c in cells]).alias("line"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = 0
        for file, stretches in groupby(_stretches(batches), lambda s: s[0]):
            _write_file(os.path.join(folder, file), stretches)
            files += 1
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    return lines.mapInArrow(write, "files long").agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]


def _layout_of(path: str) -> tuple[str, str] | None:
    """(type of level, variable) a file's header declares, or None for another layout."""
    with open(path, encoding="utf-8") as fh:
        header = [c.strip() for c in fh.readline().rstrip("\r\n").split(",")]
    if len(header) != len(COLUMNS) or header[:4] != COLUMNS[:4] or header[5] != "valid_time":
        return None
    return header[4], header[6]


def read_forecast_field_files(spark: SparkSession, *sources: str) -> DataFrame:
    """Every ``<variable>_<lead>.csv`` under the folders ``sources`` (any depth) as rows of the forecast-field table.

    Files are grouped by their header line (the driver reads one line per
    file); each group is scanned once with a declared all-text schema, so no
    scan infers anything and every group binds its columns by the header it
    was checked against. A file with another header is an error.
    """
    configure(spark)
    groups: dict[tuple[str, str], list[str]] = defaultdict(list)
    for f in field_files(*sources):
        layout = _layout_of(f)
        if layout is None or layout[1] != FIELD_NAME.match(os.path.basename(f)).group(1):
            raise ValueError(f"{f}: not a forecast field file ({', '.join(COLUMNS[:4])}, level, valid_time, variable)")
        groups[layout].append(f)
    variables = [v for _t, v in groups]
    if len(set(variables)) < len(variables):
        raise ValueError(f"files under {sources} give one variable more than one type of level")
    if not groups:
        return spark.createDataFrame([], FORECAST_FIELDS)
    text = T.StructType([T.StructField(c, T.StringType()) for c in COLUMNS])
    parts = []
    for (type_of_level, variable), paths in sorted(groups.items()):
        # The group's folders with a name filter: listing a few folders is
        # cheap, where thousands of explicit file paths start a listing job.
        folders = sorted({os.path.dirname(p) for p in paths})
        raw = (
            spark.read.schema(text).option("header", "true")
            .option("pathGlobFilter", f"{variable}_[0-9][0-9][0-9].csv").csv(folders)
        )
        name = F.col("_metadata.file_name")
        parts.append(raw.select(
            _timestamp(F.col("time")).alias("run_time"),
            F.regexp_extract(name, FIELD_FILE, 2).cast("int").alias("lead_hours"),
            _timestamp(F.col("valid_time")).alias("valid_time"),
            F.col("latitude").try_cast("double").alias("latitude"),
            F.col("longitude").try_cast("double").alias("longitude"),
            F.regexp_extract(name, FIELD_FILE, 1).alias("variable"),
            F.lit(type_of_level).alias("type_of_level"),
            F.col("level").try_cast("double").cast("int").alias("level"),
            F.lit(STEP_TYPE).alias("step_type"),
            F.col("value").try_cast("double").alias("value"),
            F.col("_metadata.file_modification_time").alias("ingested_at"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in FORECAST_FIELDS.fields])
