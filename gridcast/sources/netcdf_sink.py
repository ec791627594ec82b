"""Write rows of hours and cells as classic NetCDF grid files, each by many tasks.

A file keeps one record per time behind its header and its list of cells, so
the place of every record is known beforehand. Tasks write runs of records to
their places in temporary files; when all are done, the files are renamed into
place together. Running a task again writes the same bytes.

A value that is NULL is stored as ``missing_value``. What no row mentions stays
``_FillValue``, so a reader can tell an hour without a measurement from a cell
that has no such hour.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from gridcast.operators.grid import CELL
from gridcast.session import configure, ship_package
from gridcast.sources.netcdf_writer import encode_classic

FORMAT_NAME = "netcdf_grid_files"
INCOMING = "_incoming"
#: Values of doubles that no measure takes.
UNWRITTEN, MISSING = -1.0e20, -2.0e20
#: Cell-hours that one task writes, or one hour if it has more cells.
SLAB_VALUES = 500_000


def _encoded(cells: np.ndarray, variables: Sequence[str]) -> tuple[bytes, int]:
    """Everything that stands before the records, and the size of a record."""
    marks = {"_FillValue": UNWRITTEN, "missing_value": MISSING}
    one_hour = np.zeros((1, len(cells)))
    data = encode_classic([("time", None), ("cell", len(cells))], [
        {"name": "time", "dims": ["time"], "dtype": ">f8", "data": np.zeros(1),
         "attrs": {"units": "seconds since 1970-01-01 00:00:00", "calendar": "gregorian"}},
        *[{"name": c, "dims": ["cell"], "dtype": ">f8", "data": cells[:, i]} for i, c in enumerate(CELL)],
        *[{"name": v, "dims": ["time", "cell"], "dtype": ">f8", "data": one_hour, "attrs": marks} for v in variables],
    ], {"Conventions": "CF-1.6"})
    record = 8 + 8 * len(variables) * len(cells)
    return data[: len(data) - record], record


@dataclass
class Written(WriterCommitMessage):
    """Files that a task wrote to, with their whole sizes."""

    files: dict[str, int]


class _GridFile:
    """One temporary file that a task writes some hours of, and maybe its head."""

    def __init__(self, path: str, cells: int, hours: int, variables: list[str]):
        self.cells, self.hours, self.variables = cells, hours, variables
        head, self.record_size = _encoded(np.zeros((cells, 2)), variables)
        self.start, self.size = len(head), len(head) + self.record_size * hours
        self.coordinates: list[np.ndarray] = []
        self.hour, self.record = None, None
        self.out = open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o644), "wb")

    def begin_hour(self, hour: int, seconds: float) -> None:
        self._finish_hour()
        self.hour, self.record = hour, np.full(self.record_size // 8, UNWRITTEN, ">f8")
        self.record[0] = seconds

    def _finish_hour(self) -> None:
        if self.record is not None:
            self.out.seek(self.start + self.hour * self.record_size)
            self.out.write(self.record.tobytes())

    def put(self, cell: np.ndarray, values: list[np.ndarray]) -> None:
        for i, column in enumerate(values):
            self.record[1 + i * self.cells + cell] = column

    def close(self) -> None:
        self._finish_hour()
        if self.coordinates:
            head, _ = _encoded(np.concatenate(self.coordinates), self.variables)
            self.out.seek(0)
            self.out.write(head[:4] + struct.pack(">i", self.hours) + head[8:])
        self.out.close()


class GridFileWriter(DataSourceArrowWriter):
    """Writes runs of records at fixed places and puts the files in place together."""

    def __init__(self, folder: str, variables: list[str]):
        self.folder, self.variables = folder, variables

    def _temporary(self, name: str) -> str:
        return os.path.join(self.folder, INCOMING, quote(name, safe="") + ".tmp")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        """Rows come by file, hour and cell; those of hour -1 list the cells of a file."""
        os.makedirs(os.path.join(self.folder, INCOMING), exist_ok=True)
        sizes, name, file = {}, None, None
        for batch in iterator:
            files, hours = batch["file"].to_pylist(), batch["hour"].to_numpy()
            cell, place = batch["cell"].to_numpy(), np.column_stack([batch[c].to_numpy() for c in CELL])
            values = [batch[v].fill_null(MISSING).to_numpy() for v in self.variables]
            changes = [i for i in range(len(files)) if i == 0 or (files[i], hours[i]) != (files[i - 1], hours[i - 1])]
            for a, b in zip(changes, [*changes[1:], len(files)]):
                if files[a] != name:
                    if file is not None:
                        file.close()
                    name = files[a]
                    file = _GridFile(self._temporary(name), batch["cells"][a].as_py(), batch["hours"][a].as_py(), self.variables)
                    sizes[name] = file.size
                if hours[a] < 0:
                    file.coordinates.append(place[a:b])
                    continue
                if hours[a] != file.hour:
                    file.begin_hour(int(hours[a]), batch["seconds"][a].as_py())
                file.put(cell[a:b], [column[a:b] for column in values])
        if file is not None:
            file.close()
        return Written(sizes)

    def commit(self, messages: list[Written | None]) -> None:
        sizes = {name: size for message in messages if message for name, size in message.files.items()}
        for name, size in sizes.items():
            final = os.path.join(self.folder, name)
            os.makedirs(os.path.dirname(final), exist_ok=True)
            # A stopped run may have left a longer file.
            os.truncate(self._temporary(name), size)
            os.replace(self._temporary(name), final)


class GridFileSink(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def writer(self, schema: T.StructType, overwrite: bool) -> GridFileWriter:
        return GridFileWriter(self.options["path"], [v for v in self.options["variables"].split(",") if v])


def write_netcdf_grids(rows: DataFrame, folder: str, variables: Sequence[str], slab_values: int | None = None) -> None:
    """Write one file per value of ``file`` (a relative name) with the given variables.

    ``rows`` has ``file``, ``time``, ``latitude``, ``longitude`` and the
    variables as doubles, and at most one row per file, time and cell. Files
    of the same names are replaced, each as a whole. One task writes
    ``slab_values`` cell-hours (``SLAB_VALUES`` if not given), or one hour if it has more cells.
    """
    spark = rows.sparkSession
    configure(spark)
    ship_package(spark)
    spark.dataSource.register(GridFileSink)
    in_file = Window.partitionBy("file")
    cells = rows.select("file", *CELL).distinct().select(
        "file", *CELL, (F.row_number().over(in_file.orderBy(*CELL)) - 1).alias("cell"), F.count(F.lit(1)).over(in_file).alias("cells"))
    hours = rows.select("file", "time").distinct().select(
        "file", "time", (F.row_number().over(in_file.orderBy("time")) - 1).alias("hour"), F.count(F.lit(1)).over(in_file).alias("hours"))
    slab = F.floor(F.col("hour") / F.greatest(F.lit(1), F.floor(F.lit(slab_values or SLAB_VALUES) / F.col("cells"))))
    placed = rows.join(cells, ["file", *CELL]).join(hours, ["file", "time"]).select(
        "file", slab.alias("slab"), "hour", "cell", "hours", "cells", (F.unix_micros("time") / 1e6).alias("seconds"), *CELL, *variables)
    heads = cells.join(hours.select("file", "hours").distinct(), "file").select(
        "file", F.lit(-1).cast("long").alias("slab"), F.lit(-1).alias("hour"), "cell", "hours", "cells",
        F.lit(0.0).alias("seconds"), *CELL, *[F.lit(None).cast("double").alias(v) for v in variables])
    ordered = placed.unionByName(heads).repartition("file", "slab").sortWithinPartitions("file", "hour", "cell")
    ordered.write.format(FORMAT_NAME).mode("append").option("variables", ",".join(variables)).save(folder)
