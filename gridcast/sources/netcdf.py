"""Classic NetCDF grid files as a Spark data source, flattened to one row per time and cell.

Classic NetCDF (format versions 1 and 2, "64-bit offset") keeps every array
at a fixed offset described by a small header, so each Spark task can read
its own slab of time steps with a few seeks and NumPy, and no NetCDF library
is needed. The reader:

* plans one partition per file and run of ``times_per_partition`` time
  steps (the driver reads only the headers), so a month of hourly data is
  spread over many tasks;
* reads variables laid out over ``(time, latitude, longitude)`` (a dense
  grid) or ``(time, cell)`` with ``latitude(cell)`` and ``longitude(cell)``
  coordinate variables (a list of cells);
* applies ``scale_factor`` and ``add_offset`` to packed values and turns
  ``_FillValue`` and ``missing_value`` into NULL;
* converts the time coordinate from its CF units (``hours since
  1900-01-01 00:00:00``, also seconds, minutes or days) to timestamps;
* yields one Arrow record batch per time step, so rows never pass through
  Python one by one and a task holds one step's arrays at a time;
* takes comparisons of time and coordinates from the query: it plans no task for
  other times and reads only the stretch of cells that holds the box.

A variable absent from a file (``z`` in older downloads, say) reads as NULL.
HDF5-based NetCDF-4 files and the CDF-5 variant are rejected with a clear
message. Paths must be reachable by every executor under the same name (a
shared, POSIX-mounted filesystem).
"""

from __future__ import annotations

import datetime as dt
import glob
import operator
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from gridcast.schemas import GRID_MEASURES
from gridcast.session import configure, ship_package

FORMAT_NAME = "netcdf_classic"
TIMES_PER_PARTITION = 24

# Header tags and external type codes of the classic format.
NC_DIMENSION, NC_VARIABLE, NC_ATTRIBUTE = 0x0A, 0x0B, 0x0C
NC_TYPES = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}

# Accepted names of the coordinate variables.
TIME_NAMES = ("time", "valid_time")
LATITUDE_NAMES = ("latitude", "lat")
LONGITUDE_NAMES = ("longitude", "lon")

UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


@dataclass
class Variable:
    name: str
    dims: list[int]
    attrs: dict
    dtype: str
    vsize: int
    begin: int


@dataclass
class Header:
    version: int
    numrecs: int
    dims: list[tuple[str, int]]
    attrs: dict
    variables: dict[str, Variable] = field(default_factory=dict)
    record_dim: int | None = None
    record_size: int = 0


class _Cursor:
    def __init__(self, data: bytes):
        self.data, self.pos = data, 0

    def take(self, n: int) -> bytes:
        if self.pos + n > len(self.data):
            raise EOFError
        out = self.data[self.pos:self.pos + n]
        self.pos += n
        return out

    def int32(self) -> int:
        return struct.unpack(">i", self.take(4))[0]

    def int64(self) -> int:
        return struct.unpack(">q", self.take(8))[0]

    def name(self) -> str:
        n = self.int32()
        raw = self.take(n)
        self.take((4 - n % 4) % 4)
        return raw.decode("utf-8")


def _values(cur: _Cursor, nc_type: int, n: int):
    size = np.dtype(NC_TYPES[nc_type]).itemsize
    raw = cur.take(n * size)
    cur.take((4 - (n * size) % 4) % 4)
    if nc_type == 2:
        return raw.decode("utf-8", "replace").rstrip("\x00")
    arr = np.frombuffer(raw, dtype=NC_TYPES[nc_type])
    return arr[0].item() if n == 1 else arr.tolist()


def _attributes(cur: _Cursor) -> dict:
    tag, n = cur.int32(), cur.int32()
    if tag == 0:
        return {}
    if tag != NC_ATTRIBUTE:
        raise ValueError("corrupt attribute list")
    out = {}
    for _ in range(n):
        name = cur.name()
        nc_type, count = cur.int32(), cur.int32()
        out[name] = _values(cur, nc_type, count)
    return out


def parse_header(data: bytes, path: str = "") -> Header:
    """The header of a classic NetCDF file; ``data`` must hold at least the whole header."""
    if data[:4] == b"\x89HDF":
        raise ValueError(f"{path}: NetCDF-4 (HDF5) file; only classic NetCDF (CDF-1, CDF-2) is read")
    if data[:3] != b"CDF" or data[3] not in (1, 2):
        kind = "CDF-5 file" if data[:4] == b"CDF\x05" else "not a classic NetCDF file"
        raise ValueError(f"{path}: {kind}; only classic NetCDF (CDF-1, CDF-2) is read")
    version = data[3]
    cur = _Cursor(data)
    cur.take(4)
    numrecs = cur.int32()
    tag, n = cur.int32(), cur.int32()
    dims = [(cur.name(), cur.int32()) for _ in range(n)] if tag == NC_DIMENSION else []
    header = Header(version, numrecs, dims, _attributes(cur))
    for i, (_name, length) in enumerate(dims):
        if length == 0:
            header.record_dim = i
    tag, n = cur.int32(), cur.int32()
    for _ in range(n if tag == NC_VARIABLE else 0):
        name = cur.name()
        ndims = cur.int32()
        var_dims = [cur.int32() for _ in range(ndims)]
        attrs = _attributes(cur)
        nc_type, vsize = cur.int32(), cur.int32()
        begin = cur.int64() if version == 2 else cur.int32()
        header.variables[name] = Variable(name, var_dims, attrs, NC_TYPES[nc_type], vsize, begin)
    record_vars = [v for v in header.variables.values() if _is_record(header, v)]
    if len(record_vars) == 1:
        v = record_vars[0]
        header.record_size = int(np.prod([header.dims[d][1] for d in v.dims[1:]], dtype=np.int64)) * np.dtype(v.dtype).itemsize
    else:
        header.record_size = sum(v.vsize for v in record_vars)
    return header


def _is_record(header: Header, v: Variable) -> bool:
    return bool(v.dims) and header.record_dim is not None and v.dims[0] == header.record_dim


def _read_header(path: str) -> Header:
    """The header of the file at ``path``; a record count left open by a streaming writer is taken from the file size."""
    size = 1 << 16
    while True:
        with open(path, "rb") as fh:
            data = fh.read(size)
        try:
            header = parse_header(data, path)
            break
        except EOFError:
            if len(data) < size:
                raise ValueError(f"{path}: truncated NetCDF header") from None
            size *= 4
    if header.numrecs < 0 and header.record_size:
        first = min(v.begin for v in header.variables.values() if _is_record(header, v))
        header.numrecs = (os.path.getsize(path) - first) // header.record_size
    return header


def _dim_length(header: Header, d: int) -> int:
    return header.numrecs if d == header.record_dim else header.dims[d][1]


def step_cells(path: str) -> int:
    """Cells that each time step of the grid file at ``path`` has."""
    header = _read_header(path)
    places = {d for names in (LATITUDE_NAMES, LONGITUDE_NAMES) for d in _find(header, names).dims}
    return int(np.prod([_dim_length(header, d) for d in places], dtype=np.int64))


def _read_steps(fh, header: Header, v: Variable, t0: int, t1: int) -> np.ndarray:
    """Raw values of variable ``v`` (first dimension time) for steps ``t0 <= t < t1``."""
    inner = [_dim_length(header, d) for d in v.dims[1:]]
    per_step = int(np.prod(inner, dtype=np.int64))
    itemsize = np.dtype(v.dtype).itemsize
    out = np.empty((t1 - t0, per_step), dtype=v.dtype)
    if _is_record(header, v):
        for k, t in enumerate(range(t0, t1)):
            fh.seek(v.begin + t * header.record_size)
            out[k] = np.frombuffer(fh.read(per_step * itemsize), dtype=v.dtype)
    else:
        fh.seek(v.begin + t0 * per_step * itemsize)
        out[:] = np.frombuffer(fh.read((t1 - t0) * per_step * itemsize), dtype=v.dtype).reshape(out.shape)
    return out


def _read_all(fh, header: Header, v: Variable) -> np.ndarray:
    if _is_record(header, v):
        return _read_steps(fh, header, v, 0, header.numrecs).reshape(-1)
    n = int(np.prod([_dim_length(header, d) for d in v.dims], dtype=np.int64))
    fh.seek(v.begin)
    return np.frombuffer(fh.read(n * np.dtype(v.dtype).itemsize), dtype=v.dtype)


def unpack(raw: np.ndarray, attrs: dict) -> tuple[np.ndarray, np.ndarray]:
    """Values as float64 after scale and offset, and the mask of fill or missing values."""
    missing = np.zeros(raw.shape, dtype=bool)
    for key in ("_FillValue", "missing_value"):
        if key in attrs:
            marks = attrs[key] if isinstance(attrs[key], list) else [attrs[key]]
            for m in marks:
                missing |= raw == np.asarray(m, dtype=raw.dtype)
    values = raw.astype(np.float64)
    if "scale_factor" in attrs:
        values = values * float(attrs["scale_factor"])
    if "add_offset" in attrs:
        values = values + float(attrs["add_offset"])
    return values, missing


def time_micros(values: np.ndarray, units: str) -> np.ndarray:
    """CF time values (``<unit>s since <date>[ <time>]``) as microseconds since 1970, UTC."""
    m = re.match(r"\s*(second|minute|hour|day)s?\s+since\s+(\d{1,4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d*)?)?)?", units)
    if not m:
        raise ValueError(f"unsupported time units {units!r}")
    unit, y, mo, d, hh, mi, ss = m.groups()
    epoch = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0), tzinfo=dt.timezone.utc)
    base = int((epoch - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1_000_000
    return base + np.rint(values.astype(np.float64) * UNIT_SECONDS[unit] * 1_000_000).astype(np.int64)


def _find(header: Header, names: tuple[str, ...]) -> Variable | None:
    for n in names:
        if n in header.variables:
            return header.variables[n]
    return None


def _coordinates(fh, header: Header, path: str):
    """Time (micros), cell latitudes and longitudes, and the measure layout of a file."""
    tvar, lat, lon = _find(header, TIME_NAMES), _find(header, LATITUDE_NAMES), _find(header, LONGITUDE_NAMES)
    if tvar is None or lat is None or lon is None:
        raise ValueError(f"{path}: needs time, latitude and longitude coordinate variables")
    lat_v, _ = unpack(_read_all(fh, header, lat), lat.attrs)
    lon_v, _ = unpack(_read_all(fh, header, lon), lon.attrs)
    if lat.dims == lon.dims:
        layout = ("cell", lat.dims[0])
        cell_lat, cell_lon = lat_v, lon_v
    else:
        layout = ("grid", lat.dims[0], lon.dims[0])
        cell_lat = np.repeat(lat_v, len(lon_v))
        cell_lon = np.tile(lon_v, len(lat_v))
    return tvar, layout, cell_lat, cell_lon


#: Dimension that tells final from preliminary values in a mixed file.
VERSIONS = "expver"


def _versions(fh, header: Header, v: Variable, tvar: Variable, layout: tuple, path: str) -> np.ndarray:
    """Order in which the versions of a measure's values count, one entry if it has no versions.

    A file that mixes final and preliminary reanalysis has a dimension
    ``expver`` after the time; the smallest number is the final release.
    """
    if v.dims[:1] == tvar.dims[:1] and tuple(v.dims[1:]) == layout[1:]:
        return np.zeros(1, int)
    if v.dims[:1] == tvar.dims[:1] and tuple(v.dims[2:]) == layout[1:]:
        if header.dims[v.dims[1]][0] == VERSIONS:
            numbers = header.variables.get(VERSIONS)
            return np.arange(_dim_length(header, v.dims[1])) if numbers is None else np.argsort(_read_all(fh, header, numbers))
    raise ValueError(f"{path}: {v.name} has dimensions that are neither (time, cell) nor (time, latitude, longitude)")


@dataclass(frozen=True)
class FileSlab(InputPartition):
    path: str
    first: int
    stop: int


def list_files(path: str) -> list[str]:
    """``path`` itself, every ``.nc`` file in it when it is a folder, or the files a glob names."""
    if os.path.isdir(path):
        return sorted(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".nc") and not f.startswith((".", "_")))
    return sorted(glob.glob(path))


def grid_schema(variables: list[str], arrival: bool = False) -> T.StructType:
    return T.StructType([
        T.StructField("source_file", T.StringType()), T.StructField("time", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
        *[T.StructField(v, T.DoubleType()) for v in variables],
        *[T.StructField("ingested_at", T.TimestampType())] * arrival,
    ])


#: Comparisons that the reader takes from a query.
COMPARISONS = {
    EqualTo: operator.eq, GreaterThan: operator.gt, GreaterThanOrEqual: operator.ge, LessThan: operator.lt, LessThanOrEqual: operator.le,
}


def _times(fh, header: Header, path: str) -> np.ndarray:
    """All times of a file in microseconds since 1970."""
    tvar = _find(header, TIME_NAMES)
    if tvar is None:
        raise ValueError(f"{path}: no time coordinate variable")
    steps = _dim_length(header, tvar.dims[0])
    values, _ = unpack(_read_steps(fh, header, tvar, 0, steps)[:, 0] if steps else np.zeros(0), tvar.attrs)
    return time_micros(values, str(tvar.attrs.get("units", "")))


def _read_cells(fh, header: Header, v: Variable, t: int, cells: int, first: int, stop: int) -> np.ndarray:
    """Raw values of the cells ``first <= cell < stop`` at step ``t``, a row per version of the values."""
    itemsize = np.dtype(v.dtype).itemsize
    versions = int(np.prod([_dim_length(header, d) for d in v.dims[1:]], dtype=np.int64)) // cells
    start = v.begin + t * (header.record_size if _is_record(header, v) else versions * cells * itemsize)
    out = np.empty((versions, stop - first), v.dtype)
    for i in range(versions):
        fh.seek(start + (i * cells + first) * itemsize)
        out[i] = np.frombuffer(fh.read((stop - first) * itemsize), v.dtype)
    return out


def _arrival(path: str) -> int:
    """When a file was last written, in microseconds since 1970."""
    return os.stat(path).st_mtime_ns // 1000


class NetCDFGridReader(DataSourceReader):
    def __init__(self, options: dict, variables: list[str], arrival: bool):
        self.path = options["path"]
        self.variables, self.arrival = variables, arrival
        self.written_only = options.get("writtenOnly") == "true"
        self.times_per_partition = int(options.get("timesPerPartition", TIMES_PER_PARTITION))
        self.asked: list[tuple] = []

    def pushFilters(self, filters):
        """Note comparisons of time and place; Spark still applies every filter to the rows."""
        for f in filters:
            if type(f) in COMPARISONS and f.attribute[0] in ("time", "latitude", "longitude"):
                value = f.value
                if isinstance(value, dt.datetime):
                    value = (value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
                self.asked.append((f.attribute[0], COMPARISONS[type(f)], value))
            yield f

    def _wanted(self, **columns: np.ndarray) -> np.ndarray:
        """Places of the values that pass what the query asks of these columns."""
        keep = np.ones(len(next(iter(columns.values()))), bool)
        for name, compare, value in self.asked:
            if name in columns:
                keep &= compare(columns[name], value)
        return np.flatnonzero(keep)

    def partitions(self):
        slabs = []
        for f in list_files(self.path):
            with open(f, "rb") as fh:
                steps = self._wanted(time=_times(fh, _read_header(f), f))
            # Wanted steps that follow on each other are read together.
            for run in np.split(steps, np.flatnonzero(np.diff(steps) != 1) + 1):
                for i in range(0, len(run), self.times_per_partition):
                    part = run[i : i + self.times_per_partition]
                    slabs.append(FileSlab(f, int(part[0]), int(part[-1]) + 1))
        return slabs

    def read(self, partition: FileSlab | None):
        """One Arrow batch per time step of the slab, so a task holds one step's arrays at a time.

        If there is nothing to read, Spark still asks once, for None.
        """
        if partition is None:
            return
        header = _read_header(partition.path)
        name = os.path.basename(partition.path)
        with open(partition.path, "rb") as fh:
            tvar, layout, cell_lat, cell_lon = _coordinates(fh, header, partition.path)
            micros = _times(fh, header, partition.path)
            measures = {v: var for v in self.variables if (var := header.variables.get(v)) is not None}
            versions = {v: _versions(fh, header, var, tvar, layout, partition.path) for v, var in measures.items()}
            inside = self._wanted(latitude=cell_lat, longitude=cell_lon)
            if not len(inside):
                return
            first, stop = int(inside[0]), int(inside[-1]) + 1
            cells = stop - first
            lat, lon = pa.array(cell_lat[first:stop], pa.float64()), pa.array(cell_lon[first:stop], pa.float64())
            names = pa.array([name] * cells, pa.string())
            for t in range(partition.first, partition.stop):
                columns = {
                    "source_file": names,
                    "time": pa.array(np.full(cells, micros[t]), pa.timestamp("us", tz="UTC")),
                    "latitude": lat,
                    "longitude": lon,
                }
                written = np.zeros(cells, bool)
                for v in self.variables:
                    var = measures.get(v)
                    if var is None:
                        columns[v] = pa.nulls(cells, pa.float64())
                        continue
                    raw = _read_cells(fh, header, var, t, len(cell_lat), first, stop)
                    values, missing = unpack(raw, var.attrs)
                    written |= (raw != var.attrs["_FillValue"]).any(axis=0) if "_FillValue" in var.attrs else True
                    final, gone = values[versions[v][0]], missing[versions[v][0]]
                    for version in versions[v][1:]:
                        final, gone = np.where(gone, values[version], final), gone & missing[version]
                    columns[v] = pa.array(final, pa.float64(), mask=gone)
                if self.arrival:
                    columns["ingested_at"] = pa.array(np.full(cells, _arrival(partition.path)), pa.timestamp("us", tz="UTC"))
                batch = pa.RecordBatch.from_pydict(columns)
                yield batch.filter(pa.array(written)) if self.written_only else batch


class NetCDFGridSource(DataSource):
    """``spark.read.format("netcdf_classic").load(path)``.

    Options: ``variables`` (comma list), ``arrival`` (``true`` adds
    ``ingested_at``, when the file was written) and ``writtenOnly`` (``true``
    leaves out cells of which an hour holds nothing but fill values).
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def _variables(self) -> list[str]:
        given = self.options.get("variables")
        return [v.strip() for v in given.split(",") if v.strip()] if given else list(GRID_MEASURES)

    def schema(self):
        return grid_schema(self._variables(), self.options.get("arrival") == "true")

    def reader(self, schema: T.StructType):
        return NetCDFGridReader(self.options, self._variables(), self.options.get("arrival") == "true")


def read_netcdf_grid(
    spark: SparkSession, path: str, variables: list[str] | None = None, times_per_partition: int = TIMES_PER_PARTITION,
    arrival: bool = False, written_only: bool = False,
) -> DataFrame:
    """Flatten the classic NetCDF grid files under ``path`` to one row per file, time and cell.

    ``path`` is a file, a folder or a glob. ``arrival`` adds ``ingested_at``,
    when a file was written. ``written_only`` leaves out cells of which an hour
    holds nothing but fill values.
    """
    configure(spark)
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(NetCDFGridSource)
    reader = spark.read.format(FORMAT_NAME).option("timesPerPartition", times_per_partition)
    reader = reader.option("arrival", str(arrival).lower()).option("writtenOnly", str(written_only).lower())
    if variables is not None:
        reader = reader.option("variables", ",".join(variables))
    return reader.load(path)


def grid_file_hours(spark: SparkSession, path: str) -> DataFrame:
    """One row per file and time (``path``, ``source_file``, ``ingested_at``, ``time``), from the heads of the files."""
    configure(spark)
    ship_package(spark)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for f in batch["path"].to_pylist():
                with open(f, "rb") as fh:
                    times = _times(fh, _read_header(f), f)
                stamps = [pa.array(t, pa.timestamp("us", tz="UTC")) for t in (np.full(len(times), _arrival(f)), times)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f] * len(times)), pa.array([os.path.basename(f)] * len(times)), *stamps],
                    ["path", "source_file", "ingested_at", "time"])

    files = spark.createDataFrame([(f,) for f in list_files(path)], "path string")
    return files.mapInArrow(look, "path string, source_file string, ingested_at timestamp, time timestamp")
