"""Grid files written by many tasks, read by parts and converted; all weather is made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridcast.operators import backfill
from gridcast.operators.observations import reanalysis_to_observations
from gridcast.schemas import GRID_MEASURES
from gridcast.sources import netcdf, netcdf_sink

START = dt.datetime(2022, 1, 31, 20)


def _grid(spark, warmer: float = 0.0, hours: int = 9, skip=lambda h, i: False):
    rows = [("x.nc", START + dt.timedelta(hours=h), 40.0 + i // 4, -100.0 + i % 4, *[None if (h + i + k) % 7 == 0 else 270.0 + warmer + h + i / 8 + k
             for k in range(len(GRID_MEASURES))]) for h in range(hours) for i in range(12) if not skip(h, i)]
    return spark.createDataFrame(
        rows, "file string, time timestamp, latitude double, longitude double, " + ", ".join(f"{m} double" for m in GRID_MEASURES))


def _values(df) -> list[tuple]:
    return sorted(map(tuple, df.select("time", "latitude", "longitude", *GRID_MEASURES).collect()), key=str)


@pytest.mark.parametrize("slab", [1, 30, 500_000])
def test_rows_come_back_from_the_file(spark, scratch_dir, monkeypatch, slab):
    monkeypatch.setattr(netcdf_sink, "SLAB_VALUES", slab)
    # Some cells lack some hours, and one row has no value at all.
    grid = _grid(spark, skip=lambda h, i: (h * i) % 5 == 3)
    last = F.col("time") == F.lit(START + dt.timedelta(hours=8))
    grid = grid.select("file", "time", "latitude", "longitude", *[F.when(~(last & (F.col("latitude") == 40)), F.col(m)).alias(m) for m in GRID_MEASURES])
    netcdf_sink.write_netcdf_grids(grid, scratch_dir, GRID_MEASURES)
    assert _values(netcdf.read_netcdf_grid(spark, scratch_dir, written_only=True)) == _values(grid)
    assert os.listdir(os.path.join(scratch_dir, netcdf_sink.INCOMING)) == []
    # A shorter file replaces a longer one.
    shorter = _grid(spark, hours=2)
    netcdf_sink.write_netcdf_grids(shorter, scratch_dir, GRID_MEASURES)
    assert _values(netcdf.read_netcdf_grid(spark, scratch_dir)) == _values(shorter)


def test_reads_only_the_hours_and_cells_asked_for(spark, scratch_dir):
    grid = _grid(spark)
    netcdf_sink.write_netcdf_grids(grid, scratch_dir, GRID_MEASURES)
    asked = (F.col("time") >= F.lit(START + dt.timedelta(hours=3))) & (F.col("time") < F.lit(START + dt.timedelta(hours=5)))
    asked = asked & F.col("latitude").between(41, 41.5) & (F.col("longitude") > -99)
    assert _values(netcdf.read_netcdf_grid(spark, scratch_dir).where(asked)) == _values(grid.where(asked))
    reader = netcdf.NetCDFGridReader({"path": scratch_dir}, ["t2m"], False)
    hour = (START + dt.timedelta(hours=3)).replace(tzinfo=dt.timezone.utc)
    list(reader.pushFilters([netcdf.EqualTo(("time",), hour), netcdf.GreaterThan(("latitude",), 41.5), netcdf.EqualTo(("t2m",), 1.0)]))
    assert [(p.first, p.stop) for p in reader.partitions()] == [(3, 4)]
    assert [b.num_rows for b in reader.read(reader.partitions()[0])] == [4]


def test_folder_without_files(spark, scratch_dir):
    assert netcdf.read_netcdf_grid(spark, scratch_dir).count() == 0


def test_archive_of_deliveries_to_monthly_files(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "nc"), os.path.join(scratch_dir, "csv")
    first, second = _grid(spark), _grid(spark, 9.0, hours=5).withColumn("file", F.lit("correction.nc"))
    netcdf_sink.write_netcdf_grids(first.unionByName(second), source, GRID_MEASURES)
    for name, arrived in (("x.nc", 1000), ("correction.nc", 2000)):
        os.utime(os.path.join(source, name), (arrived, arrived))
    # What a stopped run may have left.
    left = os.path.join(out, "_incoming", "backfill", "files", "stem=202201")
    os.makedirs(left)
    open(os.path.join(left, "part-0.csv"), "w").close()
    report = {r["stem"]: r for r in backfill.convert_grid_files(spark, source, out).collect()}
    assert {s: (r["rows"], r["written"]) for s, r in report.items()} == {"202201": (48, True), "202202": (60, True)}
    assert os.listdir(os.path.join(out, "_incoming")) == []
    deliveries = first.withColumn("at", F.lit(1)).unionByName(second.withColumn("at", F.lit(2)))
    expected = reanalysis_to_observations(deliveries.withColumnRenamed("file", "source_file").withColumn("ingested_at", F.timestamp_seconds("at")))
    rows = backfill.read_monthly(spark, out, ["202201", "202202"])
    assert sorted(map(str, rows.drop("stem").collect())) == sorted(map(str, expected.collect()))
    sources = spark.read.parquet(os.path.join(out, backfill.SOURCES)).collect()
    assert sorted((r["period"].month, os.path.basename(r["path"]), r["hours"]) for r in sources) == [
        (1, "correction.nc", 4), (1, "x.nc", 4), (2, "correction.nc", 1), (2, "x.nc", 5)]
    written = {name: os.stat(os.path.join(out, name)).st_mtime_ns for name in ("202201.csv", "202202.csv")}
    assert not any(r["written"] for r in backfill.convert_grid_files(spark, source, out).collect())
    assert written == {name: os.stat(os.path.join(out, name)).st_mtime_ns for name in written}


def test_unreadable_layout_is_named(spark, scratch_dir):
    from gridcast.sources.netcdf_writer import encode_classic

    data = encode_classic([("time", None), ("cell", 2), ("depth", 3)], [
        {"name": "time", "dims": ["time"], "dtype": ">i4", "data": [0], "attrs": {"units": "hours since 2000-01-01"}},
        *[{"name": c, "dims": ["cell"], "dtype": ">f8", "data": [1, 2]} for c in ("latitude", "longitude")],
        {"name": "t2m", "dims": ["time", "depth"], "dtype": ">f8", "data": [[1, 2, 3]]}])
    with open(os.path.join(scratch_dir, "odd.nc"), "wb") as out:
        out.write(data)
    with pytest.raises(Exception, match="odd.nc: t2m"):
        backfill.convert_grid_files(spark, scratch_dir, os.path.join(scratch_dir, "csv"))
