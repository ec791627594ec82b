"""Classic NetCDF grid files read by the Spark data source, against values computed by hand."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest

from gridcast.sources.netcdf import read_netcdf_grid
from gridcast.sources.netcdf_writer import encode_classic

HOURS_1900 = "hours since 1900-01-01 00:00:00.0"
BASE = dt.datetime(1900, 1, 1)


def _write(folder: str, name: str, data: bytes) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def _gridded_file(version: int) -> tuple[bytes, list[tuple]]:
    """A dense 5-hour, 3 x 4 grid with packed, filled and NaN values, and the rows it must flatten to."""
    hours = np.array([1094376 + h for h in range(5)], dtype=">i4")
    lats = np.array([50.0, 49.75, 49.5], dtype=">f4")
    lons = np.array([-100.0, -99.75, -99.5, -99.25], dtype=">f4")
    rng = np.random.default_rng(7)
    t2m_raw = rng.integers(-30000, 30000, size=(5, 3, 4)).astype(">i2")
    t2m_raw[1, 2, 3] = -32767
    scale, offset = 0.0015, 260.5
    ssrd = rng.normal(100000, 5000, size=(5, 3, 4)).astype(">f8")
    ssrd[0, 0, 0] = np.nan
    ssrd[4, 1, 2] = -1.0e20
    data = encode_classic(
        [("longitude", 4), ("latitude", 3), ("time", None)],
        [
            {"name": "longitude", "dims": ["longitude"], "dtype": ">f4", "data": lons, "attrs": {"units": "degrees_east"}},
            {"name": "latitude", "dims": ["latitude"], "dtype": ">f4", "data": lats, "attrs": {"units": "degrees_north"}},
            {"name": "time", "dims": ["time"], "dtype": ">i4", "data": hours, "attrs": {"units": HOURS_1900}},
            {"name": "t2m", "dims": ["time", "latitude", "longitude"], "dtype": ">i2", "data": t2m_raw,
             "attrs": {"scale_factor": scale, "add_offset": offset, "_FillValue": np.int16(-32767),
                       "missing_value": np.int16(-32767), "units": "K"}},
            {"name": "ssrd", "dims": ["time", "latitude", "longitude"], "dtype": ">f8", "data": ssrd,
             "attrs": {"_FillValue": -1.0e20}},
        ],
        {"Conventions": "CF-1.6"},
        version=version,
    )
    rows = []
    for t in range(5):
        for i in range(3):
            for j in range(4):
                raw = int(t2m_raw[t, i, j])
                t2m = None if raw == -32767 else raw * scale + offset
                s = float(ssrd[t, i, j])
                rows.append((BASE + dt.timedelta(hours=int(hours[t])), float(lats[i]), float(lons[j]), t2m,
                             None if s == -1.0e20 else s))
    return data, rows


def _close(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)


@pytest.mark.parametrize("version", [1, 2])
def test_gridded_file_flattens_with_packing_and_fills(spark, scratch_dir, version):
    data, want = _gridded_file(version)
    _write(scratch_dir, "era5_202001.nc", data)
    df = read_netcdf_grid(spark, scratch_dir, times_per_partition=2)
    assert df.rdd.getNumPartitions() == 3
    got = sorted(
        (r.time, r.latitude, r.longitude, r.t2m, r.ssrd, r.z, r.source_file) for r in df.collect()
    )
    assert len(got) == len(want) == 60
    for g, w in zip(got, sorted(want, key=lambda r: (r[0], r[1], r[2]))):
        assert g[:3] == w[:3]
        assert _close(g[3], w[3]) and _close(g[4], w[4]), (g, w)
        assert g[5] is None and g[6] == "era5_202001.nc"


def test_cell_list_file_with_fixed_time_dimension(spark, scratch_dir):
    lats = np.array([10.0, 20.25, 30.5])
    lons = np.array([-60.0, -70.25, -80.5])
    secs = np.array([0, 3600, 7200], dtype=">f8")
    u10 = np.arange(9, dtype=">f8").reshape(3, 3) - 4.0
    data = encode_classic(
        [("time", 3), ("cell", 3)],
        [
            {"name": "valid_time", "dims": ["time"], "dtype": ">f8", "data": secs,
             "attrs": {"units": "seconds since 2024-07-31"}},
            {"name": "latitude", "dims": ["cell"], "dtype": ">f8", "data": lats},
            {"name": "longitude", "dims": ["cell"], "dtype": ">f8", "data": lons},
            {"name": "u10", "dims": ["time", "cell"], "dtype": ">f8", "data": u10},
        ],
    )
    _write(scratch_dir, "cells.nc", data)
    rows = read_netcdf_grid(spark, os.path.join(scratch_dir, "*.nc"), variables=["u10", "v10"]).collect()
    got = sorted((r.time, r.latitude, r.longitude, r.u10, r.v10) for r in rows)
    want = sorted(
        (dt.datetime(2024, 7, 31, t), lats[c], lons[c], float(u10[t, c]), None) for t in range(3) for c in range(3)
    )
    assert got == want


def test_netcdf4_files_are_rejected(spark, scratch_dir):
    # Made-up bytes with the HDF5 signature, standing in for a NetCDF-4 file.
    _write(scratch_dir, "new_format.nc", b"\x89HDF\r\n\x1a\n" + b"\x00" * 64)
    with pytest.raises(Exception, match="NetCDF-4"):
        read_netcdf_grid(spark, scratch_dir).collect()


def _mixed_file(dims: list[str]) -> bytes:
    """One hour, one latitude, three longitudes; versions 5 (preliminary) and 1 (final) of a measure."""
    values = np.array([[[[1.0, 2.0, np.nan]], [[10.0, np.nan, np.nan]]]])
    coordinates = [("time", [1094376], ">i4"), ("expver", [5, 1], ">i4"), ("latitude", [50.0], ">f8"), ("longitude", [1.0, 2.0, 3.0], ">f8")]
    variables = [
        {"name": n, "dims": [n], "dtype": t, "data": np.array(v, dtype=t), "attrs": {"units": HOURS_1900} if n == "time" else {}}
        for n, v, t in coordinates]
    variables.append({"name": "t2m", "dims": dims, "dtype": ">f8", "data": values.astype(">f8"), "attrs": {"_FillValue": -1.0e20}})
    return encode_classic([("time", None), ("expver", 2), ("latitude", 1), ("longitude", 3)], variables, {})


def test_final_values_win_over_preliminary_ones(spark, scratch_dir):
    _write(scratch_dir, "mixed.nc", _mixed_file(["time", "expver", "latitude", "longitude"]))
    rows = read_netcdf_grid(spark, scratch_dir, ["t2m", "d2m"]).orderBy("longitude").collect()
    assert [r.t2m for r in rows[:1]] == [10.0] and all(r.d2m is None for r in rows)


def test_unknown_layout_is_an_error(spark, scratch_dir):
    _write(scratch_dir, "odd.nc", _mixed_file(["time", "latitude", "expver", "longitude"]))
    with pytest.raises(Exception, match="odd.nc: t2m has dimensions"):
        read_netcdf_grid(spark, scratch_dir, ["t2m"]).collect()
