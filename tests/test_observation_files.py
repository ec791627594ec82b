"""Observation CSV files read back as numbered observation lines, across layouts and file splits."""

from __future__ import annotations

import os

from gridcast.schemas import CSV_HEADER
from gridcast.sources.observation_files import read_observation_csv

PLAIN = ",".join(CSV_HEADER)
INDEXED = "," + PLAIN


def _write(folder: str, name: str, lines: list[str]) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _expected(name, body, indexed):
    """obs_lines rows of a file body: line numbers from 2, empty fields as ''."""
    rows = []
    for k, text in enumerate(body):
        cells = text.split(",")
        row_index = cells.pop(0) if indexed else None
        utc, key, dew, temp, ghi, cloud, dni, wind, wdir, w100 = cells
        rows.append((name, k + 2, row_index, utc, key, dew, temp, ghi, dni, cloud, wind, w100, wdir))
    return rows


def test_layouts_blank_times_and_many_splits(spark, scratch_dir):
    dense = [
        "2020-01-31T00:00:00.000Z,+40.00-100.00/,20,31,562,6,427,10,50,15",
        "2020-01-31T00:00:00.000Z,+40.25-100.00/,21,32,0,0,0,3,190,7",
    ]
    # Made up for this test: a sparse, deliberately damaged file with blank
    # times, 'nan', a trailing '.0' and empty measures.
    sparse = [
        "0,2020-09-30T00:00:00.000Z,+40.00-100.00/,20,31,562,6,427,10,50,15",
        "1,,+40.25-100.00/,nan,31.0,,6,427,10,50,15",
        "2,2020-09-30T01:00:00.000Z,+40.00-100.00/,20,31,562,6,427,10,50,15",
    ]
    long_body = [
        f"2020-03-31T{(k // 100) % 24:02d}:00:00.000Z,+{10 + k % 100 * 0.25:05.2f}-100.00/,1,{k},0,0,0,0,0,0"
        for k in range(6000)
    ]
    _write(scratch_dir, "tile_a/202001.csv", [PLAIN, *dense])
    _write(scratch_dir, "tile_a/202009.csv", [INDEXED, *sparse])
    _write(scratch_dir, "tile b/202003.csv", [PLAIN, *long_body])

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_observation_csv(spark, scratch_dir)
        assert df.rdd.getNumPartitions() >= 1
        got = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = sorted(
        _expected("tile_a/202001.csv", dense, False)
        + _expected("tile_a/202009.csv", sparse, True)
        + _expected("tile b/202003.csv", long_body, False)
    )
    assert len(got) == len(want) == 6005
    assert got == want
