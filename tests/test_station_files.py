"""The station CSV read into the station table and cleaned."""

from __future__ import annotations

import os

from gridcast.operators.stations import station_table
from gridcast.sources.station_files import read_station_csv


def test_station_csv_rows_and_cleaning(spark, scratch_dir):
    path = os.path.join(scratch_dir, "station.csv")
    # Made-up stations: an accented region, blank labels, a point listed twice.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(
            "Latitude,Longitude,ElevationMeters,Region,Country2\n"
            "45.5,-73.25,36.9,Québec,CA\n"
            "40.0,-100.0,,,\n"
            "45.5,-73.25,40,Quebec City,ca\n"
            "-5.25,-60.0,12.2,\"Amazonas, Norte\",BR\n"
        )
    rows = sorted(tuple(r) for r in read_station_csv(spark, path).collect())
    assert rows == [
        (0, 45.5, -73.25, 36.9, "Québec", "CA", None),
        (1, 40.0, -100.0, None, None, None, None),
        (2, 45.5, -73.25, 40.0, "Quebec City", "ca", None),
        (3, -5.25, -60.0, 12.2, "Amazonas, Norte", "BR", None),
    ]
    table = {r.station_id: r for r in station_table(read_station_csv(spark, path)).collect()}
    assert sorted(table) == ["+-05.25-060.00/", "+40.00-100.00/", "+45.50-073.25/"]
    assert (table["+45.50-073.25/"].station_row, table["+45.50-073.25/"].elevation_m) == (0, 36)
    assert (table["+40.00-100.00/"].region, table["+40.00-100.00/"].country2) == ("", "")
