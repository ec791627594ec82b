"""A real archive folder listed and catalogued without opening any file."""

from __future__ import annotations

import datetime as dt
import os

from gridcast.operators.catalog import grid_catalog, pending_conversions
from gridcast.sources.archive_listing import list_archive


def _touch(root, rel, size):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(b"\0" * size)


def test_listing_feeds_the_catalog(spark, scratch_dir):
    files = {
        "nc/202001.nc": 64, "nc/202002.nc": 0, "nc/202003_202005.nc": 32, "nc/backup copy.nc": 8,
        "csv1/202001.csv": 16, "pww/202001.pww": 16, "log.txt": 4,
    }
    for rel, size in files.items():
        _touch(scratch_dir, rel, size)
    listing = list_archive(spark, scratch_dir)
    rows = {r.path: r for r in listing.collect()}
    assert {p: r.size_bytes for p, r in rows.items()} == files
    assert all(isinstance(r.modified_at, dt.datetime) for r in rows.values())
    cat = {r.path: r for r in grid_catalog(listing).collect()}
    assert cat["nc/202003_202005.nc"].period == dt.date(2020, 3, 1)
    assert cat["nc/backup copy.nc"].period is None and cat["log.txt"].folder == ""
    pending = sorted(r.path for r in pending_conversions(listing).collect())
    assert pending == ["nc/202003_202005.nc", "nc/backup copy.nc"]
