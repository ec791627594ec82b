"""The continued station series and the yearly inventory, against plain versions of themselves."""

from __future__ import annotations

import re
from collections import defaultdict

from gridcast.plans import archive_jobs, forecast_jobs, grid_jobs
from gridcast.schemas import OBS_MEASURES
from gridcast.sources.tables import read_archive_files


def test_series_takes_reanalysis_then_the_newest_complete_run(spark, sf001):
    runs = forecast_jobs.forecast_run_completeness(spark, sf001).collect()
    complete = {r["run_time"] for r in runs if r["complete"]}
    assert 0 < len(complete) < len(runs)
    measures = lambda r: tuple(r[m] for m in OBS_MEASURES)
    want = {}
    for r in sorted(forecast_jobs.forecast_observations(spark, sf001).collect(), key=lambda r: r["run_time"]):
        if r["run_time"] in complete:
            want[r["time"], r["station_id"]] = ("forecast", r["run_time"], measures(r))
    for r in grid_jobs.reanalysis_to_observations(spark, sf001).collect():
        want[r["time"], r["station_id"]] = ("reanalysis", None, measures(r))
    rows = forecast_jobs.continuous_station_weather(spark, sf001).collect()
    assert len(rows) == len(want)
    assert {(r["time"], r["station_id"]): (r["source"], r["run_time"], measures(r)) for r in rows} == want


def test_inventory_counts_every_file_once(spark, sf001):
    want = defaultdict(lambda: [0, 0, 0])
    for f in read_archive_files(spark, sf001).collect():
        folder, _, name = f["path"].rpartition("/")
        year = re.search("[123][0-9]{3}", name)
        total = want[folder, int(year[0]) if year else None]
        total[0] += 1
        total[1] += f["size_bytes"] == 0
        total[2] += f["size_bytes"]
    rows = archive_jobs.yearly_archive_inventory(spark, sf001).collect()
    assert {(r["folder"], r["year"]): [r["files"], r["empty_files"], r["total_bytes"]] for r in rows} == want
