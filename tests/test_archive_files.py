"""Monthly CSV backfill, yearly tables, sparse CSV and forecast staging."""

from __future__ import annotations

import csv
import os

from pyspark.sql import functions as F

from gridcast.operators.forecast import read_staged, stage_fields, staged_partitions
from gridcast.operators.observations import reanalysis_to_observations
from gridcast.plans import forecast_jobs, grid_jobs
from gridcast.schemas import CSV_HEADER
from gridcast.sources.tables import read_grid


def test_backfill_writes_whole_months_and_resumes(spark, sf001, scratch_dir):
    first = {r["stem"]: r for r in grid_jobs.backfill_archive(spark, sf001, scratch_dir).collect()}
    assert len(first) == 48 and all(r["written"] for r in first.values())
    names = sorted(n for n in os.listdir(scratch_dir) if n.endswith(".csv"))
    assert names == sorted(f"{s}.csv" for s in first)
    with open(os.path.join(scratch_dir, "202407.csv")) as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == CSV_HEADER
    body = lines[1:]
    assert len(body) == first["202407"]["rows"]
    assert body == sorted(body, key=lambda r: (r[0], r[1].encode()))
    obs = reanalysis_to_observations(read_grid(spark, sf001)).where(
        F.date_format("time", "yyyyMM") == "202407"
    ).count()
    assert obs == len(body)

    again = grid_jobs.backfill_archive(spark, sf001, scratch_dir).collect()
    assert not any(r["written"] for r in again)
    # Simulate a stop that lost one month: only that month is written again.
    os.remove(os.path.join(scratch_dir, "202203.csv"))
    third = grid_jobs.backfill_archive(spark, sf001, scratch_dir).collect()
    assert [r["stem"] for r in third if r["written"]] == ["202203"]
    assert {r["stem"]: r["rows"] for r in third} == {s: r["rows"] for s, r in first.items()}


def test_consolidate_years_keeps_every_row(spark, sf001, scratch_dir):
    years = {r["year"]: r for r in grid_jobs.consolidate_years(spark, sf001, scratch_dir).collect()}
    total = reanalysis_to_observations(read_grid(spark, sf001)).count()
    assert sorted(years) == [2021, 2022, 2023, 2024]
    assert sum(r["rows"] for r in years.values()) == total
    assert all(r["months"] == 12 for r in years.values())


def test_staging_replay_leaves_same_table(spark, sf001, scratch_dir):
    before = sorted(forecast_jobs.stage_forecast_fields(spark, sf001, scratch_dir).collect())
    staged = read_staged(spark, os.path.join(scratch_dir, "staged_fields"))
    first_run = staged.agg(F.min("run_time")).first()[0]
    one_run = staged.where(F.col("run_time") == first_run)
    table = os.path.join(scratch_dir, "replayed")
    stage_fields(one_run, table)
    once = sorted(staged_partitions(read_staged(spark, table)).collect())
    stage_fields(one_run, table)
    assert sorted(staged_partitions(read_staged(spark, table)).collect()) == once
    assert once == [r for r in before if r["run_time"] == first_run]
    # Replaying one run over the full table replaces only that run's partitions.
    stage_fields(one_run, os.path.join(scratch_dir, "staged_fields"))
    again = staged_partitions(read_staged(spark, os.path.join(scratch_dir, "staged_fields")))
    assert sorted(again.collect()) == before
