"""A snapshot drop that renames a team and adds a driver refreshes every table it reaches."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from pitwall import jobs
from pitwall.plans.lake import Lake
from pitwall.sources.datasets import DATASETS
from rows import bag, spark_rows

D1, D2, D3 = "2021-03-21", "2021-03-28", "2021-04-04"


def _landing(spark, root):
    # Made-up drops: D1 and D3 deliver dimension snapshots, D2 only results.
    day = dt.date(2021, 3, 21)
    rows = {
        "circuits": [(1, "c1", "Ring", "Town", "Land", 0.0, 0.0, 1, "u", d) for d in (D1, D3)],
        "races": [(10, 2021, 1, "1", "GP One", day, "12:00:00", "u", d) for d in (D1, D3)]
        + [(11, 2021, 2, " 1 ", "GP Two", day, "TBC", "u", D3)],
        "constructors": [(5, "t", "Old Name", "X", "u", D1), (5, "t", "New Name", "X", "u", D3)],
        "drivers": [(1, "a", 4, "AAA", ("Ann", "Lee"), day, "X", "u", d) for d in (D1, D3)]
        + [(2, "b", 7, "BBB", ("Bo", "Ng"), day, "Y", "u", D3)],
        "results": [
            (100, 10, 1, 5, 4, 1, 1, "1", 1, 25.0, 50, "t", 1, 1, 1, "t", 1.0, 1, D1),
            (101, 10, 2, 5, 7, 2, 2, "2", 2, 18.0, 50, "t", 1, 1, 1, "t", 1.0, 1, D1),
            (102, 11, 1, 5, 4, 1, 2, "2", 2, 18.0, 50, "t", 1, 1, 1, "t", 1.0, 1, D2),
            (103, 11, 2, 5, 7, 2, 1, "1", 1, 25.0, 50, "t", 1, 1, 1, "t", 1.0, 1, D2),
        ],
    }
    for name, ds in DATASETS.items():
        df = spark.createDataFrame(rows.get(name, []), ds.landed_schema)
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_jobs_on_an_existing_lake_and_with_an_empty_fact(spark, tmp_path):
    root = str(tmp_path / "landing")
    _landing(spark, root)  # qualifying, pit stops and lap times have no rows
    lake = Lake(str(tmp_path / "lake"))
    counts = {r.table_name: r.row_count for r in jobs.load_backfill(spark, root, lake=lake).collect()}
    assert counts == {"results": 4, "qualifying": 0, "pit_stops": 0, "lap_times": 0}
    assert jobs.rebuild_layers(spark, root).where("row_count = 0").count() == 3
    rejected = {(r.table_name, r.file_date, r.reason): r.row_count for r in jobs.validate_fact_rows(spark, root, lake=lake).collect()}
    assert rejected == {}
    first = bag(spark_rows(jobs.history_record(spark, root, lake=lake)))
    assert bag(spark_rows(jobs.history_record(spark, root, lake=lake))) == first


def _files(lake):
    return {p: p.stat().st_mtime_ns for p in Path(lake.root).rglob("*.parquet") if "/control/" not in str(p)}


def test_second_runs_leave_files_and_stamps_alone(spark, tmp_path):
    root = str(tmp_path / "landing")
    _landing(spark, root)
    lake = Lake(str(tmp_path / "lake"))
    runs = (
        jobs.race_results, jobs.driver_standings, jobs.constructor_standings, jobs.driver_standings_batch,
        jobs.calculated_race_results, jobs.ingest_results,
    )
    first = [bag(spark_rows(run(spark, root, lake=lake))) for run in runs]
    files = _files(lake)
    assert [bag(spark_rows(run(spark, root, lake=lake))) for run in runs] == first
    assert _files(lake) == files
