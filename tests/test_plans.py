"""Physical plans: filters reach the scans, shuffles are shared, no row-at-a-time Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from pitwall import jobs
from pitwall.operators import tables
from pitwall.plans import quality, reports
from pitwall.plans.drops import Drops


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def landing(data_dir):
    return str(data_dir / "sf0.001")


def test_season_filter_reaches_the_scan(spark, landing):
    p = plan(jobs.season_races_filter(spark, landing, 2019, 5))
    assert re.search(r"PushedFilters: \[.*EqualTo\(year,2019\)", p)
    assert re.search(r"ReadSchema: struct<raceId:bigint,year:int,round:int,name:string,date:date,time:string,file_date:string>", p)


def test_lap_stats_shuffle_once_on_the_race(spark, landing):
    p = plan(jobs.lap_time_stats(spark, landing))
    exchanges = re.findall(r"\bExchange\b.*", p.split("\n\n")[0])
    assert len(exchanges) == 1
    assert "hashpartitioning(raceId" in p


def test_gaps_use_more_tasks_for_more_laps(spark, landing, monkeypatch):
    monkeypatch.setattr(jobs, "LAPS_PER_TASK", 100)
    laps = Drops.from_landing(spark, landing).raw("lap_times").count()
    assert re.search(rf"hashpartitioning\(raceId#\d+L, {-(-laps // 100)}\)", plan(jobs.race_gaps(spark, landing)))


def test_stops_ahead_are_found_without_sorting_the_laps_again(spark, landing):
    p = plan(jobs.undercut_success(spark, landing))
    sorts = [re.sub(r"#\d+L?", "", x) for x in re.findall(r"\) Sort\n.*\nArguments: \[(.*?)\]", p)]
    assert not any(x == "raceId ASC NULLS FIRST, driverId ASC NULLS FIRST, lap ASC NULLS FIRST" for x in sorts)
    assert sum("driverId" in x and "lap" in x for x in sorts) == 1


@pytest.mark.parametrize("name", [
    "driver_standings", "calculated_race_results", "driver_leaderboard", "lap_position_changes",
    "qualifying_gaps", "teammate_head_to_head", "validate_fact_rows", "history_summary",
])
def test_no_python_in_plans(spark, landing, name):
    p = plan(getattr(jobs, name)(spark, landing))
    assert "PythonUDF" not in p and "EvalPython" not in p and "PythonRunner" not in p


def test_upsert_reads_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(k, k % 5) for k in range(50)], "k BIGINT, block BIGINT")
    tables.overwrite(df, path, "block")
    touched = tables._touched(spark.read.parquet(path), "block", [1, 3])
    p = plan(touched)
    assert re.search(r"PartitionFilters: \[.*block.*IN \(1,3\)", p) or re.search(r"PartitionFilters: \[.*In\(block", p)
    assert touched.count() == 20


def test_rank_limit_is_pushed_below_the_single_partition_window(spark, landing):
    p = plan(jobs.top_drivers_by_year(spark, landing, k=3, min_count=0))
    assert "WindowGroupLimit" in p


def test_corrections_report_values_that_were_taken_back(spark):
    rows = [
        (1, 7, 1, 10.0, "1", 1, "2024-01-01"),
        (1, 7, 1, 8.0, "2", 2, "2024-02-01"),
        (1, 7, 1, 10.0, "1", 1, "2024-03-01"),
        (2, 7, 2, None, "R", None, "2024-01-01"),
        (2, 7, 2, None, "R", None, "2024-02-01"),
        (3, 7, 3, None, "R", None, "2024-01-01"),
        (3, 7, 3, None, "W", None, "2024-02-01"),
    ]
    schema = "resultId long, raceId long, driverId long, points double, positionText string, position int, file_date string"
    found = quality.result_corrections(spark.createDataFrame(rows, schema)).orderBy("result_id").collect()
    assert [tuple(r) for r in found] == [
        (1, 7, "2024-01-01", "2024-03-01", 10.0, 10.0, "1", "1", 1, 1),
        (3, 7, "2024-01-01", "2024-02-01", None, None, "R", "W", None, None),
    ]


def test_a_null_name_is_ranked_like_any_other(spark):
    scores = spark.createDataFrame(
        [(2020, None, 10), (2020, None, 8), (2020, "Ada", 5), (2020, "Ada", 3), (2020, "Bo", 1), (2020, "Bo", 1)],
        "race_year int, driver_name string, calculated_points int",
    )
    rows = reports.top_by_year(scores, "driver_name", 2, 1).collect()
    assert [(r.driver_name, r.total_points) for r in rows] == [(None, 18), ("Ada", 8)]


def test_seasons_are_picked_before_deduplication(spark, data_dir):
    drops = Drops.from_landing(spark, str(data_dir / "sf0.001"))
    everything, picked = drops.stored("results"), drops.of_seasons([2020]).stored("results")
    races = drops.latest("races").where("race_year = 2020").select("race_id")
    wanted = everything.join(races, "race_id", "left_semi")
    assert 0 < picked.count() == wanted.count() < everything.count()
    assert picked.exceptAll(wanted.select(picked.columns)).isEmpty()
