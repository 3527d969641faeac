"""Titles, points scales, sprint loads and duels at pit stops, on small made-up seasons."""

from __future__ import annotations

from pitwall.plans import race_trace, sprints, titles

RESULTS = "race_id bigint, driver_id bigint, constructor_id bigint, position int, points float"
RACES = "race_id bigint, race_year int, round int"


def test_title_is_decided_when_the_open_points_no_longer_suffice(spark):
    races = spark.createDataFrame([(1, 2000, 1), (2, 2000, 2), (3, 2000, 3), (4, 2001, 1), (5, None, 1)], RACES)
    results = [
        (1, 10, 7, 1, 10.0), (1, 11, 7, 2, 6.0),
        (2, 10, 7, 1, 10.0), (2, 12, 7, 2, 6.0),
        (3, 11, 7, 1, 10.0), (3, None, 7, 2, None),
        (4, 10, None, 1, 5.0), (4, 11, None, 2, 5.0),
        (5, 10, 7, 1, 99.0),
    ]  # the last race has no season
    got = {(r.race_year, r.title): tuple(r)[2:] for r in titles.title_decided(spark.createDataFrame(results, RESULTS), races).collect()}
    assert got == {
        (2000, "driver"): (3, 10, 2, 1, 14.0),  # 14 ahead with 10 open
        (2000, "constructor"): (3, 7, 1, 2, 16.0),  # nobody else competes
        (2001, "driver"): (1, None, None, None, None),  # a tie is never decided
        (2001, "constructor"): (1, None, None, None, None),  # nobody competes
    }


def test_long_seasons_are_not_spread_over_every_race(spark):
    """Each of many drivers starts once in a long season; only the first scores in every race."""
    n = 3000
    races = spark.range(1, n + 1).selectExpr("id AS race_id", "2000 AS race_year", "CAST(id AS int) AS round")
    champion = spark.range(1, n + 1).selectExpr("id AS race_id", "0L AS driver_id", "7L AS constructor_id", "1 AS position", "2F AS points")
    others = spark.range(1, n + 1).selectExpr("id AS race_id", "id AS driver_id", "8L AS constructor_id", "2 AS position", "1F AS points")
    decided = titles.title_decided(champion.unionByName(others), races)
    spans = titles._leaders(
        spark.range(n).selectExpr("2000 AS race_year", "'driver' AS title", "id AS entrant", "CAST(id AS double) AS total", "1 AS nth", f"{n}L AS until"),
        spark.range(1, n + 1).selectExpr("2000 AS race_year", "'driver' AS title", "CAST(id AS int) AS nth", f"{n}L AS races"),
        ["race_year", "title"],
    )
    assert {tuple(r)[3:] for r in spans.collect()} == {(n - 1, n - 1.0, n - 2.0)}
    # 2 points a race against 1 in all, with 2 open a race: ahead by more than the rest from race 1501 on.
    # The teams are 1 point a race apart: 2001 ahead with 1998 open.
    assert {tuple(r) for r in decided.collect()} == {
        (2000, "driver", n, 0, 1501, 1499, 3001.0), (2000, "constructor", n, 7, 2001, 999, 2001.0),
    }


def test_places_change_with_the_scale(spark):
    races = spark.createDataFrame([(1, 2000, 1), (2, 2000, 2), (3, 2000, 3), (4, 2001, 1)], RACES)
    rows = [(1, 1, 0, 1, 10.0), (1, 2, 0, 2, 6.0), (2, 2, 0, 2, 6.0), (2, 3, 0, 1, 10.0), (3, 2, 0, None, None), (4, 1, 0, 2, 0.0), (4, 4, 0, 1, 1.0)]
    got = titles.points_scale_effect(spark.createDataFrame(rows, RESULTS), races)
    assert {tuple(r) for r in got.collect()} == {(2000, 1, 2, 1, 2), (2000, 2, 1, 1, 3), (2000, 3, 2, 1, 2), (2001, 1, 2, 2, 2), (2001, 4, 1, 1, 1)}


def test_points_scales_do_not_gather_drivers_by_position(spark):
    races = spark.createDataFrame([(1, 2000, 1)], RACES)
    results = spark.createDataFrame([(1, 1, 7, 1, 10.0)], RESULTS)
    key = "spark.sql.autoBroadcastJoinThreshold"
    threshold = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = titles.points_scale_effect(results, races)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, threshold)
    assert "hashpartitioning(race_year" in plan and "hashpartitioning(position" not in plan


def test_sprints_drop_by_drop_equal_one_load(spark, scratch):
    columns = [c.split()[0] for c in sprints.LANDED_SCHEMA.split(", ")]

    def row(key, points, day):
        return tuple({"sprintId": key, "raceId": 1, "points": points, "file_date": day}.get(c) for c in columns)

    rows = [row(1, 8.0, "2021-03-21"), row(1, 8.0, "2021-03-21"), row(20_001, 7.0, "2021-03-21"), row(1, 0.0, "2021-03-28")]
    raw = spark.createDataFrame(rows, sprints.LANDED_SCHEMA)
    for day in ("2021-03-21", "2021-03-28"):
        sprints.load(spark, raw.where(f"file_date = '{day}'"), str(scratch / "steps"))
    files = {p.name for p in (scratch / "once").rglob("*.parquet")}
    for _ in range(2):
        once = sprints.load(spark, raw, str(scratch / "once"))
        files = files or {p.name for p in (scratch / "once").rglob("*.parquet")}
    assert files == {p.name for p in (scratch / "once").rglob("*.parquet")}
    steps = spark.read.schema(sprints.SCHEMA).parquet(str(scratch / "steps"))
    shown = ["sprint_id", "points", "file_date"]
    want = [(1, 0.0, "2021-03-28"), (20_001, 7.0, "2021-03-21")]
    assert sorted(map(tuple, once.select(shown).collect())) == sorted(map(tuple, steps.select(shown).collect())) == want


def test_stopping_first_gains_the_place(spark):
    laps = [(1, d, lap, p) for lap, order in enumerate(([5, 6], [5, 6], [5, 6], [6, 5], [6, 5]), 1) for p, d in enumerate(order, 1)]
    raw_laps = spark.createDataFrame([(*x, 90_000, "d") for x in laps], "raceId bigint, driverId bigint, lap int, position int, milliseconds int, file_date string")
    stops = [(1, 6, 1, 2, "d"), (1, 5, 1, 3, "d"), (1, 5, 2, None, "d")]
    raw_stops = spark.createDataFrame(stops, "raceId bigint, driverId bigint, stop int, lap int, file_date string")
    races = spark.createDataFrame([(1, 70)], "race_id bigint, circuit_id int")
    assert [tuple(r) for r in race_trace.undercut_success(raw_laps, raw_stops, races).collect()] == [(70, 1, 1, 1.0)]


def test_gaps_end_with_a_missing_lap(spark):
    rows = [(1, 5, 1, 100), (1, 5, 2, 100), (1, 6, 1, 90), (1, 6, 3, 90), (1, 7, 1, 100), (1, 7, 2, None), (1, 7, 0, 5)]
    got = race_trace.race_gaps(spark.createDataFrame(rows, "race_id bigint, driver_id bigint, lap int, milliseconds int"))
    assert {tuple(r)[1:] for r in got.collect()} == {
        (6, 1, 90, 1, 0, None), (5, 1, 100, 2, 10, 10), (7, 1, 100, 2, 10, 10),
        (5, 2, 200, 1, 0, None), (7, 2, None, None, None, None), (6, 3, None, None, None, None),
    }
