"""Small worked scenarios with expected values computed by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitwall.functions.columns import clock_ms, full_name, int_id, race_timestamp, word
from pitwall.plans import presentation, reports
from pitwall.plans.driver_batches import Batch, merge_batches


def test_driver_batches_fold_in_order(spark):
    # Made-up drivers around the edges of the ranges.
    born = {1: 1950, 2: 1970, 3: 1979, 4: 1989, 5: 1990, 6: None}
    names = {1: ("Zoé", "Weiß"), 2: ("Él", None), 3: (None, " de Ruß "), 4: ("a", "b"), 5: ("c", "d"), 6: ("e", "f")}
    rows = [(k, year and dt.date(year, 12, 31), names[k]) for k, year in born.items()]
    drivers = spark.createDataFrame(rows, "driverId BIGINT, dob DATE, name STRUCT<forename: STRING, surname: STRING>")
    merged = {r.driver_id: (r.forename, r.surname, r.created_by, r.updated_by) for r in merge_batches(drivers).collect()}
    assert merged == {
        1: ("ZOÉ", "WEISS", 1, 3),
        2: ("ÉL", None, 1, 2),
        3: (None, " DE RUSS ", 1, 2),
        4: ("A", "B", 2, None),
        5: ("C", "D", 3, None),
    }
    one = merge_batches(drivers, [Batch([(1940, 1950), (1985, 1990)])]).collect()
    assert {r.driver_id for r in one} == {1, 4, 5} and all(r.updated_by is None for r in one)


def _race_results(spark, rows):
    return spark.createDataFrame(
        rows, "file_date STRING, race_year INT, driver_name STRING, driver_nationality STRING, "
              "points FLOAT, position INT, race_name STRING, team STRING"
    )


def test_season_scope_and_batch_scope(spark):
    rr = _race_results(spark, [
        ("d1", 2021, "A", "X", 25.0, 1, "r1", "T"), ("d1", 2021, "B", "X", 18.0, 2, "r1", "T"),
        ("d2", 2021, "A", "X", 19.0, 2, "r2", "T"), ("d2", 2021, "B", "X", 25.0, 1, "r2", "T"),
    ])
    season = {r.driver_name: r.total_points for r in presentation.driver_standings(rr).collect()}
    assert season == {"A": 44.0, "B": 43.0}
    batch = presentation.standings_by_drop(rr, ["driver_name", "driver_nationality"], "driver_rank")
    assert {r.driver_name: (r.total_points, r.driver_rank) for r in batch.collect()} == {
        "B": (25.0, 1), "A": (19.0, 2)}


def test_ties_share_a_rank_and_skip(spark):
    rows = []
    for name, pts, wins in (("a", 50, 2), ("b", 50, 1), ("c", 50, 1), ("d", 40, 0)):
        rows.append(("d1", 2021, name, "X", float(pts - 25 * wins), 5, "r0", "T"))
        rows += [("d1", 2021, name, "X", 25.0, 1, f"r{i}", "T") for i in range(wins)]
    ranks = {r.driver_name: r.driver_rank for r in presentation.driver_standings(_race_results(spark, rows)).collect()}
    assert ranks == {"a": 1, "b": 2, "c": 2, "d": 4}


def test_threshold_is_strict(spark):
    scores = spark.createDataFrame(
        [("A", 2020, 5)] * 50 + [("B", 2020, 5)] * 51, "driver_name STRING, race_year INT, calculated_points INT"
    )
    assert [r.driver_name for r in reports.dominance(scores, "driver_name", 50).collect()] == ["B"]


def test_orphan_result_is_left_out(spark):
    results = spark.createDataFrame(
        [(1, 10, 100, 5, 1, 25.0, 1, "1:00:00.000", "d1"), (1, 99, 100, 5, 2, 18.0, 2, "+1.0", "d1")],
        "race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, grid INT, fastest_lap INT, points FLOAT, "
        "position INT, time STRING, file_date STRING",
    )
    races = spark.createDataFrame([(1, 2021, "GP", None, 7)],
                                  "race_id BIGINT, race_year INT, name STRING, race_timestamp TIMESTAMP, circuit_id BIGINT")
    circuits = spark.createDataFrame([(7, "Town")], "circuit_id BIGINT, location STRING")
    drivers = spark.createDataFrame([(10, "Ann Lee", 4, "X")],
                                    "driver_id BIGINT, name STRING, number INT, nationality STRING")
    teams = spark.createDataFrame([(100, "Team")], "constructor_id BIGINT, name STRING")
    rr = presentation.race_results(results, races, circuits, drivers, teams)
    assert [r.driver_name for r in rr.collect()] == ["Ann Lee"]


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("2020-01-05", "12:30:00", " 3 ", "1:02.345", "Ann", "van der Berg"),
         ("2020-01-05", "TBC", "\\N", "23.456", None, "Solo"),
         ("2020-01-05", "25:00:00", "x1", "\\N", "Bo", None),
         (None, "\\N", "", "", "Cy", "Dee")],
        "d STRING, t STRING, c STRING, dur STRING, fore STRING, sur STRING",
    ).withColumn("d", F.col("d").cast("date"))
    out = df.select(
        race_timestamp("d", "t").alias("ts"), int_id("c").alias("cid"), clock_ms("dur").alias("ms"),
        clock_ms("dur", minutes_required=True).alias("ms_q"), full_name("fore", "sur").alias("name"),
    ).withColumn("second", word("name", 1)).collect()
    assert out[0].ts == dt.datetime(2020, 1, 5, 12, 30)
    assert [r.ts for r in out[1:]] == [None, None, None]
    assert [r.cid for r in out] == [3, None, None, None]
    assert [r.ms for r in out] == [62345, 23456, None, None]
    assert [r.ms_q for r in out] == [62345, None, None, None]
    assert [r.name for r in out] == ["Ann van der Berg", None, None, "Cy Dee"]
    assert out[0].second == "van" and out[3].second == "Dee"
