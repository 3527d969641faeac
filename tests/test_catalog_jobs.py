"""Catalog tables and views, parameter binding, and the ingest jobs without their clock columns."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.plans import sql_checks as sc
from pitwall.plans.lake import Lake
from rows import bag, diff, duck_rows, spark_rows

TABLES = ["circuits", "races", "constructors", "drivers", "results", "qualifying", "pit_stops", "lap_times"]


@pytest.fixture(scope="module")
def landing(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def con(landing):
    c = duckdb.connect()
    for t in TABLES:
        c.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landing}/{t}.parquet')")
    return c


def test_store_query_as_table_refuses_an_existing_name(spark, landing):
    db, _ = jobs.new_database(spark)
    first = jobs.store_query_as_table(spark, landing, 2020, f"{db}.rr2020")
    n = first.count()
    assert n == jobs.race_results(spark, landing).where(F.col("race_year") == 2020).count()
    with pytest.raises(Exception):
        jobs.store_query_as_table(spark, landing, 2020, f"{db}.rr2020")
    assert spark.table(f"{db}.rr2020").count() == n


def test_insert_by_name_appends_by_column_name(spark, landing, con):
    db, _ = jobs.new_database(spark)
    table = f"{db}.team_points"
    once = jobs.insert_by_name(spark, landing, 2020, table)
    cols, rows = duck_rows(con, sc.INSERT_BY_NAME_SQL)
    assert once.columns == ["team", "race_year", "total_points"] == list(cols)
    assert bag(spark_rows(once)) == bag(rows)
    twice = jobs.insert_by_name(spark, landing, 2020, table)
    assert twice.count() == 2 * len(rows)


def test_external_table_keeps_files_when_dropped(spark, landing, tmp_path):
    db, _ = jobs.new_database(spark)
    folder = str(tmp_path / "ext")
    read = jobs.register_external_table(spark, landing, 2020, folder, f"{db}.ext")
    rows = bag(spark_rows(read))
    spark.sql(f"DROP TABLE {db}.ext")
    assert bag(spark_rows(spark.read.parquet(folder))) == rows


def test_views_of_three_scopes(spark, landing):
    counts = {r.scope: r.row_count for r in jobs.session_views(spark, landing).collect()}
    n = jobs.race_results(spark, landing).count()
    assert counts == {"session": n, "application": n, "catalog": n}
    assert spark.newSession().sql("SELECT count(*) FROM global_temp.gv_race_results").first()[0] == n


def test_parameter_is_bound_not_pasted(spark, landing):
    valid = jobs.parameterized_race_query(spark, landing, 2019).count()
    assert valid > 0
    try:
        hostile = jobs.parameterized_race_query(spark, landing, "2019 OR 1=1").count()
    except Exception:
        hostile = 0
    assert hostile <= valid


INGEST_SQL = {
    "results": sc.PRELUDE + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps,
       time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, '' AS data_source, file_date FROM res""",
    "lap_times": sc.PRELUDE + """
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, '' AS data_source,
       file_date FROM laps""",
    "races": """
SELECT raceId AS race_id, year AS race_year, round,
       TRY_CAST(regexp_replace(circuitId, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS circuit_id, name,
       try_strptime(CAST(date AS VARCHAR) || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp,
       '' AS data_source
FROM races WHERE file_date = (SELECT min(file_date) FROM races)""",
    "drivers": """
SELECT driverId AS driver_id, driverRef AS driver_ref, number, code, name.forename || ' ' || name.surname AS name,
       dob, nationality, '' AS data_source
FROM drivers WHERE file_date = (SELECT min(file_date) FROM drivers)""",
}


@pytest.mark.parametrize("name", sorted(INGEST_SQL))
def test_ingest_jobs_without_clock(spark, landing, con, tmp_path, name):
    df = getattr(jobs, f"ingest_{name}")(spark, landing, lake=Lake(str(tmp_path)))
    assert df.where(F.col("ingestion_date").isNull()).count() == 0
    df = df.drop("ingestion_date")
    cols, rows = duck_rows(con, INGEST_SQL[name])
    assert df.columns == list(cols)
    a, b = bag(spark_rows(df)), bag(rows)
    assert a == b, diff(a, b)


def test_ingest_of_a_missing_drop_fails_and_keeps_the_table(spark, landing, tmp_path):
    lake = Lake(str(tmp_path))
    before = jobs.ingest_circuits(spark, landing, lake=lake).drop("ingestion_date").collect()
    with pytest.raises(FileNotFoundError):
        jobs.ingest_circuits(spark, landing, file_date="1999-01-01", lake=lake)
    after = spark.read.parquet(lake.processed("circuits")).drop("ingestion_date").collect()
    assert sorted(before) == sorted(after)
