"""Sprint results: short races before the race itself, with points of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import tables
from pitwall.operators.dedupe import latest_per_key

LANDED_SCHEMA = (
    "sprintId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, position INT, "
    "positionText STRING, positionOrder INT, points FLOAT, laps INT, time STRING, milliseconds INT, fastestLap INT, "
    "fastestLapTime STRING, statusId INT, file_date STRING"
)
#: Stored rows are partitioned by blocks of so many consecutive sprint ids.
BLOCK_SIZE = 10_000
BLOCK = "sprint_block"
STORED_COLUMNS = [
    "sprint_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position", "position_text", "position_order",
    "points", "laps", "time", "milliseconds", "fastest_lap", "fastest_lap_time", "file_date", "ingestion_date",
]
SCHEMA = (
    "sprint_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, grid INT, position INT, "
    "position_text STRING, position_order INT, points FLOAT, laps INT, time STRING, milliseconds INT, fastest_lap INT, "
    "fastest_lap_time STRING, file_date STRING, ingestion_date TIMESTAMP, sprint_block BIGINT"
)


def shape(raw: DataFrame, now: Column | None = None) -> DataFrame:
    """Raw rows of one or more drops as stored after them: of each sprint result the latest drop's row."""
    snake = {c: "".join(f"_{x.lower()}" if x.isupper() else x for x in c) for c in raw.columns}
    stamp = now if now is not None else F.current_timestamp()
    rows = latest_per_key(raw, ["sprintId"]).withColumnsRenamed(snake).withColumn("ingestion_date", stamp)
    return rows.select(*STORED_COLUMNS, F.floor(F.col("sprint_id") / BLOCK_SIZE).cast("bigint").alias(BLOCK))


def load(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Upsert drops into the table at ``path`` and read it back; blocks that they don't change keep their files.

    Drops must come in date order, one at a time or several at once.
    """
    tables.upsert_partitioned(spark, path, shape(raw), ["sprint_id"], BLOCK, clocks=["ingestion_date"])
    return spark.read.schema(SCHEMA).parquet(path).select(*STORED_COLUMNS)


def sprint_results(sprints: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Stored sprint results with race, driver and team; those that a dimension does not know are left out."""
    return (
        sprints.join(races.select("race_id", "race_year", F.col("name").alias("race_name")), "race_id")
        .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team")), "constructor_id")
        .select(
            "sprint_id", "race_id", "race_year", "race_name", "driver_id", "driver_name", "constructor_id", "team",
            "grid", "position", "points", "file_date",
        )
    )


SPRINT_RESULTS_SQL = """
SELECT s.sprintId AS sprint_id, s.raceId AS race_id, r.year AS race_year, r.name AS race_name, s.driverId AS driver_id,
    d.name.forename || ' ' || d.name.surname AS driver_name, s.constructorId AS constructor_id, c.name AS team,
    s.grid, s.position, s.points, s.file_date
FROM (SELECT DISTINCT ON (sprintId) * FROM sprints ORDER BY sprintId, file_date DESC) s
JOIN (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)) r USING (raceId)
JOIN (SELECT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)) d USING (driverId)
JOIN (SELECT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)) c USING (constructorId)
"""
