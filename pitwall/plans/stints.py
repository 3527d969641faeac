"""Stints between pit stops, from the lap and stop rows of all drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.dedupe import latest_per_key


def laps_and_stops(raw_laps: DataFrame, raw_stops: DataFrame) -> DataFrame:
    """Laps and stops of all drops as one stream of events, partitioned by race; ``stop`` tells them apart.

    Of each lap and each stop the latest drop's row counts.
    """
    none = F.lit(None).cast("int")
    laps = raw_laps.select("raceId", "driverId", F.lit(False).alias("stop"), F.col("lap").alias("number"), "lap", "position", "milliseconds", "file_date")
    stops = raw_stops.select(
        "raceId", "driverId", F.lit(True).alias("stop"), F.col("stop").alias("number"), "lap", none.alias("position"), none.alias("milliseconds"), "file_date"
    )
    return latest_per_key(laps.unionByName(stops).repartition("raceId"), ["raceId", "driverId", "stop", "number"])


def stint_pace(raw_laps: DataFrame, raw_stops: DataFrame) -> DataFrame:
    """Per driver, race and stint: its laps, median lap time and how much a lap adds to it.

    The lap of a stop, the in-lap, closes a stint.  Pace laps are timed laps
    other than the first of the race, in-laps and laps after an in-lap.
    ``fade_ms`` is the slope of the least-squares line through the pace laps,
    null with fewer than two.

    Laps and stops become one stream of events, so both are deduplicated,
    ordered and cut into stints within a single shuffle by race.
    """
    events = laps_and_stops(raw_laps, raw_stops)
    # A lap with a null number comes before all others.
    order = Window.partitionBy("raceId", "driverId").orderBy("lap")
    # Several stops on one lap are one in-lap.
    first_stop = F.row_number().over(Window.partitionBy("raceId", "driverId", "lap", "stop").orderBy("number")) == 1
    stop = F.when(F.col("stop") & F.col("lap").isNotNull() & F.col("first_stop"), 1)
    near_stop = F.count("in_lap").over(order.rangeBetween(-1, 0)) > 0
    cut = (
        events.withColumn("first_stop", first_stop)
        .withColumn("in_lap", stop)
        .withColumns({"stint": 1 + F.count("in_lap").over(order.rangeBetween(Window.unboundedPreceding, -1)), "near_stop": near_stop})
        .where(~F.col("stop"))
    )
    pace = F.when((F.col("lap") != 1) & ~F.col("near_stop"), F.col("milliseconds"))
    return cut.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), F.col("stint").cast("int").alias("stint")).agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count(pace).alias("pace_laps"),
        F.median(pace).cast("double").alias("median_ms"),
        F.regr_slope(pace, F.when(pace.isNotNull(), F.col("lap"))).alias("fade_ms"),
    )


STINT_PACE_SQL = """
WITH laps AS (
    SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds AS ms
    FROM (SELECT DISTINCT ON (raceId, driverId, lap) * FROM lap_times ORDER BY raceId, driverId, lap, file_date DESC)
), in_laps AS (
    SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap
    FROM (SELECT DISTINCT ON (raceId, driverId, stop) * FROM pit_stops ORDER BY raceId, driverId, stop, file_date DESC)
    WHERE lap IS NOT NULL
), cut AS (
    SELECT l.race_id, l.driver_id, l.lap, any_value(l.ms) AS ms, 1 + count(*) FILTER (WHERE i.lap < l.lap) AS stint,
        coalesce(bool_or(i.lap IN (l.lap, l.lap - 1)), false) AS near_stop
    FROM laps l LEFT JOIN in_laps i USING (race_id, driver_id) GROUP BY l.race_id, l.driver_id, l.lap
), paced AS (SELECT *, CASE WHEN lap <> 1 AND NOT near_stop THEN ms END AS pace FROM cut)
SELECT race_id, driver_id, CAST(stint AS INTEGER) AS stint, min(lap) AS first_lap, max(lap) AS last_lap,
    count(pace) AS pace_laps, CAST(median(pace) AS DOUBLE) AS median_ms,
    CASE WHEN count(pace) > 1 THEN regr_slope(pace, lap) END AS fade_ms
FROM paced GROUP BY race_id, driver_id, stint
"""
