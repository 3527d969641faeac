"""Races told lap by lap: gaps between the cars, and stops made before a rival's."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.dedupe import latest_per_key

#: The rival has to stop within so many laps for the two stops to belong together.
ANSWER_LAPS = 5


def race_gaps(laps: DataFrame) -> DataFrame:
    """Per driver and lap: time since the start, place by that time, and gaps to the leader and the car ahead.

    Cars are compared when they complete the same lap.  A driver with a lap
    missing or without a time has nulls from there on.
    """
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    same_lap = Window.partitionBy("race_id", "lap")
    by_time = same_lap.orderBy(F.asc_nulls_last("elapsed_ms"))
    timed = F.col("elapsed_ms").isNotNull()
    return (
        laps.where("lap >= 1")
        .withColumn("elapsed_ms", F.when(F.count("milliseconds").over(so_far) == F.col("lap"), F.sum("milliseconds").over(so_far)))
        .select(
            "race_id",
            "driver_id",
            "lap",
            "elapsed_ms",
            F.when(timed, F.rank().over(by_time)).alias("place"),
            (F.col("elapsed_ms") - F.min("elapsed_ms").over(same_lap)).alias("gap_leader_ms"),
            (F.col("elapsed_ms") - F.max("elapsed_ms").over(by_time.rangeBetween(Window.unboundedPreceding, -1))).alias("gap_ahead_ms"),
        )
    )


def undercut_success(raw_laps: DataFrame, raw_stops: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit: stops made before the rival just ahead, and how many gained the place once both had stopped.

    Takes laps and stops of all drops.  Each lap gets the driver's next stop
    and the positions after it; the two cars then meet on the lap before the
    stop.  One shuffle by race and one sort serve all laps, and only the few
    shortly before a stop are sorted again to find the rival.
    """
    latest_stops = latest_per_key(raw_stops, ["raceId", "driverId", "stop"])
    events = (
        raw_laps.select("raceId", "driverId", "lap", F.lit(False).alias("stop"), "position", "file_date")
        .unionByName(latest_stops.select("raceId", "driverId", "lap", F.lit(True).alias("stop"), F.lit(None).cast("int").alias("position"), "file_date"))
        .where("lap IS NOT NULL")
        .repartition("raceId")
    )
    ahead = Window.partitionBy("raceId", "driverId").orderBy("lap")
    place = F.struct("lap", "position")
    driven = (
        # With the lap before the kind of event, rows stay in the order in which the laps ahead are looked up.
        latest_per_key(events, ["raceId", "driverId", "lap", "stop"])
        .withColumns(
            {
                # The driver stops a lap from now, the rival up to five laps later, and the lap after that counts.
                "stops_on": F.min(F.when(F.col("stop"), F.col("lap"))).over(ahead.rangeBetween(1, ANSWER_LAPS + 1)),
                "later": F.collect_list(F.when(F.col("position").isNotNull(), place)).over(ahead.rangeBetween(3, ANSWER_LAPS + 2)),
            }
        )
        .where(~F.col("stop") & F.col("position").isNotNull() & F.col("stops_on").isNotNull())
    )
    just_ahead = Window.partitionBy("raceId", "lap").orderBy("position").rangeBetween(-1, -1)
    duels = (
        driven.withColumn("rivals", F.collect_list(F.struct("stops_on", "later")).over(just_ahead))
        .where(F.col("stops_on") == F.col("lap") + 1)
        .select("raceId", "stops_on", "later", F.explode("rivals").alias("rival"))
        .where(F.col("rival.stops_on") > F.col("stops_on"))
    )

    def after(places: str):
        return F.get(F.filter(places, lambda p: p["lap"] == F.col("rival.stops_on") + 1), F.lit(0))["position"]

    return (
        duels.select(F.col("raceId").alias("race_id"), after("later").alias("own"), after("rival.later").alias("other"))
        .where("own IS NOT NULL AND other IS NOT NULL")
        .join(races.select("race_id", "circuit_id"), "race_id")
        .groupBy(F.col("circuit_id").cast("bigint").alias("circuit_id"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("own") < F.col("other")).alias("successes"),
            F.avg((F.col("own") < F.col("other")).cast("double")).alias("success_share"),
        )
    )


RACE_GAPS_SQL = """
WITH laps AS (
    SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds AS ms
    FROM (SELECT DISTINCT ON (raceId, driverId, lap) * FROM lap_times ORDER BY raceId, driverId, lap, file_date DESC) WHERE lap >= 1
), timed AS (
    SELECT a.race_id, a.driver_id, a.lap, CASE WHEN count(b.ms) = a.lap THEN sum(b.ms) END AS elapsed_ms
    FROM laps a JOIN laps b ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND b.lap <= a.lap
    GROUP BY a.race_id, a.driver_id, a.lap
)
SELECT race_id, driver_id, lap, a.elapsed_ms,
    CASE WHEN a.elapsed_ms IS NOT NULL THEN 1 + count(b.elapsed_ms) FILTER (WHERE b.elapsed_ms < a.elapsed_ms) END AS place,
    a.elapsed_ms - min(b.elapsed_ms) AS gap_leader_ms,
    a.elapsed_ms - max(b.elapsed_ms) FILTER (WHERE b.elapsed_ms < a.elapsed_ms) AS gap_ahead_ms
FROM timed a JOIN (SELECT race_id, lap, elapsed_ms FROM timed) b USING (race_id, lap) GROUP BY race_id, driver_id, lap, a.elapsed_ms
"""

UNDERCUT_SUCCESS_SQL = """
WITH laps AS (
    SELECT DISTINCT ON (raceId, driverId, lap) raceId, driverId, lap, position FROM lap_times ORDER BY raceId, driverId, lap, file_date DESC
), in_laps AS (
    SELECT DISTINCT raceId, driverId, lap
    FROM (SELECT DISTINCT ON (raceId, driverId, stop) * FROM pit_stops ORDER BY raceId, driverId, stop, file_date DESC) WHERE lap IS NOT NULL
), duels AS (
    SELECT i.raceId, i.driverId, b.driverId AS rival, i.lap AS p,
        (SELECT min(r.lap) FROM in_laps r WHERE r.raceId = i.raceId AND r.driverId = b.driverId AND r.lap >= i.lap) AS q
    FROM in_laps i
    JOIN laps a ON a.raceId = i.raceId AND a.driverId = i.driverId AND a.lap = i.lap - 1
    JOIN laps b ON b.raceId = i.raceId AND b.lap = a.lap AND b.position = a.position - 1
), counted AS (
    SELECT c.circuitId AS circuit_id, x.position < y.position AS won
    FROM duels d
    JOIN laps x ON x.raceId = d.raceId AND x.driverId = d.driverId AND x.lap = d.q + 1
    JOIN laps y ON y.raceId = d.raceId AND y.driverId = d.rival AND y.lap = d.q + 1
    JOIN races c ON c.raceId = d.raceId AND c.file_date = (SELECT max(file_date) FROM races)
    WHERE d.q > d.p AND d.q <= d.p + 5 AND x.position IS NOT NULL AND y.position IS NOT NULL
)
SELECT TRY_CAST(circuit_id AS BIGINT) AS circuit_id, count(*) AS attempts, count(*) FILTER (WHERE won) AS successes,
    count(*) FILTER (WHERE won) / count(*) AS success_share
FROM counted GROUP BY 1
"""
