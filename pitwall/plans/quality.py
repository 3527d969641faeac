"""Data-quality views of the raw drops: rejects, late rows and what each upsert did."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.dedupe import keep_lowest
from pitwall.sources.datasets import FACTS

# Columns that must be present for a fact row to be loadable.
REQUIRED_KEYS = {
    "results": ("resultId", "raceId", "driverId"),
    "qualifying": ("qualifyId", "raceId", "driverId"),
    "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
}

NULL_KEY, UNKNOWN_RACE, UNKNOWN_DRIVER, REPEATED_ROW = (
    "null_key", "unknown_race", "unknown_driver", "repeated_row",
)


def fact_rejects(
    name: str, raw: DataFrame, races_raw: DataFrame, drivers_raw: DataFrame
) -> DataFrame:
    """Every raw row of one fact table with ``reason``: the first problem that applies, or null.

    Known ids come from every drop of the dimension; they are distinct id
    lists, so Spark can broadcast them when small and shuffle-join them
    otherwise.  Exact repeats are numbered within a window over all columns,
    so every copy after the first is flagged and nothing else.
    """
    cols = raw.columns
    known_races = races_raw.select(F.col("raceId").alias("__race")).distinct().withColumn("__rk", F.lit(True))
    known_drivers = drivers_raw.select(F.col("driverId").alias("__driver")).distinct().withColumn("__dk", F.lit(True))
    null_key = F.lit(False)
    for k in REQUIRED_KEYS[name]:
        null_key = null_key | F.col(k).isNull()
    flagged = (
        raw.join(known_races, raw["raceId"] == known_races["__race"], "left")
        .join(known_drivers, raw["driverId"] == known_drivers["__driver"], "left")
    )
    copy_no = F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1)))
    reason = (
        F.when(null_key, F.lit(NULL_KEY))
        .when(F.col("__rk").isNull(), F.lit(UNKNOWN_RACE))
        .when(F.col("__dk").isNull(), F.lit(UNKNOWN_DRIVER))
        .when(copy_no > 1, F.lit(REPEATED_ROW))
    )
    return flagged.select(*cols, reason.alias("reason")).withColumn("table_name", F.lit(name))


def reject_counts(rejects: DataFrame) -> DataFrame:
    return (
        rejects.where(F.col("reason").isNotNull())
        .groupBy("table_name", "file_date", "reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def late_arrivals(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per fact table and drop: rows delivered after the race's first drop in that table.

    Exact repeats count once.  Rows are hash-partitioned by race once; the
    removal of repeats and the first drop per race (a window minimum) both
    run inside that shuffle, and only the late rows are aggregated by drop.
    """
    parts = []
    for name in FACTS:
        rows = raw[name].repartition("raceId").dropDuplicates()
        first = F.min("file_date").over(Window.partitionBy("raceId"))
        late = rows.withColumn("__first", first).where(F.col("file_date") > F.col("__first"))
        parts.append(
            late.groupBy("file_date")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.count_distinct("raceId").alias("late_races"))
            .select(F.lit(name).alias("table_name"), "file_date", "late_rows", "late_races")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_merge_counts(results_raw: DataFrame) -> DataFrame:
    """Per results drop: rows after in-drop deduplication, and how many the upsert inserts or replaces.

    A row is inserted when no earlier drop wrote its (resultId, raceId): the
    first drop per key is a window minimum over that key.
    """
    deduped = keep_lowest(results_raw, ["file_date", "raceId", "driverId"], "resultId")
    first = F.min("file_date").over(Window.partitionBy("resultId", "raceId"))
    marked = deduped.select("file_date", (F.col("file_date") == first).alias("is_new"))
    return marked.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if("is_new").alias("inserted"),
        F.count_if(~F.col("is_new")).alias("replaced"),
    )


def result_corrections(results_raw: DataFrame) -> DataFrame:
    """Results whose values changed between drops: what was first delivered and what stands now.

    Each drop is first reduced as loading reduces it (lowest result id per
    race and driver); then, per (result id, race), all drops' points, position
    text and position are compared, null-safe.  One row per result that some
    later drop re-sent with different values, even if the first ones stand again.
    """
    deduped = keep_lowest(results_raw, ["file_date", "raceId", "driverId"], "resultId")
    values = F.struct("points", "positionText", "position")
    per_key = deduped.groupBy("resultId", "raceId").agg(
        F.min("file_date").alias("first_drop"),
        F.max("file_date").alias("last_drop"),
        F.min_by(values, "file_date").alias("first"),
        F.max_by(values, "file_date").alias("last"),
        F.min(values).alias("least"),
        F.max(values).alias("most"),
    )
    return per_key.where(~F.col("least").eqNullSafe(F.col("most"))).select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        "first_drop", "last_drop",
        F.col("first.points").alias("points_before"), F.col("last.points").alias("points_after"),
        F.col("first.positionText").alias("position_text_before"),
        F.col("last.positionText").alias("position_text_after"),
        F.col("first.position").alias("position_before"), F.col("last.position").alias("position_after"),
    )


def lap_entries(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Every driver's entry in a race with lap rows: laps claimed by the result, laps recorded, and whether they agree.

    ``verdict`` is ``matching``, ``different``, ``without_result`` (lap rows
    only) or ``without_laps`` (a result that claims laps, but no lap row).  A
    result without laps matches an entry without lap rows.
    """
    claimed = results.select("race_id", "driver_id", F.coalesce("laps", F.lit(0)).alias("claimed"), F.lit(None).cast("int").alias("lap_row"))
    recorded = laps.select("race_id", "driver_id", F.lit(None).cast("int").alias("claimed"), F.lit(1).alias("lap_row"))
    entries = (
        claimed.unionByName(recorded)
        .where(F.col("driver_id").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.max("claimed").alias("claimed_laps"), F.count("lap_row").alias("recorded_laps"))
        .withColumn("race_laps", F.sum("recorded_laps").over(Window.partitionBy("race_id")))
        .where(F.col("race_laps") > 0)
        .drop("race_laps")
    )
    verdict = (
        F.when(F.col("claimed_laps").isNull(), "without_result")
        .when(F.col("claimed_laps") == F.col("recorded_laps"), "matching")
        .when(F.col("recorded_laps") == 0, "without_laps")
        .otherwise("different")
    )
    return entries.withColumn("verdict", verdict)


def lap_verdicts(entries: DataFrame) -> DataFrame:
    """Entries of each race by verdict."""
    names = ("matching", "without_result", "without_laps", "different")
    return entries.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("entries"), *[F.count_if(F.col("verdict") == v).alias(v) for v in names]
    )


LAP_VERDICTS_SQL = """
WITH kept AS (
    SELECT DISTINCT ON (file_date, raceId, driverId) * FROM results ORDER BY file_date, raceId, driverId, resultId
), claims AS (
    SELECT raceId AS race_id, driverId AS driver_id, max(coalesce(laps, 0)) AS claimed
    FROM (SELECT DISTINCT ON (resultId, raceId) * FROM kept ORDER BY resultId, raceId, file_date DESC)
    WHERE driverId IS NOT NULL GROUP BY ALL
), laps AS (
    SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT lap) AS recorded FROM lap_times GROUP BY ALL
), entries AS (
    SELECT race_id, driver_id, claimed, coalesce(recorded, 0) AS recorded
    FROM claims FULL JOIN laps USING (race_id, driver_id) WHERE race_id IN (SELECT race_id FROM laps)
)
SELECT race_id, count(*) AS entries, count(*) FILTER (WHERE claimed = recorded) AS matching,
    count(*) FILTER (WHERE claimed IS NULL) AS without_result,
    count(*) FILTER (WHERE claimed > 0 AND recorded = 0) AS without_laps,
    count(*) FILTER (WHERE claimed <> recorded AND recorded > 0) AS different
FROM entries GROUP BY race_id
"""
