"""Presentation tables: race results, season standings and era-neutral scores.

Each builder is a pure ``DataFrame → DataFrame`` function over processed
tables, so the same code serves a one-pass rebuild and the per-drop refresh
in :mod:`pitwall.plans.pipeline`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import position_score
from pitwall.operators.dedupe import keep_first

RACE_RESULTS_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
    "points", "position", "file_date", "created_date",
]

CALCULATED_COLUMNS = [
    "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
    "calculated_points", "created_date", "updated_date",
]

CALCULATED_SCHEMA = (
    "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
    "position INT, points INT, calculated_points INT, created_date TIMESTAMP, updated_date TIMESTAMP"
)


def race_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    now: Column | None = None,
) -> DataFrame:
    """Each result with its race, circuit, driver and team (inner joins: orphans drop out).

    The two race-side dimensions are joined first, so the fact table meets
    each dimension once; Spark broadcasts any side its statistics show small.
    """
    venue = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"), "circuit_id",
    ).join(circuits.select("circuit_id", F.col("location").alias("circuit_location")), "circuit_id")
    who = drivers.select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    team = constructors.select("constructor_id", F.col("name").alias("team"))
    facts = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date",
    )
    joined = facts.join(venue, "race_id").join(who, "driver_id").join(team, "constructor_id")
    return joined.withColumn(
        "created_date", now if now is not None else F.current_timestamp()
    ).select(*RACE_RESULTS_COLUMNS)


def standings(
    race_results_df: DataFrame, keys: Sequence[str], rank_name: str
) -> DataFrame:
    """Season table: points (double, nulls ignored), wins and rank within ``race_year``.

    Rank orders by points then wins, both descending; ties share a rank and
    the next one skips; null points rank last.  The window runs per season on
    already aggregated rows, so no task sees more than one season's standings.
    """
    totals = race_results_df.groupBy("race_year", *keys).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    w = Window.partitionBy("race_year").orderBy(
        F.col("total_points").desc_nulls_last(), F.col("wins").desc_nulls_last()
    )
    return totals.withColumn(rank_name, F.rank().over(w)).select(
        "race_year", *keys, "total_points", "wins", rank_name
    )


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    return standings(race_results_df, ["driver_name", "driver_nationality"], "driver_rank")


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    return standings(race_results_df, ["team"], "constructor_rank")


def standings_by_drop(race_results_by_drop: DataFrame, keys: Sequence[str], rank_name: str) -> DataFrame:
    """Standings the batch way: each drop's rows totalled and ranked alone, then upserted in
    date order, so each group keeps the figures of the latest drop that had rows for it.

    The fold over drops has a closed form: rank within (drop, season), then
    keep the latest drop per group.
    """
    totals = race_results_by_drop.groupBy("file_date", "race_year", *keys).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    w = Window.partitionBy("file_date", "race_year").orderBy(
        F.col("total_points").desc_nulls_last(), F.col("wins").desc_nulls_last()
    )
    ranked = totals.withColumn(rank_name, F.rank().over(w))
    latest = keep_first(ranked, ["race_year", *keys], [F.col("file_date").desc()])
    return latest.select("race_year", *keys, "total_points", "wins", rank_name)


def scored_finishes(
    results: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
) -> DataFrame:
    """Top-ten finishes with their era-neutral score (11 - position), one drop's rows or all.

    ``points`` is stored as an integer, truncated toward zero (4.5 gives 4).
    Keeps ``file_date`` so drops can be told apart, and the team's id.
    """
    top = results.where(F.col("position") <= 10).select(
        "race_id", "driver_id", "constructor_id", "position", "points", "file_date"
    )
    joined = (
        top.join(races.select("race_id", "race_year"), "race_id")
        .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team_name")), "constructor_id")
    )
    return joined.select(
        F.col("race_year").cast("int").alias("race_year"),
        "team_name", "driver_id", "driver_name", "race_id",
        F.col("position").cast("int").alias("position"),
        F.col("points").cast("int").alias("points"),
        position_score(F.col("position")).cast("int").alias("calculated_points"),
        "file_date", "constructor_id",
    )


def calculated_race_results(scored_by_drop: DataFrame, now: Column | None = None, team_id: bool = False) -> DataFrame:
    """The audited merge of every drop's scored finishes on (driver_id, race_id), in one pass.

    Folding the drops in date order leaves, per key: the identity columns
    (season, team and driver name) of the first drop that inserted it, the
    position, points and score of the latest drop that matched it, a created
    time, and an updated time only if a later drop matched it again.  Rows
    are never deleted.  ``team_id`` adds ``constructor_id``, also of the first drop.
    """
    stamp = now if now is not None else F.current_timestamp()
    agg = scored_by_drop.groupBy("driver_id", "race_id").agg(
        F.min_by(F.struct("race_year", "team_name", "driver_name", "constructor_id"), "file_date").alias("first"),
        F.max_by(F.struct("position", "points", "calculated_points"), "file_date").alias("last"),
        F.count(F.lit(1)).alias("drops"),
    )
    return agg.select(
        F.col("first.race_year").alias("race_year"),
        F.col("first.team_name").alias("team_name"),
        "driver_id",
        F.col("first.driver_name").alias("driver_name"),
        "race_id",
        F.col("last.position").alias("position"),
        F.col("last.points").alias("points"),
        F.col("last.calculated_points").alias("calculated_points"),
        stamp.alias("created_date"),
        F.when(F.col("drops") > 1, stamp).cast("timestamp").alias("updated_date"),
        *([F.col("first.constructor_id").alias("constructor_id")] if team_id else []),
    )


def merge_scores(target: DataFrame, batch: DataFrame, now: Column | None = None) -> DataFrame:
    """Merge a batch of scored finishes (as :func:`calculated_race_results` folds them) into a table.

    A key already stored takes the batch's position, points and score and is
    stamped updated; a new key is inserted as the batch has it, identity and
    stamps included.  Nothing is deleted.
    """
    from pitwall.operators.merge import merge_columns, src

    stamp = now if now is not None else F.current_timestamp()
    update = {c: src(c) for c in ("position", "points", "calculated_points")}
    update["updated_date"] = stamp
    insert = {c: src(c) for c in CALCULATED_COLUMNS}
    return merge_columns(target, batch, ["driver_id", "race_id"], update, insert)
