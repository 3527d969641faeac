"""Reports over the presentation tables: dominance, leaderboards, trends and season views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ranking import with_rank


def dominance(
    scores: DataFrame,
    name: str,
    min_count: int,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Groups of ``name`` with more than ``min_count`` scored finishes, by falling average score.

    ``years`` (first, last) restricts both the figures and the threshold to
    that span of seasons.  A null name forms its own group.
    """
    s = scores if years is None else scores.where(F.col("race_year").between(*years))
    return (
        s.groupBy(name)
        .agg(
            F.count(F.lit(1)).alias("total_races"),
            F.sum("calculated_points").cast("bigint").alias("total_points"),
            F.avg("calculated_points").alias("avg_points"),
        )
        .where(F.col("total_races") > min_count)
        .orderBy(F.col("avg_points").desc(), F.col(name).asc_nulls_last())
    )


def leaderboard(scores: DataFrame, name: str, min_count: int, rank_name: str) -> DataFrame:
    """:func:`dominance` plus a rank by average score over the listed groups only."""
    groups = dominance(scores, name, min_count)
    return with_rank(groups, rank_name, "avg_points").orderBy(F.col("avg_points").desc(), F.col(name).asc_nulls_last())


def top_by_year(
    scores: DataFrame, name: str, k: int, min_count: int
) -> DataFrame:
    """Season-by-season figures of the groups ranked ``<= k`` on the all-time leaderboard.

    ``rank <= k`` is a rank-limit filter, which Spark evaluates as a
    ``WindowGroupLimit`` that keeps only candidates per partition before the
    single-partition ranking.  Ties can select more than ``k`` groups.
    A null name is a group like any other.
    """
    groups = dominance(scores, name, min_count)
    w = Window.orderBy(F.col("avg_points").desc())
    chosen = groups.withColumn("__rank", F.rank().over(w)).where(F.col("__rank") <= k).select(F.col(name).alias("__chosen"))
    picked = scores.join(chosen, F.col(name).eqNullSafe(F.col("__chosen")), "left_semi")
    return (
        picked.groupBy("race_year", name)
        .agg(
            F.count(F.lit(1)).alias("total_races"),
            F.sum("calculated_points").cast("bigint").alias("total_points"),
            F.avg("calculated_points").alias("avg_points"),
        )
        .orderBy(F.col("race_year").asc(), F.col("avg_points").desc(), F.col(name).asc_nulls_last())
    )


def season_summary(race_results_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Points and distinct race names per driver for chosen seasons, ranked by points alone."""
    totals = (
        race_results_df.where(F.col("race_year").isin(list(years)))
        .groupBy("race_year", "driver_name")
        .agg(
            F.sum(F.col("points").cast("double")).alias("total_points"),
            F.count_distinct("race_name").alias("number_of_races"),
        )
    )
    w = Window.partitionBy("race_year").orderBy(F.col("total_points").desc_nulls_last())
    return totals.withColumn("driver_rank", F.rank().over(w))


def season_comparison(standings_df: DataFrame, year_a: int, year_b: int) -> DataFrame:
    """Two seasons' driver standings paired by name: stayed, left or joined."""
    a = standings_df.where(F.col("race_year") == year_a).select(
        F.col("driver_name").alias("name_a"),
        F.col("total_points").alias("points_a"),
        F.col("driver_rank").alias("rank_a"),
    )
    b = standings_df.where(F.col("race_year") == year_b).select(
        F.col("driver_name").alias("name_b"),
        F.col("total_points").alias("points_b"),
        F.col("driver_rank").alias("rank_b"),
    )
    pairs = a.join(b, F.col("name_a") == F.col("name_b"), "full_outer")
    has_a = F.col("rank_a").isNotNull() | F.col("name_a").isNotNull() | F.col("points_a").isNotNull()
    has_b = F.col("rank_b").isNotNull() | F.col("name_b").isNotNull() | F.col("points_b").isNotNull()
    return pairs.select(
        F.coalesce("name_a", "name_b").alias("driver_name"),
        "points_a", "rank_a", "points_b", "rank_b",
        F.when(has_a & has_b, "stayed").when(has_a, "left").otherwise("joined").alias("status"),
    )


def age_rank(drivers: DataFrame) -> DataFrame:
    """Drivers ranked within nationality from youngest (latest birth date) to oldest."""
    people = drivers.select("driver_id", F.col("name").alias("driver_name"), "nationality", "dob")
    return with_rank(people, "age_rank", "dob", within=["nationality"])


def nationality_summary(drivers: DataFrame, min_count: int = 10) -> DataFrame:
    return (
        drivers.groupBy("nationality")
        .agg(F.count(F.lit(1)).alias("driver_count"), F.max("dob").alias("latest_dob"))
        .where(F.col("driver_count") > min_count)
        .orderBy(F.col("driver_count").desc(), F.col("nationality").asc_nulls_first())
    )


def whole_table_figures(race_results_df: DataFrame, driver_name: str | None = None) -> DataFrame:
    """Row count, positioned rows, distinct races, total points, and one driver's points and races.

    Without ``driver_name`` the driver with the most rows is chosen (ties to
    the smallest name); that pick is a one-row frame, broadcast to flag rows.
    """
    rr = race_results_df
    if driver_name is None:
        pick = (
            rr.where(F.col("driver_name").isNotNull())
            .groupBy("driver_name")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("driver_name").asc())
            .limit(1)
            .select("driver_name", F.lit(True).alias("__pick"))
        )
        rr = rr.join(F.broadcast(pick), "driver_name", "left")
        chosen = F.coalesce(F.col("__pick"), F.lit(False))
    else:
        chosen = F.coalesce(F.col("driver_name") == F.lit(driver_name), F.lit(False))
    pts = F.col("points").cast("double")
    return rr.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("position").alias("positioned"),
        F.count_distinct("race_name").alias("distinct_races"),
        F.sum(pts).alias("total_points"),
        F.sum(F.when(chosen, pts)).alias("driver_points"),
        F.count_distinct(F.when(chosen, F.col("race_name"))).alias("driver_races"),
    )
