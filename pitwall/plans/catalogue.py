"""Relational building blocks shown on the racing tables: filters, joins, scalar functions.

Each function is a plain DataFrame transformation; Spark pushes the filters
into the Parquet scans and picks the join strategy from table statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import word

JOIN_TYPES = ("inner", "left", "right", "full", "left_semi", "left_anti")


def season_circuit_sides(
    circuits: DataFrame, races: DataFrame, year: int, max_circuit_id: int = 70
) -> tuple[DataFrame, DataFrame]:
    """Left: circuits with ``circuit_id < max_circuit_id``; right: the season's races."""
    left = circuits.where(F.col("circuit_id") < max_circuit_id).select(
        "circuit_id", F.col("name").alias("circuit_name"), "location", "country"
    )
    right = races.where(F.col("race_year") == year).select(
        F.col("circuit_id").alias("race_circuit_id"), "race_id",
        F.col("name").alias("race_name"), "round",
    )
    return left, right


def season_circuits(
    circuits: DataFrame, races: DataFrame, year: int, how: str, max_circuit_id: int = 70
) -> DataFrame:
    """Circuits paired with one season's races by ``how`` (inner, left, right, full, semi, anti).

    Every pairing is an equi-join on the circuit id; a null id matches nothing.
    """
    left, right = season_circuit_sides(circuits, races, year, max_circuit_id)
    match = left["circuit_id"] == right["race_circuit_id"]
    if how in ("semi", "anti"):
        return left.join(right, match, f"left_{how}").select(
            "circuit_id", "circuit_name", "location", "country"
        )
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how}")
    return left.join(right, match, how).select(
        "circuit_name", "location", "country", "race_name", "round"
    )


def season_races(races: DataFrame, year: int, last_round: int) -> DataFrame:
    """Opening rounds of a season, written as SQL filter text."""
    return races.filter(f"race_year = {int(year)} AND round <= {int(last_round)}").select(
        "race_id", "race_year", "round", "name", "race_timestamp"
    )


def utc_date(ts) -> F.Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def races_in_window(
    races: DataFrame, year: int = 2020, last_round: int = 5, since: str = "2024-06-01"
) -> DataFrame:
    """``(season = year AND round <= last_round) OR start date >= since`` (a date given as text)."""
    cond = ((F.col("race_year") == year) & (F.col("round") <= last_round)) | (
        utc_date(F.col("race_timestamp")) >= F.lit(since).cast("date")
    )
    return races.where(F.coalesce(cond, F.lit(False))).select(
        "race_id", "race_year", "round", "name", "race_timestamp"
    )


def results_in_years(race_results_df: DataFrame, years: Sequence[int]) -> DataFrame:
    return race_results_df.where(F.col("race_year").isin(list(years))).select(
        "race_year", "race_name", "driver_name", "team", "points", "position"
    )


def name_parts(drivers: DataFrame) -> DataFrame:
    """First and second word of the full name; the second word stands in for a surname."""
    return drivers.select(
        "driver_id", "name",
        word("name", 0).alias("first_word"),
        word("name", 1).alias("second_word"),
    )


def date_functions(drivers: DataFrame, days: int = 10000) -> DataFrame:
    return drivers.select(
        "driver_id", "dob",
        F.date_format("dob", "dd-MM-yyyy").alias("dob_text"),
        F.date_add("dob", days).alias(f"dob_plus_{days}"),
    )


RACES_OF_SEASON_SQL = """
SELECT race_id, race_year, round, name
FROM {races}
WHERE race_year = :year
"""


def races_of_season(spark: SparkSession, races: DataFrame, year) -> DataFrame:
    """A season's races through SQL with the caller's value bound as a named parameter.

    The value never becomes part of the SQL text: ``"2019 OR 1=1"`` is a
    single string value that fails to compare as a year instead of widening
    the filter.
    """
    return spark.sql(RACES_OF_SEASON_SQL, args={"year": year}, races=races)
