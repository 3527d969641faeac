"""How strong drivers and their cars were, told apart from all finishing orders together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.least_squares import two_way_effects

#: Weight of an effect's square: few results say little about a driver or a car.
RIDGE = 10.0


def driver_car_strengths(results: DataFrame, races: DataFrame, ridge: float = RIDGE) -> DataFrame:
    """Share of rivals that each driver and each season's car can be expected to beat.

    A finish scores the share of the race's other entries that it beat; a
    race of one entry says nothing and is left out.  A driver's strength is
    career-long, a car is a team's in one season.  ``strength`` is 0.5 plus
    the effect that :func:`two_way_effects` finds.
    """
    placed = results.join(races.select("race_id", F.col("race_year").alias("season")), "race_id").select(
        "race_id", "driver_id", "constructor_id", "season", "position_order", "result_id"
    ).dropna(subset=["driver_id", "constructor_id", "season", "position_order"])
    field = Window.partitionBy("race_id")
    scored = (
        placed.withColumn("n", F.count(F.lit(1)).over(field))
        .where(F.col("n") > 1)
        .withColumn("place", F.row_number().over(field.orderBy("position_order", "result_id")))
        .select(
            "driver_id",
            F.struct("constructor_id", "season").alias("car"),
            ((F.col("n") - F.col("place")) / (F.col("n") - 1) - 0.5).alias("above_even"),
        )
    )
    drivers, cars = two_way_effects(scored, "driver_id", "car", "above_even", ridge)
    figures = [F.col("n").alias("results"), (0.5 + F.col("effect")).alias("strength")]
    return drivers.select(F.lit("driver").alias("kind"), F.col("driver_id").alias("id"), F.lit(None).cast("int").alias("season"), *figures).unionByName(
        cars.select(F.lit("car").alias("kind"), F.col("car.constructor_id").alias("id"), F.col("car.season").cast("int").alias("season"), *figures)
    )
