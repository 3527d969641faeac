"""Distributed ranks against Spark's own window function."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators.ranking import with_rank
from rows import bag, spark_rows


@pytest.fixture()
def many_ranges(spark):
    """Small shuffles stay spread over tasks, so that groups and ties meet the borders of ranges."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("within", [[], ["team"], ["team", "season"]])
def test_ranks_equal_the_window_function(spark, many_ranges, within):
    draw = random.Random(5)
    rows = [
        # A third of the rows share one value, and one team has most rows.
        (i, draw.choice(["a", "a", "a", "b", None]), draw.choice([1, 2]), draw.choice([7.5, None, draw.random() * 20]))
        for i in range(600)
    ]
    df = spark.createDataFrame(rows + rows[:20], "id INT, team STRING, season INT, score DOUBLE")
    w = Window.partitionBy(*within).orderBy(F.col("score").desc_nulls_last())
    got = with_rank(df, "place", "score", within)
    assert got.columns == [*df.columns, "place"]
    assert bag(spark_rows(got)) == bag(spark_rows(df.withColumn("place", F.rank().over(w))))


def test_no_rows(spark):
    df = spark.createDataFrame([], "id INT, score DOUBLE")
    assert with_rank(df, "place", "score").collect() == []
