"""The Huber regression finds the same minimum as Spark's own, in fewer passes."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from pitwall.operators.huber import huber_regression


@pytest.fixture(scope="module")
def rows(spark):
    """Rows near a plane, made up for the test; every tenth is far off."""
    noise = F.sin(F.col("id") * 12.9898) * 0.05
    x = spark.range(4000).select("id", F.sin("id").alias("a"), (F.col("id") % 7).cast("double").alias("b"))
    return x.withColumn("y", 3 + 2 * F.col("a") - 0.5 * F.col("b") + noise + F.when(F.col("id") % 10 == 0, 40).otherwise(0)).cache()


def test_same_minimum_as_spark(rows):
    found = huber_regression(rows, ["a", "b"], "y")
    known = LinearRegression(featuresCol="x", labelCol="y", loss="huber", maxIter=500, tol=1e-12).fit(
        VectorAssembler(inputCols=["a", "b"], outputCol="x").transform(rows)
    )
    assert found == pytest.approx([known.intercept, *known.coefficients], abs=1e-5)


def test_terms_that_follow_from_others_and_exact_planes(rows):
    twice = rows.withColumns({"c": 2 * F.col("a"), "one": F.lit(1.0)})
    start, a, b, c, one = huber_regression(twice, ["a", "b", "c", "one"], "y")
    assert [start + one, a + 2 * c, b] == pytest.approx(huber_regression(rows, ["a", "b"], "y"), abs=1e-5)
    plane = rows.withColumn("y", 3 + 2 * F.col("a") - 0.5 * F.col("b"))
    assert huber_regression(plane, ["a", "b"], "y") == pytest.approx([3, 2, -0.5], abs=1e-6)
    assert huber_regression(rows.withColumn("y", F.lit(0)), ["a"], "y") == [0, 0]
