"""The learned models meet their quality bars on held-out seasons."""

from __future__ import annotations

from statistics import median

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.plans import models
from pitwall.plans.drops import Drops
from pitwall.plans.lake import Lake


def test_podium_model_ranks_podiums(spark, data_dir, tmp_path):
    landing = str(data_dir / "sf0.01")
    scored = jobs.podium_model(spark, landing, lake=Lake(str(tmp_path)))
    d = Drops.from_landing(spark, landing)
    truth = d.stored("results").select(
        "result_id", F.coalesce((F.col("position") <= 3).cast("double"), F.lit(0.0)).alias("label"))
    joined = scored.join(truth, "result_id").withColumn("raw", F.col("podium_probability"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label").evaluate(joined)
    assert auc >= 0.75
    assert scored.where((F.col("podium_probability") < 0) | (F.col("podium_probability") > 1)).count() == 0
    assert (tmp_path / "models" / "podium").exists()


def test_lap_model_error(spark, data_dir, tmp_path):
    landing = str(data_dir / "sf0.01")
    pred = jobs.lap_time_model(spark, landing, lake=Lake(str(tmp_path)))
    laps = Drops.from_landing(spark, landing).stored("lap_times")
    j = pred.join(laps, ["race_id", "driver_id", "lap"])
    err = j.select(F.median(F.abs(F.col("predicted_ms") - F.col("milliseconds")) / F.col("milliseconds"))).first()[0]
    assert err <= 0.02
    assert pred.count() == j.count()


def test_lap_model_reads_the_laps_a_few_times(spark, data_dir, tmp_path):
    spark.sparkContext.setJobGroup("lap model", "")
    try:
        jobs.lap_time_model(spark, str(data_dir / "sf0.001"), lake=Lake(str(tmp_path)))
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("lap model")) < 60
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_median_of_earlier_laps(spark):
    # Lap times made up for the test.
    times = [90, 70, 80, 100, 60, 95, 75, 85]
    laps = spark.createDataFrame([(1, 1, i, t) for i, t in enumerate(times, 1)], "race_id LONG, driver_id LONG, lap INT, milliseconds INT")
    races = spark.createDataFrame([(1, 2020, 1)], "race_id LONG, race_year INT, circuit_id LONG")
    got = [r.recent_ms for r in models.lap_features(laps, races).orderBy("lap").collect()]
    assert got == [None, *[median(times[max(0, i - 5) : i]) for i in range(1, len(times))]]
