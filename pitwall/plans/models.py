"""Learned models: podium chances from grid and form, lap times from the race so far.

Features are built with windows that look only backwards in time, so a
prediction never sees its own outcome.  Windows are partitioned by driver
*and season* (or race), which bounds every group to one season's races even
for a driver who started in almost every race.  Models are Spark ML
pipelines, fitted on the training seasons and saved to the given folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import clock_ms
from pitwall.operators.huber import huber_regression

PODIUM_FEATURES = [
    "start_position", "quali_position", "quali_gap_ms", "season_points_before",
    "season_podiums_before", "team_points_before", "career_podium_rate",
]


def podium_features(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per result of a known race with a driver, its label and pre-race features."""
    r = results.where(F.col("driver_id").isNotNull()).join(
        races.select("race_id", "race_year", "round"), "race_id"
    )
    field = F.count(F.lit(1)).over(Window.partitionBy("race_id"))
    r = r.withColumns(
        {
            "label": F.coalesce((F.col("position") <= 3).cast("double"), F.lit(0.0)),
            "start_position": F.when(F.col("grid") > 0, F.col("grid")).otherwise(field).cast("double"),
            "pts": F.coalesce(F.col("points").cast("double"), F.lit(0.0)),
        }
    )
    order = [F.col("round").asc_nulls_first(), F.col("race_id")]
    earlier = Window.unboundedPreceding, -1
    # Form before the race, from per-race totals: a window holds one row per race of
    # the season, however many entries a team or driver has.
    driver_races = r.groupBy("driver_id", "race_year", "round", "race_id").agg(
        F.sum("pts").alias("p"), F.sum("label").alias("podiums")
    )
    driver_season = Window.partitionBy("driver_id", "race_year").orderBy(*order).rowsBetween(*earlier)
    driver_form = driver_races.select(
        "driver_id", "race_id",
        F.coalesce(F.sum("p").over(driver_season), F.lit(0.0)).alias("season_points_before"),
        F.coalesce(F.sum("podiums").over(driver_season), F.lit(0.0)).alias("season_podiums_before"),
    )
    team_races = r.groupBy("constructor_id", "race_year", "round", "race_id").agg(F.sum("pts").alias("p"))
    team_season = Window.partitionBy("constructor_id", "race_year").orderBy(*order).rowsBetween(*earlier)
    team_form = team_races.select(
        "constructor_id", "race_id",
        F.coalesce(F.sum("p").over(team_season), F.lit(0.0)).alias("team_points_before"),
    )
    r = r.join(driver_form, ["driver_id", "race_id"]).join(team_form, ["constructor_id", "race_id"], "left")
    # Podium rate over earlier seasons: per (driver, season) totals, then a running sum over seasons.
    seasons = r.groupBy("driver_id", "race_year").agg(
        F.sum("label").alias("podiums"), F.count(F.lit(1)).alias("starts")
    )
    prior = Window.partitionBy("driver_id").orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    seasons = seasons.select(
        "driver_id", "race_year",
        (F.coalesce(F.sum("podiums").over(prior), F.lit(0.0))
         / F.greatest(F.coalesce(F.sum("starts").over(prior), F.lit(0)), F.lit(1))).alias("career_podium_rate"),
    )
    r = r.join(seasons, ["driver_id", "race_year"])
    best = F.least(
        clock_ms("q1", minutes_required=True), clock_ms("q2", minutes_required=True),
        clock_ms("q3", minutes_required=True),
    )
    q = qualifying.where(F.col("driver_id").isNotNull()).select(
        "race_id", "driver_id", F.col("position").cast("double").alias("quali_position"), best.alias("best")
    )
    q = q.withColumn("quali_gap_ms", (F.col("best") - F.min("best").over(Window.partitionBy("race_id"))).cast("double"))
    q = q.groupBy("race_id", "driver_id").agg(
        F.min("quali_position").alias("quali_position"), F.min("quali_gap_ms").alias("quali_gap_ms")
    )
    return r.join(q, ["race_id", "driver_id"], "left").select(
        "result_id", "race_id", "driver_id", "race_year", "label", *PODIUM_FEATURES
    )


def podium_pipeline() -> Pipeline:
    imputed = [f"{c}_i" for c in PODIUM_FEATURES]
    return Pipeline(
        stages=[
            Imputer(inputCols=PODIUM_FEATURES, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def fit_podium(features: DataFrame, last_training_season: int, model_path: str) -> PipelineModel:
    model = podium_pipeline().fit(features.where(F.col("race_year") <= last_training_season))
    model.write().overwrite().save(model_path)
    return model


def score_podium(model: PipelineModel, features: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    return scored.select(
        "result_id", vector_to_array("probability")[1].alias("podium_probability"), "label"
    )


LAP_FEATURES = ["lap_number", "has_history", "prev_ratio", "best_ratio", "first_lap"]


def lap_features(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Timed laps with features from the same race's earlier laps, never the lap itself.

    ``recent_ms`` is the median of the driver's previous five laps in the
    race, to which the ratios compare the lap before and the best one so far.
    A first lap has none of them.
    """
    timed = laps.where(F.col("milliseconds").isNotNull()).select("race_id", "driver_id", "lap", "milliseconds")
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    timed = timed.withColumns(
        {
            **{f"before_{i}": F.lag("milliseconds", i).over(w) for i in range(1, 6)},
            "best_ms": F.min("milliseconds").over(w.rowsBetween(Window.unboundedPreceding, -1)),
        }
    ).withColumn("recent_ms", _median_of_five(*[F.col(f"before_{i}") for i in range(1, 6)]))
    # The laps are still together by race here, and few columns are left to join.
    return timed.join(races.select("race_id", "race_year", "circuit_id"), "race_id").select(
        "race_id", "driver_id", "lap", "race_year", "circuit_id", "milliseconds", "recent_ms",
        F.log(F.col("before_1") / F.col("recent_ms")).alias("prev_ratio"),
        F.log(F.col("best_ms") / F.col("recent_ms")).alias("best_ratio"),
    )


def with_references(features: DataFrame, training_until: int) -> DataFrame:
    """Adds each lap's reference time ``ref_ms`` and ``label``, the log ratio of the lap to it.

    The reference is ``recent_ms``, or for a first lap the circuit's median
    lap over the training seasons, or the median lap of all training seasons.
    The model learns a ratio, so it carries over to circuits and eras it has
    not seen.  Ratios that a first lap lacks are 0: ``has_history`` tells such
    laps apart and has a coefficient of its own, so that any other value would
    give the same predictions.  ``features`` is read several times and should be stored.
    """
    training = features.where(F.col("race_year") <= training_until)
    by_circuit = training.groupBy("circuit_id").agg(
        F.percentile_approx("milliseconds", 0.5, 1000).cast("double").alias("circuit_ms")
    ).checkpoint()
    # One number, the model's fallback for a first lap at a circuit with no history.
    overall = training.agg(F.percentile_approx("milliseconds", 0.5, 1000)).first()[0]
    lap = F.coalesce("lap", F.lit(0))
    ref = F.coalesce("recent_ms", "circuit_ms", F.lit(float(overall or 0.0)))
    # One row per circuit goes to every task, so the laps stay where they are.
    return features.join(F.broadcast(by_circuit), "circuit_id", "left").withColumns(
        {
            "ref_ms": ref,
            "has_history": F.col("recent_ms").isNotNull().cast("double"),
            "lap_number": lap.cast("double"),
            "first_lap": (lap <= 1).cast("double"),
            "prev_ratio": F.coalesce("prev_ratio", F.lit(0.0)),
            "best_ratio": F.coalesce("best_ratio", F.lit(0.0)),
            "label": F.log(F.col("milliseconds") / ref),
        }
    )


def _median_of_five(a: Column, b: Column, c: Column, d: Column, e: Column) -> Column:
    """Median of five columns; if the last is null, of those that are not (null if all are)."""
    # Neither the least nor the greatest of four can be the median of five.
    low, high = F.greatest(F.least(a, b), F.least(c, d)), F.least(F.greatest(a, b), F.greatest(c, d))
    middle = F.greatest(F.least(low, high), F.least(F.greatest(low, high), e))
    return F.when(e.isNotNull(), middle.cast("double")).otherwise(_array_median(F.array_sort(F.array_compact(F.array(a, b, c, d)))))


def _array_median(values: Column) -> Column:
    """Median of a sorted array column (mean of the two middle values for an even size)."""
    n = F.size(values)
    mid = F.floor((n + 1) / 2).cast("int")
    upper = F.floor(n / 2 + 1).cast("int")
    return (
        F.when(n <= 0, F.lit(None))
        .when(n % 2 == 1, F.element_at(values, mid))
        .otherwise((F.element_at(values, mid) + F.element_at(values, upper)) / 2)
        .cast("double")
    )


def predict_laps(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``predicted_ms`` = reference time × the learned ratio (reference missing: no lap time known)."""
    scored = model.transform(features.where(F.col("ref_ms").isNotNull()))
    return scored.withColumn("predicted_ms", F.col("ref_ms") * F.exp("prediction"))


def fit_laps(features: DataFrame, training_until: int, model_path: str) -> PipelineModel:
    """Huber regression of the log ratio on all training laps; the stored model adds ``prediction``."""
    rows = features.where((F.col("race_year") <= training_until) & F.col("label").isNotNull())
    intercept, *weights = huber_regression(rows, LAP_FEATURES, "label")
    formula = " + ".join([f"{intercept!r}D", *[f"{w!r}D * {c}" for w, c in zip(weights, LAP_FEATURES, strict=True)]])
    model = PipelineModel([SQLTransformer(statement=f"SELECT *, {formula} AS prediction FROM __THIS__")])
    model.write().overwrite().save(model_path)
    return model
