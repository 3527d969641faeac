"""Runnable jobs: each takes a Spark session and the landing folder of raw drops.

``landing`` holds one Parquet landing table per dataset (``circuits.parquet``,
``results.parquet``, …), every drop's rows with their ``file_date``.  Each job
returns a DataFrame; jobs that store tables write them under a fresh folder of
the cluster's shared folder (``spark.checkpoint.dir``) unless given a ``lake``.
Parameters default to the values the reports are usually run with.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import position_score
from pitwall.operators import graphs, history, merge, sketches, tables
from pitwall.plans import (
    analytics,
    catalogue,
    driver_batches,
    ingest,
    models,
    pipeline,
    presentation,
    quality,
    race_trace,
    reports,
    sprints,
    stints,
    strengths,
    titles,
    withdrawals,
)
from pitwall.plans import source_files as source_files_plan
from pitwall.plans.drops import Drops
from pitwall.plans.lake import Lake, shared_folder
from pitwall.sources import catalog
from pitwall.streaming import drops as streams
from pitwall.sources.datasets import DATASETS, DIMENSIONS, FACTS, RACE_BLOCK
from pitwall.sources.raw import drop_dates, drop_path, first_drop, landed_drop, last_drop, read_inferred


def _drops(spark: SparkSession, landing: str, source_files: bool = False) -> Drops:
    """The drops of a landing folder, or of a folder of drop folders in the source formats."""
    shared_folder(spark)
    return Drops.from_drop_folders(spark, landing) if source_files else Drops.from_landing(spark, landing)


def new_lake(spark: SparkSession) -> Lake:
    """A fresh lake folder inside the shared folder, unique to this run."""
    return Lake(f"{shared_folder(spark).rstrip('/')}/pitwall-{uuid.uuid4().hex}")


# ---------------------------------------------------------------------------
# Presentation tables computed from the drops in one pass


def race_results_of(d: Drops) -> DataFrame:
    return presentation.race_results(
        d.stored("results"), d.latest("races"), d.latest("circuits"),
        d.latest("drivers"), d.latest("constructors"),
    )


def scores_of(d: Drops) -> DataFrame:
    scored = presentation.scored_finishes(
        d.delivered("results"), d.latest("races"), d.latest("drivers"), d.latest("constructors")
    )
    return presentation.calculated_race_results(scored)


def _store_by_season(spark: SparkSession, df: DataFrame, lake: Lake | None, name: str) -> DataFrame:
    """Write a presentation table partitioned by season and read it back; seasons that did not change keep their files."""
    path = (lake or new_lake(spark)).presentation(name)
    tables.overwrite_changed(spark, df, path, pipeline.SEASON, pipeline.CLOCKS)
    return tables.read_table(spark, path, df.schema).select(*df.columns)


def race_results(spark: SparkSession, landing: str, lake: Lake | None = None) -> DataFrame:
    """Every stored result with its race, circuit, driver and team, stored by season."""
    return _store_by_season(spark, race_results_of(_drops(spark, landing)), lake, "race_results")


def driver_standings(spark: SparkSession, landing: str, lake: Lake | None = None) -> DataFrame:
    """Season standings per driver over every race of the season, stored by season."""
    rows = presentation.driver_standings(race_results_of(_drops(spark, landing)))
    return _store_by_season(spark, rows, lake, "driver_standings")


def constructor_standings(spark: SparkSession, landing: str, lake: Lake | None = None) -> DataFrame:
    """Season standings per team over every race of the season, stored by season."""
    rows = presentation.constructor_standings(race_results_of(_drops(spark, landing)))
    return _store_by_season(spark, rows, lake, "constructor_standings")


def driver_standings_batch(spark: SparkSession, landing: str, lake: Lake | None = None) -> DataFrame:
    """Standings of each drop's results alone, upserted drop by drop into a table stored by season."""
    d = _drops(spark, landing)
    by_drop = presentation.race_results(
        d.delivered("results"), d.latest("races"), d.latest("circuits"),
        d.latest("drivers"), d.latest("constructors"),
    )
    rows = presentation.standings_by_drop(by_drop, ["driver_name", "driver_nationality"], "driver_rank")
    return _store_by_season(spark, rows, lake, "driver_standings_batch")


def calculated_race_results(spark: SparkSession, landing: str, lake: Lake | None = None) -> DataFrame:
    """Era-neutral scores of every drop's top-ten finishes, merged into a typed table with audit times.

    The table is created empty if missing.  Drops that were not merged yet are
    merged in one pass, which leaves the same rows as merging them one at a
    time; which ones were is kept beside the run log.
    """
    lake = lake or new_lake(spark)
    path, log = lake.presentation("calculated_race_results"), lake.control("scored_drops")
    if not tables.table_exists(spark, path):
        empty = spark.createDataFrame([], presentation.CALCULATED_SCHEMA)
        empty.write.mode("overwrite").partitionBy("race_year").parquet(path)

    def stored() -> DataFrame:
        return tables.read_table(spark, path, presentation.CALCULATED_SCHEMA).select(*presentation.CALCULATED_COLUMNS)

    d = _drops(spark, landing)
    merged = pipeline.completed_drops(spark, lake, log) | pipeline.completed_drops(spark, lake)
    pending = [day for day in drop_dates(d.raw("results")) if day not in merged]
    if pending:
        scores = scores_of(Drops(spark, {**d.frames, "results": d.raw("results").where(F.col("file_date").isin(pending))}))
        tables.overwrite(presentation.merge_scores(stored(), scores).checkpoint(), path, "race_year")
        spark.createDataFrame([(day,) for day in pending], "file_date STRING").write.mode("append").parquet(log)
    return stored()


# ---------------------------------------------------------------------------
# Dominance reports


def dominant_teams(spark: SparkSession, landing: str, min_count: int = 100) -> DataFrame:
    return reports.dominance(scores_of(_drops(spark, landing)), "team_name", min_count)


def dominant_teams_period(
    spark: SparkSession, landing: str, first_year: int = 2011, last_year: int = 2020, min_count: int = 100
) -> DataFrame:
    return reports.dominance(
        scores_of(_drops(spark, landing)), "team_name", min_count, (first_year, last_year)
    )


def dominant_drivers(spark: SparkSession, landing: str, min_count: int = 50) -> DataFrame:
    return reports.dominance(scores_of(_drops(spark, landing)), "driver_name", min_count)


def dominant_drivers_period(
    spark: SparkSession, landing: str, first_year: int = 2011, last_year: int = 2020, min_count: int = 50
) -> DataFrame:
    return reports.dominance(
        scores_of(_drops(spark, landing)), "driver_name", min_count, (first_year, last_year)
    )


def driver_leaderboard(spark: SparkSession, landing: str, min_count: int = 50) -> DataFrame:
    return reports.leaderboard(scores_of(_drops(spark, landing)), "driver_name", min_count, "driver_rank")


def team_leaderboard(spark: SparkSession, landing: str, min_count: int = 100) -> DataFrame:
    return reports.leaderboard(scores_of(_drops(spark, landing)), "team_name", min_count, "team_rank")


def top_drivers_by_year(spark: SparkSession, landing: str, k: int = 10, min_count: int = 50) -> DataFrame:
    return reports.top_by_year(scores_of(_drops(spark, landing)), "driver_name", k, min_count)


def top_teams_by_year(spark: SparkSession, landing: str, k: int = 5, min_count: int = 100) -> DataFrame:
    return reports.top_by_year(scores_of(_drops(spark, landing)), "team_name", k, min_count)


# ---------------------------------------------------------------------------
# Season and driver views


def season_summary(spark: SparkSession, landing: str, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    return reports.season_summary(race_results_of(_drops(spark, landing).of_seasons(years)), years)


def season_comparison(spark: SparkSession, landing: str, year_a: int = 2019, year_b: int = 2020) -> DataFrame:
    seasons = _drops(spark, landing).of_seasons([year_a, year_b])
    standings = presentation.driver_standings(race_results_of(seasons))
    return reports.season_comparison(standings, year_a, year_b)


def driver_age_rank(spark: SparkSession, landing: str) -> DataFrame:
    return reports.age_rank(_drops(spark, landing).latest("drivers"))


def nationality_summary(spark: SparkSession, landing: str, min_count: int = 10) -> DataFrame:
    return reports.nationality_summary(_drops(spark, landing).latest("drivers"), min_count)


def driver_name_parts(spark: SparkSession, landing: str) -> DataFrame:
    return catalogue.name_parts(_drops(spark, landing).latest("drivers"))


def driver_date_functions(spark: SparkSession, landing: str) -> DataFrame:
    return catalogue.date_functions(_drops(spark, landing).latest("drivers"))


def results_in_years(spark: SparkSession, landing: str, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    return catalogue.results_in_years(race_results_of(_drops(spark, landing).of_seasons(years)), years)


def race_results_counts(spark: SparkSession, landing: str, driver_name: str | None = None) -> DataFrame:
    return reports.whole_table_figures(race_results_of(_drops(spark, landing)), driver_name)


# ---------------------------------------------------------------------------
# Joins and filters on the calendar


def _season_circuits(spark: SparkSession, landing: str, how: str, year: int) -> DataFrame:
    d = _drops(spark, landing)
    return catalogue.season_circuits(d.latest("circuits"), d.latest("races"), year, how)


def season_circuits_inner(spark: SparkSession, landing: str, year: int = 2019) -> DataFrame:
    return _season_circuits(spark, landing, "inner", year)


def season_circuits_left(spark: SparkSession, landing: str, year: int = 2019) -> DataFrame:
    return _season_circuits(spark, landing, "left", year)


def season_circuits_right(spark: SparkSession, landing: str, year: int = 2019) -> DataFrame:
    return _season_circuits(spark, landing, "right", year)


def season_circuits_full(spark: SparkSession, landing: str, year: int = 2019) -> DataFrame:
    return _season_circuits(spark, landing, "full", year)


def season_circuits_semi(spark: SparkSession, landing: str, year: int = 2019) -> DataFrame:
    return _season_circuits(spark, landing, "semi", year)


def season_circuits_anti(spark: SparkSession, landing: str, year: int = 2019) -> DataFrame:
    return _season_circuits(spark, landing, "anti", year)


def season_races_filter(spark: SparkSession, landing: str, year: int = 2019, last_round: int = 5) -> DataFrame:
    return catalogue.season_races(_drops(spark, landing).latest("races"), year, last_round)


def races_date_window(spark: SparkSession, landing: str) -> DataFrame:
    return catalogue.races_in_window(_drops(spark, landing).latest("races"))


def parameterized_race_query(spark: SparkSession, landing: str, year=2019) -> DataFrame:
    return catalogue.races_of_season(spark, _drops(spark, landing).latest("races"), year)


# ---------------------------------------------------------------------------
# Race analytics


def lap_time_stats(spark: SparkSession, landing: str) -> DataFrame:
    return analytics.lap_time_stats(_drops(spark, landing).stored("lap_times"))


def lap_position_changes(spark: SparkSession, landing: str) -> DataFrame:
    return analytics.lap_position_changes(_drops(spark, landing).stored("lap_times"))


def pit_stop_summary(spark: SparkSession, landing: str) -> DataFrame:
    return analytics.pit_stop_summary(_drops(spark, landing).stored("pit_stops"))


def qualifying_gaps(spark: SparkSession, landing: str) -> DataFrame:
    return analytics.qualifying_gaps(_drops(spark, landing).stored("qualifying"))


def grid_vs_finish(spark: SparkSession, landing: str) -> DataFrame:
    return analytics.grid_vs_finish(_drops(spark, landing).stored("results"))


def driver_career_summary(spark: SparkSession, landing: str) -> DataFrame:
    d = _drops(spark, landing)
    return analytics.driver_career_summary(d.stored("results"), d.latest("races"))


def championship_progression(spark: SparkSession, landing: str) -> DataFrame:
    d = _drops(spark, landing)
    return analytics.championship_progression(d.stored("results"), d.latest("races"))


def circuit_lap_records(spark: SparkSession, landing: str) -> DataFrame:
    d = _drops(spark, landing)
    return analytics.circuit_lap_records(d.stored("lap_times"), d.latest("races"))


def constructor_reliability(spark: SparkSession, landing: str) -> DataFrame:
    d = _drops(spark, landing)
    return analytics.constructor_reliability(d.stored("results"), d.latest("races"))


def retirement_causes(spark: SparkSession, landing: str) -> DataFrame:
    """Per season and team: retirements by cause, and mechanical ones per 1,000 laps driven."""
    d = _drops(spark, landing)
    statuses = spark.read.parquet(f"{landing}/statuses.parquet")
    # The stored table leaves out the status, so the latest rows are taken from the drops.
    results = ingest.backfill("results", d.raw("results")).select(
        F.col("raceId").alias("race_id"), F.col("constructorId").alias("constructor_id"),
        "position", "laps", F.col("statusId").alias("status_id"),
    )
    return analytics.retirement_causes(results, d.latest("races"), statuses)


def driver_car_strengths(spark: SparkSession, landing: str) -> DataFrame:
    """How strong each driver and each season's car were, told apart from all finishing orders."""
    d = _drops(spark, landing)
    return strengths.driver_car_strengths(d.stored("results"), d.latest("races"))


def stint_pace(spark: SparkSession, landing: str) -> DataFrame:
    """Each driver's stints between pit stops with their pace and how it fades."""
    d = _drops(spark, landing)
    return stints.stint_pace(d.raw("lap_times"), d.raw("pit_stops"))


def teammate_head_to_head(spark: SparkSession, landing: str) -> DataFrame:
    d = _drops(spark, landing)
    return analytics.teammate_head_to_head(d.stored("results"), d.latest("races"))


# ---------------------------------------------------------------------------
# Loading drops into the processed layer


def _ingest_dimension_job(
    spark: SparkSession, landing: str, name: str, file_date: str | None, data_source: str, lake: Lake | None, source_files: bool
) -> DataFrame:
    d = _drops(spark, landing, source_files)
    lake = lake or new_lake(spark)
    raw = d.raw(name)
    file_date = file_date or first_drop(raw)
    ingest.ingest_dimension(spark, landed_drop(raw, name, file_date), name, lake.processed(name), data_source)
    return ingest.read_processed(spark, lake, name)


def _ingest_fact_job(
    spark: SparkSession, landing: str, name: str, file_date: str | None, data_source: str, lake: Lake | None, source_files: bool
) -> DataFrame:
    """The processed fact table after ``file_date`` (default: the latest drop) is upserted.

    Only the partitions that the drop touches are rewritten.  A lake without
    the table first gets the drops before ``file_date`` in one backfill pass,
    which leaves the same rows as upserting them one by one.
    """
    d = _drops(spark, landing, source_files)
    lake = lake or new_lake(spark)
    raw = d.raw(name)
    file_date = file_date or last_drop(raw)
    path = lake.processed(name)
    earlier = raw.where(F.col("file_date") < file_date)
    if not tables.table_exists(spark, path) and not earlier.isEmpty():
        ingest.store_backfill(name, earlier, path, data_source)
    ingest.ingest_fact(spark, landed_drop(raw, name, file_date), name, path, data_source)
    return ingest.read_processed(spark, lake, name)


def ingest_circuits(spark: SparkSession, landing: str, file_date: str | None = None,
                    data_source: str = "", lake: Lake | None = None,
    source_files: bool = False) -> DataFrame:
    return _ingest_dimension_job(spark, landing, "circuits", file_date, data_source, lake, source_files)


def ingest_races(spark: SparkSession, landing: str, file_date: str | None = None,
                 data_source: str = "", lake: Lake | None = None,
    source_files: bool = False) -> DataFrame:
    return _ingest_dimension_job(spark, landing, "races", file_date, data_source, lake, source_files)


def ingest_constructors(spark: SparkSession, landing: str, file_date: str | None = None,
                        data_source: str = "", lake: Lake | None = None,
    source_files: bool = False) -> DataFrame:
    return _ingest_dimension_job(spark, landing, "constructors", file_date, data_source, lake, source_files)


def ingest_drivers(spark: SparkSession, landing: str, file_date: str | None = None,
                   data_source: str = "", lake: Lake | None = None,
    source_files: bool = False) -> DataFrame:
    return _ingest_dimension_job(spark, landing, "drivers", file_date, data_source, lake, source_files)


def ingest_results(spark: SparkSession, landing: str, file_date: str | None = None,
                   data_source: str = "", lake: Lake | None = None,
    source_files: bool = False) -> DataFrame:
    return _ingest_fact_job(spark, landing, "results", file_date, data_source, lake, source_files)


def ingest_pit_stops(spark: SparkSession, landing: str, file_date: str | None = None,
                     data_source: str = "", lake: Lake | None = None,
    source_files: bool = False) -> DataFrame:
    return _ingest_fact_job(spark, landing, "pit_stops", file_date, data_source, lake, source_files)


def ingest_lap_times(spark: SparkSession, landing: str, file_date: str | None = None,
                     data_source: str = "", lake: Lake | None = None,
    source_files: bool = False) -> DataFrame:
    return _ingest_fact_job(spark, landing, "lap_times", file_date, data_source, lake, source_files)


def ingest_qualifying(spark: SparkSession, landing: str, file_date: str | None = None,
                      data_source: str = "", lake: Lake | None = None,
    source_files: bool = False) -> DataFrame:
    return _ingest_fact_job(spark, landing, "qualifying", file_date, data_source, lake, source_files)


def load_cutover(spark: SparkSession, landing: str, file_date: str | None = None,
                 data_source: str = "", lake: Lake | None = None) -> DataFrame:
    d = _drops(spark, landing)
    lake = lake or new_lake(spark)
    if file_date is None:
        file_date = min(first_drop(d.raw(n)) for n in DIMENSIONS)
    return ingest.load_cutover(spark, d.frames, file_date, lake, data_source)


def load_source_files(spark: SparkSession, raw_root: str, data_source: str = "", lake: Lake | None = None) -> DataFrame:
    """Load every drop folder under ``raw_root``, in the source formats, and report control totals per stored column."""
    return source_files_plan.load(spark, _drops(spark, raw_root, source_files=True), lake or new_lake(spark), data_source)


def load_backfill(spark: SparkSession, landing: str, data_source: str = "",
                  lake: Lake | None = None) -> DataFrame:
    d = _drops(spark, landing)
    return ingest.load_backfill(spark, d.frames, lake or new_lake(spark), data_source)


# ---------------------------------------------------------------------------
# Data quality


def validate_fact_rows(spark: SparkSession, landing: str, lake: Lake | None = None) -> DataFrame:
    """Counts of fact rows set aside, by table, drop and reason; the rows go to a quarantine table."""
    d = _drops(spark, landing)
    lake = lake or new_lake(spark)
    found = None
    for name in FACTS:
        rejects = quality.fact_rejects(name, d.raw(name), d.raw("races"), d.raw("drivers"))
        # A table's rejects replace its earlier ones, also when there are none any more.
        path = lake.control(f"quarantine/{name}")
        rejects.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(path)
        stored = spark.read.schema(rejects.schema).parquet(path).select("table_name", "file_date", "reason")
        found = stored if found is None else found.unionByName(stored)
    return quality.reject_counts(found)


def late_arrivals(spark: SparkSession, landing: str) -> DataFrame:
    return quality.late_arrivals(_drops(spark, landing).frames)


def lap_count_audit(spark: SparkSession, landing: str, lake: Lake | None = None) -> DataFrame:
    """Per race: entries whose recorded laps agree with their result, and those that do not.

    The entries that do not agree replace the table ``lap_disagreements`` in the lake's control folder.
    """
    d = _drops(spark, landing)
    entries = quality.lap_entries(d.stored("results"), d.stored("lap_times")).checkpoint()
    path = (lake or new_lake(spark)).control("lap_disagreements")
    entries.where(F.col("verdict") != "matching").write.mode("overwrite").parquet(path)
    return quality.lap_verdicts(entries)


def drop_merge_counts(spark: SparkSession, landing: str) -> DataFrame:
    return quality.drop_merge_counts(_drops(spark, landing).raw("results"))


# ---------------------------------------------------------------------------
# Row-level changes and history


def merge_driver_batches(
    spark: SparkSession, landing: str, batches: Sequence[driver_batches.Batch] = driver_batches.GENERATIONS
) -> DataFrame:
    """Overlapping batches of the latest drivers, chosen by birth year, merged in order into one table."""
    drivers = _drops(spark, landing).raw("drivers")
    latest = drivers.agg(F.max("file_date").alias("file_date"))
    return driver_batches.merge_batches(drivers.join(latest, "file_date"), batches)


def merge_driver_snapshots(spark: SparkSession, landing: str) -> DataFrame:
    """Every drivers snapshot merged in date order into an audited table (dates as stamps)."""
    d = _drops(spark, landing)
    raw = d.raw("drivers")
    batch_cols = F.struct(
        F.col("driverId").alias("driver_id"), "dob",
        F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"),
    )
    target = spark.createDataFrame([], MERGE_TARGET_SCHEMA)
    batches = [
        (raw.where(F.col("file_date") == day).select(batch_cols.alias("b")).select("b.*"),
         F.lit(day).cast("date"))
        for day in drop_dates(raw)
    ]
    return merge.merge_sequence(
        target, batches, ["driver_id"], ["dob", "forename", "surname"],
        ["driver_id", "dob", "forename", "surname"],
    )


MERGE_TARGET_SCHEMA = (
    "driver_id BIGINT, dob DATE, forename STRING, surname STRING, created_date DATE, updated_date DATE"
)


def merge_mapped_columns(spark: SparkSession, landing: str) -> DataFrame:
    """The latest drivers snapshot merged into the earliest, updating only number and nationality."""
    d = _drops(spark, landing)
    cols = ["driver_id", "driver_ref", "name", "number", "nationality"]
    target = d.earliest("drivers").select(*cols)
    source = d.latest("drivers").select(*cols)
    return merge.merge_columns(
        target, source, ["driver_id"],
        update={"number": merge.src("number"), "nationality": merge.src("nationality")},
        insert={"driver_id": merge.src("driver_id"), "driver_ref": merge.src("driver_ref")},
    )


def _stored_results(spark: SparkSession, d: Drops, lake: Lake) -> str:
    path = lake.processed("results")
    rows = ingest.shape("results", ingest.backfill("results", d.raw("results")))
    tables.overwrite(rows, path, RACE_BLOCK)
    return path


def update_points_where(spark: SparkSession, landing: str, lake: Lake | None = None) -> DataFrame:
    """Stored results rescored in place: ``points = 11 - position`` where ``position <= 10``."""
    d = _drops(spark, landing)
    path = _stored_results(spark, d, lake or new_lake(spark))
    pos = F.col("position")
    tables.update_partitioned(
        spark, path, pos <= 10, {"points": position_score(pos).cast("float")}, RACE_BLOCK
    )
    return spark.read.parquet(path).select("result_id", "race_id", "position", "points")


def delete_results_where(spark: SparkSession, landing: str, lake: Lake | None = None) -> DataFrame:
    """Stored results without those classified outside the top ten (unclassified rows stay)."""
    d = _drops(spark, landing)
    path = _stored_results(spark, d, lake or new_lake(spark))
    tables.delete_partitioned(spark, path, F.col("position") > 10, RACE_BLOCK)
    return spark.read.parquet(path).select("result_id", "race_id", "position", "points")


HISTORY_KEYS = ["constructor_id"]
HISTORY_VALUES = ["constructor_ref", "name", "nationality"]


def constructor_changes(d: Drops) -> DataFrame:
    """The change table of the constructors snapshots, computed in one pass."""
    snaps = d.raw("constructors").select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name", "nationality", "file_date",
    )
    return history.changes_from_snapshots(snaps, HISTORY_KEYS, HISTORY_VALUES)


def history_record(spark: SparkSession, landing: str, lake: Lake | None = None) -> DataFrame:
    """Append each constructors snapshot, in date order, to a change table as a new version."""
    d = _drops(spark, landing)
    lake = lake or new_lake(spark)
    path = lake.control("constructors_history")
    recorded = ""
    if tables.table_exists(spark, path):
        recorded = str(spark.read.parquet(path).agg(F.max("changed_at")).first()[0])
    for day in drop_dates(d.raw("constructors")):
        if day <= recorded:
            continue
        snapshot = d.snapshot("constructors", day).select(*HISTORY_KEYS, *HISTORY_VALUES)
        history.append_snapshot(spark, path, snapshot, HISTORY_KEYS, HISTORY_VALUES, day)
    return spark.read.parquet(path).select(
        *HISTORY_KEYS, *HISTORY_VALUES, F.col("version").cast("int").alias("version"),
        "changed_at", "operation",
    )


def history_summary(spark: SparkSession, landing: str) -> DataFrame:
    return history.summary(constructor_changes(_drops(spark, landing)))


def as_of_version(spark: SparkSession, landing: str, version: int = 1) -> DataFrame:
    changes = constructor_changes(_drops(spark, landing))
    return history.as_of_version(changes, HISTORY_KEYS, version).select(*HISTORY_KEYS, *HISTORY_VALUES)


def as_of_timestamp(spark: SparkSession, landing: str, at: str = "2024-06-30") -> DataFrame:
    changes = constructor_changes(_drops(spark, landing))
    return history.as_of_time(changes, HISTORY_KEYS, at).select(*HISTORY_KEYS, *HISTORY_VALUES)


# ---------------------------------------------------------------------------
# The incremental pipeline


def run_drops(spark: SparkSession, landing: str, data_source: str = "", lake: Lake | None = None) -> DataFrame:
    """Process every drop in date order, resuming after the last completed one; returns the run log."""
    return pipeline.run_drops(spark, _drops(spark, landing), lake or new_lake(spark), data_source)


def rebuild_layers(spark: SparkSession, landing: str, data_source: str = "", lake: Lake | None = None) -> DataFrame:
    """Reload both layers from all drops; returns the row count of every managed table."""
    return pipeline.rebuild_layers(spark, _drops(spark, landing), lake or new_lake(spark), data_source)


def presentation_refresh(
    spark: SparkSession, landing: str, file_date: str | None = None, data_source: str = "",
    lake: Lake | None = None,
) -> DataFrame:
    """Apply one drop (default: the latest drop with results) to tables reflecting all earlier drops."""
    d = _drops(spark, landing)
    day = file_date or last_drop(d.raw("results"))
    return pipeline.refresh_one_drop(spark, d, lake or new_lake(spark), day, data_source)


def withdraw_drops(
    spark: SparkSession, landing: str, file_dates: Sequence[str] | None = None, data_source: str = "",
    months: Sequence[str] = ("2024-05", "2024-09", "2024-12"), lake: Lake | None = None,
) -> DataFrame:
    """Take drops back out of every stored table, by default all drops of ``months``; returns what changed per table."""
    d = _drops(spark, landing)
    if file_dates is None:
        file_dates = [day for day in pipeline.drop_inventory(d) if day and day[:7] in months]
    return withdrawals.withdraw_drops(spark, d, lake or new_lake(spark), new_lake(spark), file_dates, data_source)


# ---------------------------------------------------------------------------
# Stored tables and views in the catalog


def new_database(spark: SparkSession, lake: Lake | None = None) -> tuple[str, Lake]:
    """A fresh database whose managed tables live in a lake folder."""
    lake = lake or new_lake(spark)
    name = f"pitwall_{uuid.uuid4().hex[:16]}"
    catalog.create_database(spark, name, lake.layer("catalog"))
    return name, lake


def store_query_as_table(
    spark: SparkSession, landing: str, year: int = 2020, table: str | None = None
) -> DataFrame:
    """One season's race results stored as a new managed table, read back through its name."""
    db, _ = new_database(spark)
    table = table or f"{db}.race_results_{int(year)}"
    rows = race_results_of(_drops(spark, landing).of_seasons([year])).where(F.col("race_year") == year)
    return catalog.create_table_as(rows, table)


INSERT_TARGET_SCHEMA = "team STRING, race_year INT, total_points DOUBLE"


def insert_by_name(spark: SparkSession, landing: str, year: int = 2020, table: str | None = None) -> DataFrame:
    """Team standings of a season appended by column name to a typed table created if missing."""
    db, _ = new_database(spark)
    table = table or f"{db}.team_points"
    catalog.create_typed_table(spark, table, INSERT_TARGET_SCHEMA)
    standings = presentation.constructor_standings(race_results_of(_drops(spark, landing).of_seasons([year])))
    rows = standings.where(F.col("race_year") == year).select("race_year", "team", "total_points")
    catalog.insert_by_name(spark, table, rows)
    return spark.table(table)


def register_external_table(
    spark: SparkSession, landing: str, year: int = 2020, folder: str | None = None, table: str | None = None
) -> DataFrame:
    """One season's race results written to a folder and registered as an external table."""
    db, lake = new_database(spark)
    folder = folder or lake.layer(f"external/race_results_{int(year)}")
    table = table or f"{db}.race_results_{int(year)}"
    rows = race_results_of(_drops(spark, landing).of_seasons([year])).where(F.col("race_year") == year).select(
        "race_id", "race_year", "race_name", "driver_name", "team", "points", "position"
    )
    return catalog.write_external(rows, table, folder)


def session_views(spark: SparkSession, landing: str) -> DataFrame:
    """Race results named as a session view, an application view and a catalog view.

    Returns, per view, its scope, name and the row count read through it with SQL.
    """
    db, _ = new_database(spark)
    rr = race_results_of(_drops(spark, landing))
    stored = catalog.create_table_as(rr, f"{db}.race_results")
    catalog.name_views(stored, "v_race_results", "gv_race_results")
    catalog.create_permanent_view(
        spark, f"{db}.pv_race_results",
        f"SELECT race_year, race_name, driver_name, team, points, position FROM {db}.race_results",
    )
    return spark.sql(
        f"""
        SELECT 'session' AS scope, 'v_race_results' AS view_name, count(*) AS row_count FROM v_race_results
        UNION ALL
        SELECT 'application', 'global_temp.gv_race_results', count(*) FROM global_temp.gv_race_results
        UNION ALL
        SELECT 'catalog', '{db}.pv_race_results', count(*) FROM {db}.pv_race_results
        """
    )


# ---------------------------------------------------------------------------
# Raw drop files


def raw_tables(spark: SparkSession, raw_root: str, file_date: str) -> DataFrame:
    """One drop's source files exposed as SQL tables with declared schemas; rows per table.

    Nothing is copied: each table reads the drop's files when queried.
    """
    db, _ = new_database(spark)
    names = catalog.register_raw_tables(spark, db, raw_root, file_date, list(DATASETS))
    parts = [
        spark.sql(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {db}.{n}") for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def results_inferred(spark: SparkSession, raw_root: str, file_date: str) -> DataFrame:
    """A drop's results file read without a declared schema: Spark infers the types."""
    return read_inferred(spark, drop_path(raw_root, "results", file_date))


# ---------------------------------------------------------------------------
# Streams of drops


def lap_times_stream(spark: SparkSession, landing: str, arrivals: str, lake: Lake | None = None) -> DataFrame:
    """The lap_times table kept current from lap-time drops arriving in ``arrivals``."""
    lake = lake or new_lake(spark)
    return streams.lap_times_upsert(
        spark, arrivals, lake.processed("lap_times_stream"), lake.control("checkpoints/lap_times")
    )


def running_order_stream(spark: SparkSession, landing: str, arrivals: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or new_lake(spark)
    return streams.running_order(
        spark, arrivals, lake.presentation("running_order"), lake.control("checkpoints/running_order_laps")
    )


def long_pit_stops_stream(spark: SparkSession, landing: str, arrivals: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or new_lake(spark)
    return streams.long_pit_stops(
        spark, arrivals, lake.processed("pit_stops_arrived"), lake.presentation("pit_stop_alerts"),
        lake.control("checkpoints/pit_stop_alerts"),
    )


def season_standings_stream(spark: SparkSession, landing: str, arrivals: str, lake: Lake | None = None) -> DataFrame:
    """Driver standings kept current from result drops in ``arrivals``; dimensions from ``landing``."""
    lake = lake or new_lake(spark)
    d = _drops(spark, landing)
    return streams.season_standings(
        spark, arrivals, lake.processed("results_arrived"), lake.presentation("driver_standings_stream"),
        lake.control("checkpoints/standings"),
        d.latest("races"), d.latest("circuits"), d.latest("drivers"), d.latest("constructors"),
    )


# ---------------------------------------------------------------------------
# Approximate answers and samples


def approx_season_drivers(spark: SparkSession, landing: str) -> DataFrame:
    """Estimated distinct drivers per season (HyperLogLog++, about 1% relative error)."""
    d = _drops(spark, landing)
    starts = analytics.with_season(d.stored("results").where(F.col("driver_id").isNotNull()), d.latest("races"))
    return sketches.approx_distinct(starts, ["race_year"], "driver_id").select(
        "race_year", F.col("distinct").alias("drivers")
    )


def approx_lap_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit, with exact lap counts."""
    d = _drops(spark, landing)
    laps = d.stored("lap_times").where(F.col("milliseconds").isNotNull()).join(
        d.latest("races").where(F.col("circuit_id").isNotNull()).select("race_id", "circuit_id"), "race_id"
    )
    q = sketches.approx_quantiles(laps, ["circuit_id"], "milliseconds", [0.5, 0.9])
    return q.select(
        "circuit_id", "n", F.col("q")[0].cast("int").alias("p50_ms"), F.col("q")[1].cast("int").alias("p90_ms")
    )


def approx_heavy_drivers(spark: SparkSession, landing: str, top: int = 10) -> DataFrame:
    """The drivers with the most lap rows as delivered (repeats included), estimated in one pass."""
    laps = _drops(spark, landing).raw("lap_times")
    return sketches.heavy_hitters(laps, "driverId", top).select(
        F.col("value").alias("driver_id"), F.col("estimate").alias("laps")
    )


def sample_laps_by_season(
    spark: SparkSession, landing: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible Bernoulli sample of stored laps, the same fraction in every season."""
    d = _drops(spark, landing)
    laps = analytics.with_season(d.stored("lap_times"), d.latest("races"))
    keep = sketches.bernoulli_keep(["race_id", "driver_id", "lap"], fraction, seed)
    return laps.where(keep).select("race_year", "race_id", "driver_id", "lap", "position", "milliseconds")


# ---------------------------------------------------------------------------
# Graphs


def teammate_components(spark: SparkSession, landing: str) -> DataFrame:
    """Communities of drivers linked by having shared a team in some race.

    Each (race, team) group links its drivers to the group's smallest driver
    id: a star has the same connectivity as all team-mate pairs but one edge
    per entry, so a team with many cars never multiplies the edge count.
    """
    r = _drops(spark, landing).stored("results").where(F.col("driver_id").isNotNull())
    vertices = r.select(F.col("driver_id").alias("id")).distinct()
    hub = F.min("driver_id").over(Window.partitionBy("race_id", "constructor_id"))
    edges = (
        r.where(F.col("constructor_id").isNotNull())
        .select(F.col("driver_id").alias("src"), hub.alias("dst"))
        .where(F.col("src") != F.col("dst"))
    )
    labels = graphs.connected_components(vertices, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("driver_id"), F.col("label").alias("component"), "component_size"
    )


def driver_beat_rank(spark: SparkSession, landing: str) -> DataFrame:
    """PageRank of drivers over who finished ahead of whom, across all races."""
    r = _drops(spark, landing).stored("results").where(
        F.col("driver_id").isNotNull() & F.col("position").isNotNull()
    )
    return graphs.pagerank_from_rows(r)


# ---------------------------------------------------------------------------
# Models

#: So many laps are sorted at once by a task, however many there are in all.
LAPS_PER_TASK = 1_000_000


def _tasks_for_laps(spark: SparkSession, d: Drops) -> int:
    return max(spark.sparkContext.defaultParallelism, math.ceil(d.raw("lap_times").count() / LAPS_PER_TASK))


def podium_model(
    spark: SparkSession, landing: str, last_training_season: int = 2022, lake: Lake | None = None
) -> DataFrame:
    """Podium probability for every result after ``last_training_season``, from a model fitted on the rest."""
    d = _drops(spark, landing)
    lake = lake or new_lake(spark)
    feats = models.podium_features(d.stored("results"), d.latest("races"), d.stored("qualifying")).checkpoint()
    model = models.fit_podium(feats, last_training_season, lake.layer("models/podium"))
    scored = models.score_podium(model, feats.where(F.col("race_year") > last_training_season))
    return scored.select("result_id", "podium_probability")


def lap_time_model(
    spark: SparkSession, landing: str, training_until: int = 2023, predict_year: int = 2024,
    lake: Lake | None = None,
) -> DataFrame:
    """Predicted time of every timed lap of ``predict_year``, from a model fitted on earlier seasons."""
    d = _drops(spark, landing)
    lake = lake or new_lake(spark)
    # Stored by column, as fitting reads the few that it needs again and again.
    path = lake.layer(f"features/lap_times-{uuid.uuid4().hex}")
    laps = d.stored("lap_times", tasks=_tasks_for_laps(spark, d))
    tables.create_new(models.lap_features(laps, d.latest("races")), path)
    feats = models.with_references(tables.read_table(spark, path), training_until)
    model = models.fit_laps(feats, training_until, lake.layer("models/lap_times"))
    scored = models.predict_laps(model, feats.where(F.col("race_year") == predict_year))
    return scored.select("race_id", "driver_id", F.col("lap").cast("int").alias("lap"), "predicted_ms")


def pit_lane_time_loss(spark: SparkSession, landing: str) -> DataFrame:
    """Per pit stop, the time its in-lap and out-lap lost against the driver's median lap."""
    d = _drops(spark, landing)
    return analytics.pit_lane_time_loss(d.stored("pit_stops"), d.stored("lap_times"))


def result_corrections(spark: SparkSession, landing: str) -> DataFrame:
    """Results a later drop re-sent with different points, position text or position."""
    return quality.result_corrections(_drops(spark, landing).raw("results"))


# ---------------------------------------------------------------------------
# Championships and races lap by lap


def _stored_sprints(spark: SparkSession, landing: str, lake: Lake | None) -> DataFrame:
    raw = spark.read.schema(sprints.LANDED_SCHEMA).parquet(f"{landing.rstrip('/')}/sprints.parquet")
    return sprints.load(spark, raw, (lake or new_lake(spark)).processed("sprints"))


def sprint_results(spark: SparkSession, landing: str, lake: Lake | None = None) -> DataFrame:
    """Load the sprints of every drop into the processed table and show them with race, driver and team."""
    d = _drops(spark, landing)
    return sprints.sprint_results(_stored_sprints(spark, landing, lake), d.latest("races"), d.latest("drivers"), d.latest("constructors"))


def championship_tables(spark: SparkSession, landing: str, lake: Lake | None = None) -> DataFrame:
    """Season standings of drivers and constructors by id, race and sprint points together."""
    d = _drops(spark, landing)
    return titles.championship_tables(
        d.stored("results"), _stored_sprints(spark, landing, lake), d.latest("races"), d.latest("drivers"), d.latest("constructors")
    )


def title_decided(spark: SparkSession, landing: str) -> DataFrame:
    """Per season and title, the race after which it could no longer be lost."""
    d = _drops(spark, landing)
    return titles.title_decided(d.stored("results"), d.latest("races"))


def points_scale_effect(spark: SparkSession, landing: str) -> DataFrame:
    """Each driver's championship place under the season's own points scale and under all others."""
    d = _drops(spark, landing)
    return titles.points_scale_effect(d.stored("results"), d.latest("races"))


def race_gaps(spark: SparkSession, landing: str) -> DataFrame:
    """Every race lap by lap: time since the start and gaps to the leader and the car ahead."""
    d = _drops(spark, landing)
    return race_trace.race_gaps(d.stored("lap_times", tasks=_tasks_for_laps(spark, d)))


def undercut_success(spark: SparkSession, landing: str) -> DataFrame:
    """Per circuit, how often stopping before the rival just ahead gained the place."""
    d = _drops(spark, landing)
    return race_trace.undercut_success(d.raw("lap_times"), d.raw("pit_stops"), d.latest("races"))
