"""Each job equals its independent SQL statement, run in DuckDB over the same landing tables."""

from __future__ import annotations

import duckdb
import pytest

from pitwall import jobs
from pitwall.plans import driver_batches, quality, race_trace, sprints, stints, titles
from pitwall.plans import sql_checks as sc
from rows import bag, diff, duck_rows, spark_rows

TABLES = ["circuits", "races", "constructors", "drivers", "results", "qualifying", "pit_stops", "lap_times", "sprints"]

PAIRS = {
    "driver_standings": (jobs.driver_standings, sc.DRIVER_STANDINGS_SQL),
    "driver_standings_batch": (jobs.driver_standings_batch, sc.DRIVER_STANDINGS_BATCH_SQL),
    "constructor_standings": (jobs.constructor_standings, sc.CONSTRUCTOR_STANDINGS_SQL),
    "dominant_teams": (jobs.dominant_teams, sc.DOMINANT_TEAMS_SQL),
    "dominant_drivers_period": (jobs.dominant_drivers_period, sc.DOMINANT_DRIVERS_PERIOD_SQL),
    "driver_leaderboard": (jobs.driver_leaderboard, sc.DRIVER_LEADERBOARD_SQL),
    "top_teams_by_year": (jobs.top_teams_by_year, sc.TOP_TEAMS_BY_YEAR_SQL),
    "top_drivers_by_year": (jobs.top_drivers_by_year, sc.TOP_DRIVERS_BY_YEAR_SQL),
    "season_summary": (jobs.season_summary, sc.SEASON_SUMMARY_SQL),
    "season_comparison": (jobs.season_comparison, sc.SEASON_COMPARISON_SQL),
    "driver_age_rank": (jobs.driver_age_rank, sc.DRIVER_AGE_RANK_SQL),
    "nationality_summary": (jobs.nationality_summary, sc.NATIONALITY_SUMMARY_SQL),
    "driver_name_parts": (jobs.driver_name_parts, sc.DRIVER_NAME_PARTS_SQL),
    "driver_date_functions": (jobs.driver_date_functions, sc.DRIVER_DATE_FUNCTIONS_SQL),
    "race_results_counts": (jobs.race_results_counts, sc.RACE_RESULTS_COUNTS_SQL),
    "season_circuits_full": (jobs.season_circuits_full, sc.SEASON_CIRCUITS_FULL_SQL),
    "season_circuits_anti": (jobs.season_circuits_anti, sc.SEASON_CIRCUITS_ANTI_SQL),
    "races_date_window": (jobs.races_date_window, sc.RACES_DATE_WINDOW_SQL),
    "lap_time_stats": (jobs.lap_time_stats, sc.LAP_TIME_STATS_SQL),
    "lap_position_changes": (jobs.lap_position_changes, sc.LAP_POSITION_CHANGES_SQL),
    "pit_stop_summary": (jobs.pit_stop_summary, sc.PIT_STOP_SUMMARY_SQL),
    "qualifying_gaps": (jobs.qualifying_gaps, sc.QUALIFYING_GAPS_SQL),
    "grid_vs_finish": (jobs.grid_vs_finish, sc.GRID_VS_FINISH_SQL),
    "championship_progression": (jobs.championship_progression, sc.CHAMPIONSHIP_PROGRESSION_SQL),
    "circuit_lap_records": (jobs.circuit_lap_records, sc.CIRCUIT_LAP_RECORDS_SQL),
    "teammate_head_to_head": (jobs.teammate_head_to_head, sc.TEAMMATE_HEAD_TO_HEAD_SQL),
    "validate_fact_rows": (jobs.validate_fact_rows, sc.VALIDATE_FACT_ROWS_SQL),
    "late_arrivals": (jobs.late_arrivals, sc.LATE_ARRIVALS_SQL),
    "drop_merge_counts": (jobs.drop_merge_counts, sc.DROP_MERGE_COUNTS_SQL),
    "merge_driver_snapshots": (jobs.merge_driver_snapshots, sc.MERGE_DRIVER_SNAPSHOTS_SQL),
    "merge_mapped_columns": (jobs.merge_mapped_columns, sc.MERGE_MAPPED_COLUMNS_SQL),
    "update_points_where": (jobs.update_points_where, sc.UPDATE_POINTS_WHERE_SQL),
    "delete_results_where": (jobs.delete_results_where, sc.DELETE_RESULTS_WHERE_SQL),
    "history_record": (jobs.history_record, sc.HISTORY_RECORD_SQL),
    "history_summary": (jobs.history_summary, sc.HISTORY_SUMMARY_SQL),
    "as_of_version": (jobs.as_of_version, sc.AS_OF_VERSION_SQL),
    "load_backfill": (jobs.load_backfill, sc.LOAD_BACKFILL_SQL),
    "load_cutover": (jobs.load_cutover, sc.LOAD_CUTOVER_SQL),
    "pit_lane_time_loss": (jobs.pit_lane_time_loss, sc.PIT_LANE_TIME_LOSS_SQL),
    "result_corrections": (jobs.result_corrections, sc.RESULT_CORRECTIONS_SQL),
    "merge_driver_batches": (jobs.merge_driver_batches, driver_batches.MERGED_GENERATIONS_SQL),
    "stint_pace": (jobs.stint_pace, stints.STINT_PACE_SQL),
    "lap_count_audit": (jobs.lap_count_audit, quality.LAP_VERDICTS_SQL),
    "sprint_results": (jobs.sprint_results, sprints.SPRINT_RESULTS_SQL),
    "championship_tables": (jobs.championship_tables, titles.CHAMPIONSHIP_TABLES_SQL),
    "title_decided": (jobs.title_decided, titles.TITLE_DECIDED_SQL),
    "points_scale_effect": (jobs.points_scale_effect, titles.POINTS_SCALE_EFFECT_SQL),
    "race_gaps": (jobs.race_gaps, race_trace.RACE_GAPS_SQL),
    "undercut_success": (jobs.undercut_success, race_trace.UNDERCUT_SUCCESS_SQL),
}

FOLDERS = ["sf0.001", "odd"]


def _con(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.fixture(scope="module", params=FOLDERS)
def landing(request, data_dir):
    folder = data_dir / request.param
    if not folder.exists():
        pytest.skip(f"no {request.param} tables")
    return str(folder)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, landing, name):
    job, sql = PAIRS[name]
    df = job(spark, landing)
    cols, rows = duck_rows(_con(landing), sql)
    assert list(df.columns) == list(cols)
    a, b = bag(spark_rows(df)), bag(rows)
    assert a == b, diff(a, b)
