"""Independent SQL statements of what the jobs compute, for cross-checking in DuckDB.

Each constant is a complete query over the raw landing tables registered as
views under their dataset names (``circuits``, ``races``, …, ``lap_times``).
It restates a job's result from its definition, without sharing code with
the Spark implementation, so that tests can compare the two row for row.
Types are cast to the Spark result types (DuckDB gives ``BIGINT`` ranks and
``HUGEINT`` integer sums).  Clock columns are left out of the jobs that have
them, so those jobs have no statement here.
"""

from __future__ import annotations

# Shared building blocks: the stored facts after all drops and the latest
# processed dimension snapshots.
PRELUDE = r"""
WITH
res_drop AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
),
res AS (
  SELECT * FROM res_drop
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
),
laps AS (
  SELECT * FROM lap_times
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
),
stops AS (
  SELECT * FROM pit_stops
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1
),
quali AS (
  SELECT * FROM qualifying
  QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1
),
lraces AS (
  SELECT raceId AS race_id, year AS race_year, round,
         TRY_CAST(regexp_replace(circuitId, '^\s+|\s+$', '', 'g') AS BIGINT) AS circuit_id,
         name,
         try_strptime(CAST(date AS VARCHAR) || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp
  FROM races WHERE file_date = (SELECT max(file_date) FROM races)
),
lcircuits AS (
  SELECT circuitId AS circuit_id, name, location, country
  FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)
),
ldrivers AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
         name.forename || ' ' || name.surname AS name, dob, nationality
  FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)
),
lcons AS (
  SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality
  FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)
),
rr AS (
  SELECT r.raceId AS race_id, ra.race_year, ra.name AS race_name, ra.race_timestamp AS race_date,
         c.location AS circuit_location, d.name AS driver_name, d.number AS driver_number,
         d.nationality AS driver_nationality, k.name AS team, r.grid, r.fastestLap AS fastest_lap,
         r.time AS race_time, r.points, r.position, r.file_date
  FROM res r
  JOIN lraces ra ON r.raceId = ra.race_id
  JOIN lcircuits c ON ra.circuit_id = c.circuit_id
  JOIN ldrivers d ON r.driverId = d.driver_id
  JOIN lcons k ON r.constructorId = k.constructor_id
),
scored AS (
  SELECT ra.race_year, k.name AS team_name, r.driverId AS driver_id, d.name AS driver_name,
         r.raceId AS race_id, r.position, CAST(trunc(r.points) AS INTEGER) AS points,
         11 - r.position AS calculated_points, r.file_date
  FROM res_drop r
  JOIN lraces ra ON r.raceId = ra.race_id
  JOIN ldrivers d ON r.driverId = d.driver_id
  JOIN lcons k ON r.constructorId = k.constructor_id
  WHERE r.position <= 10
),
calc_first AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) = 1
),
calc_last AS (
  SELECT driver_id, race_id, position, points, calculated_points FROM scored
  QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) = 1
),
calc AS (
  SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id,
         l.position, l.points, l.calculated_points
  FROM calc_first f JOIN calc_last l USING (driver_id, race_id)
),
dstand AS (
  SELECT race_year, driver_name, driver_nationality,
         sum(CAST(points AS DOUBLE)) AS total_points,
         count(CASE WHEN position = 1 THEN 1 END) AS wins,
         CAST(rank() OVER (PARTITION BY race_year
              ORDER BY sum(CAST(points AS DOUBLE)) DESC NULLS LAST,
                       count(CASE WHEN position = 1 THEN 1 END) DESC) AS INTEGER) AS driver_rank
  FROM rr GROUP BY race_year, driver_name, driver_nationality
)
"""

DRIVER_STANDINGS_SQL = PRELUDE + "SELECT * FROM dstand"

CONSTRUCTOR_STANDINGS_SQL = PRELUDE + """
SELECT race_year, team, sum(CAST(points AS DOUBLE)) AS total_points,
       count(CASE WHEN position = 1 THEN 1 END) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
            ORDER BY sum(CAST(points AS DOUBLE)) DESC NULLS LAST,
                     count(CASE WHEN position = 1 THEN 1 END) DESC) AS INTEGER) AS constructor_rank
FROM rr GROUP BY race_year, team
"""

DRIVER_STANDINGS_BATCH_SQL = PRELUDE + """,
rr_drop AS (
  SELECT ra.race_year, d.name AS driver_name, d.nationality AS driver_nationality,
         r.points, r.position, r.file_date
  FROM res_drop r
  JOIN lraces ra ON r.raceId = ra.race_id
  JOIN lcircuits c ON ra.circuit_id = c.circuit_id
  JOIN ldrivers d ON r.driverId = d.driver_id
  JOIN lcons k ON r.constructorId = k.constructor_id
),
per_drop AS (
  SELECT file_date, race_year, driver_name, driver_nationality,
         sum(CAST(points AS DOUBLE)) AS total_points,
         count(CASE WHEN position = 1 THEN 1 END) AS wins,
         CAST(rank() OVER (PARTITION BY file_date, race_year
              ORDER BY sum(CAST(points AS DOUBLE)) DESC NULLS LAST,
                       count(CASE WHEN position = 1 THEN 1 END) DESC) AS INTEGER) AS driver_rank
  FROM rr_drop GROUP BY file_date, race_year, driver_name, driver_nationality
)
SELECT race_year, driver_name, driver_nationality, total_points, wins, driver_rank
FROM per_drop
QUALIFY row_number() OVER (PARTITION BY race_year, driver_name, driver_nationality
                           ORDER BY file_date DESC) = 1
"""


def _dominance(name: str, min_count: int, years: tuple[int, int] | None = None) -> str:
    where = f"WHERE race_year BETWEEN {years[0]} AND {years[1]}" if years else ""
    return f"""
SELECT {name}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc {where}
GROUP BY {name}
HAVING count(*) > {min_count}
"""


DOMINANT_TEAMS_SQL = PRELUDE + _dominance("team_name", 100)
DOMINANT_TEAMS_PERIOD_SQL = PRELUDE + _dominance("team_name", 100, (2011, 2020))
DOMINANT_DRIVERS_SQL = PRELUDE + _dominance("driver_name", 50)
DOMINANT_DRIVERS_PERIOD_SQL = PRELUDE + _dominance("driver_name", 50, (2011, 2020))


def _leaderboard(name: str, min_count: int, rank_name: str) -> str:
    return f"""
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS {rank_name}
FROM ({_dominance(name, min_count)}) g
"""


DRIVER_LEADERBOARD_SQL = PRELUDE + _leaderboard("driver_name", 50, "driver_rank")
TEAM_LEADERBOARD_SQL = PRELUDE + _leaderboard("team_name", 100, "team_rank")


def _top_by_year(name: str, k: int, min_count: int) -> str:
    return f"""
SELECT race_year, {name}, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM calc
WHERE EXISTS (
  SELECT 1 FROM ({_leaderboard(name, min_count, "rk")}) lb WHERE rk <= {k} AND lb.{name} IS NOT DISTINCT FROM calc.{name}
)
GROUP BY race_year, {name}
"""


TOP_DRIVERS_BY_YEAR_SQL = PRELUDE + _top_by_year("driver_name", 10, 50)
TOP_TEAMS_BY_YEAR_SQL = PRELUDE + _top_by_year("team_name", 5, 100)

SEASON_SUMMARY_SQL = PRELUDE + """
SELECT race_year, driver_name, sum(CAST(points AS DOUBLE)) AS total_points,
       count(DISTINCT race_name) AS number_of_races,
       CAST(rank() OVER (PARTITION BY race_year
            ORDER BY sum(CAST(points AS DOUBLE)) DESC NULLS LAST) AS INTEGER) AS driver_rank
FROM rr WHERE race_year IN (2019, 2020)
GROUP BY race_year, driver_name
"""

SEASON_COMPARISON_SQL = PRELUDE + """
SELECT coalesce(a.driver_name, b.driver_name) AS driver_name,
       a.total_points AS points_a, a.driver_rank AS rank_a,
       b.total_points AS points_b, b.driver_rank AS rank_b,
       CASE WHEN a.driver_rank IS NOT NULL AND b.driver_rank IS NOT NULL THEN 'stayed'
            WHEN a.driver_rank IS NOT NULL THEN 'left' ELSE 'joined' END AS status
FROM (SELECT * FROM dstand WHERE race_year = 2019) a
FULL OUTER JOIN (SELECT * FROM dstand WHERE race_year = 2020) b
  ON a.driver_name = b.driver_name
"""

DRIVER_AGE_RANK_SQL = PRELUDE + """
SELECT driver_id, name AS driver_name, nationality, dob,
       CAST(rank() OVER (PARTITION BY nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_rank
FROM ldrivers
"""

NATIONALITY_SUMMARY_SQL = PRELUDE + """
SELECT nationality, count(*) AS driver_count, max(dob) AS latest_dob
FROM ldrivers GROUP BY nationality HAVING count(*) > 10
"""

DRIVER_NAME_PARTS_SQL = PRELUDE + """
SELECT driver_id, name, string_split(name, ' ')[1] AS first_word,
       string_split(name, ' ')[2] AS second_word
FROM ldrivers
"""

DRIVER_DATE_FUNCTIONS_SQL = PRELUDE + """
SELECT driver_id, dob, strftime(dob, '%d-%m-%Y') AS dob_text,
       CAST(dob + INTERVAL 10000 DAY AS DATE) AS dob_plus_10000
FROM ldrivers
"""

RESULTS_IN_YEARS_SQL = PRELUDE + """
SELECT race_year, race_name, driver_name, team, points, position
FROM rr WHERE race_year IN (2019, 2020)
"""

RACE_RESULTS_COUNTS_SQL = PRELUDE + """,
pick AS (
  SELECT driver_name FROM rr WHERE driver_name IS NOT NULL
  GROUP BY driver_name ORDER BY count(*) DESC, driver_name COLLATE "C" ASC LIMIT 1
)
SELECT count(*) AS row_count, count(position) AS positioned,
       count(DISTINCT race_name) AS distinct_races,
       sum(CAST(points AS DOUBLE)) AS total_points,
       sum(CASE WHEN driver_name = (SELECT driver_name FROM pick) THEN CAST(points AS DOUBLE) END)
         AS driver_points,
       count(DISTINCT CASE WHEN driver_name = (SELECT driver_name FROM pick) THEN race_name END)
         AS driver_races
FROM rr
"""

_SIDES = """,
lside AS (SELECT circuit_id, name AS circuit_name, location, country FROM lcircuits WHERE circuit_id < 70),
rside AS (SELECT circuit_id, race_id, name AS race_name, round FROM lraces WHERE race_year = 2019)
"""


def _season_join(kind: str) -> str:
    return PRELUDE + _SIDES + f"""
SELECT l.circuit_name, l.location, l.country, r.race_name, r.round
FROM lside l {kind} JOIN rside r ON l.circuit_id = r.circuit_id
"""


SEASON_CIRCUITS_INNER_SQL = _season_join("INNER")
SEASON_CIRCUITS_LEFT_SQL = _season_join("LEFT")
SEASON_CIRCUITS_RIGHT_SQL = _season_join("RIGHT")
SEASON_CIRCUITS_FULL_SQL = _season_join("FULL OUTER")
SEASON_CIRCUITS_SEMI_SQL = PRELUDE + _SIDES + """
SELECT circuit_id, circuit_name, location, country FROM lside l
WHERE EXISTS (SELECT 1 FROM rside r WHERE r.circuit_id = l.circuit_id)
"""
SEASON_CIRCUITS_ANTI_SQL = PRELUDE + _SIDES + """
SELECT circuit_id, circuit_name, location, country FROM lside l
WHERE NOT EXISTS (SELECT 1 FROM rside r WHERE r.circuit_id = l.circuit_id)
"""

SEASON_RACES_FILTER_SQL = PRELUDE + """
SELECT race_id, race_year, round, name, race_timestamp FROM lraces
WHERE race_year = 2019 AND round <= 5
"""

RACES_DATE_WINDOW_SQL = PRELUDE + """
SELECT race_id, race_year, round, name, race_timestamp FROM lraces
WHERE (race_year = 2020 AND round <= 5) OR CAST(race_timestamp AS DATE) >= DATE '2024-06-01'
"""

PARAMETERIZED_RACE_QUERY_SQL = PRELUDE + """
SELECT race_id, race_year, round, name FROM lraces WHERE race_year = 2019
"""

LAP_TIME_STATS_SQL = PRELUDE + """
SELECT raceId AS race_id, driverId AS driver_id, count(milliseconds) AS laps,
       min(milliseconds) AS fastest_ms, avg(milliseconds) AS mean_ms,
       CAST(median(milliseconds) AS DOUBLE) AS median_ms,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM laps GROUP BY raceId, driverId
"""

LAP_POSITION_CHANGES_SQL = PRELUDE + """,
steps AS (
  SELECT raceId, driverId,
         CASE WHEN lag(lap) OVER w = lap - 1 AND lag(position) OVER w IS NOT NULL
                   AND position IS NOT NULL
              THEN lag(position) OVER w - position END AS delta
  FROM laps WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap)
)
SELECT raceId AS race_id, driverId AS driver_id, count(delta) AS pairs,
       CAST(coalesce(sum(CASE WHEN delta > 0 THEN delta END), 0) AS BIGINT) AS gains,
       CAST(coalesce(sum(CASE WHEN delta < 0 THEN -delta END), 0) AS BIGINT) AS losses
FROM steps GROUP BY raceId, driverId
"""

STOP_MS = r"""coalesce(CAST(milliseconds AS BIGINT),
  CASE WHEN regexp_matches(duration, '^(?:(\d+):)?(\d+\.\d{1,3})$')
       THEN CAST(coalesce(nullif(regexp_extract(duration, '^(?:(\d+):)?(\d+\.\d{1,3})$', 1), ''), '0') AS BIGINT) * 60000
            + CAST(CAST(regexp_extract(duration, '^(?:(\d+):)?(\d+\.\d{1,3})$', 2) AS DECIMAL(20,3)) * 1000 AS BIGINT)
  END)"""

PIT_STOP_SUMMARY_SQL = PRELUDE + f"""
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops,
       CAST(sum({STOP_MS}) AS BIGINT) AS total_ms, CAST(max({STOP_MS}) AS BIGINT) AS longest_ms,
       min(lap) AS first_lap
FROM stops GROUP BY raceId, driverId
"""


def _q_ms(col: str) -> str:
    pat = r"'^(\d+):([0-5]?\d\.\d{1,3})$'"
    return (
        f"CASE WHEN regexp_matches({col}, {pat}) THEN "
        f"CAST(regexp_extract({col}, {pat}, 1) AS BIGINT) * 60000 + "
        f"CAST(CAST(regexp_extract({col}, {pat}, 2) AS DECIMAL(20,3)) * 1000 AS BIGINT) END"
    )


QUALIFYING_GAPS_SQL = PRELUDE + f""",
best AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         least({_q_ms('q1')}, {_q_ms('q2')}, {_q_ms('q3')}) AS best_ms
  FROM quali
)
SELECT qualify_id, race_id, driver_id, best_ms,
       best_ms - min(best_ms) OVER (PARTITION BY race_id) AS gap_ms,
       CASE WHEN best_ms IS NOT NULL THEN
         CAST(rank() OVER (PARTITION BY race_id ORDER BY best_ms ASC NULLS LAST) AS INTEGER) END AS time_rank
FROM best
"""

GRID_VS_FINISH_SQL = PRELUDE + """,
r AS (SELECT *, count(*) OVER (PARTITION BY raceId) AS field FROM res WHERE driverId IS NOT NULL)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       CAST(CASE WHEN grid > 0 THEN grid ELSE field END AS INTEGER) AS start_position,
       positionOrder AS position_order,
       CAST(CASE WHEN grid > 0 THEN grid ELSE field END - positionOrder AS INTEGER) AS gained
FROM r
"""

DRIVER_CAREER_SUMMARY_SQL = PRELUDE + """
SELECT r.driverId AS driver_id, count(*) AS starts,
       count(CASE WHEN position = 1 THEN 1 END) AS wins,
       count(CASE WHEN position <= 3 THEN 1 END) AS podiums,
       count(CASE WHEN grid = 1 THEN 1 END) AS poles,
       sum(CAST(points AS DOUBLE)) AS points,
       min(ra.race_year) AS first_season, max(ra.race_year) AS last_season
FROM res r JOIN lraces ra ON r.raceId = ra.race_id
WHERE r.driverId IS NOT NULL
GROUP BY r.driverId
"""

CHAMPIONSHIP_PROGRESSION_SQL = PRELUDE + """,
r AS (
  SELECT ra.race_year, ra.round, r.raceId AS race_id, r.driverId AS driver_id, r.points
  FROM res r JOIN lraces ra ON r.raceId = ra.race_id WHERE r.driverId IS NOT NULL
),
per_race AS (
  SELECT race_year, round, race_id, driver_id, sum(CAST(points AS DOUBLE)) AS race_points
  FROM r GROUP BY ALL
),
running AS (
  SELECT race_id, driver_id, race_year, round,
         sum(race_points) OVER (PARTITION BY race_year, driver_id
                                ORDER BY round ASC NULLS FIRST, race_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
  FROM per_race
)
SELECT x.race_year, x.round, x.race_id, x.driver_id, x.cumulative_points
FROM r JOIN running x USING (race_id, driver_id)
"""

CIRCUIT_LAP_RECORDS_SQL = PRELUDE + """
SELECT ra.circuit_id, l.milliseconds AS record_ms, l.driverId AS driver_id, l.raceId AS race_id, l.lap
FROM laps l JOIN lraces ra ON l.raceId = ra.race_id
WHERE l.milliseconds IS NOT NULL AND ra.circuit_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ra.circuit_id
                           ORDER BY l.milliseconds, l.raceId, l.driverId, l.lap) = 1
"""

CONSTRUCTOR_RELIABILITY_SQL = PRELUDE + """
SELECT ra.race_year, r.constructorId AS constructor_id, count(*) AS starts,
       count(r.position) AS finishes, 1 - count(r.position) / count(*) AS dnf_rate
FROM res r JOIN lraces ra ON r.raceId = ra.race_id
GROUP BY ra.race_year, r.constructorId
"""

TEAMMATE_HEAD_TO_HEAD_SQL = PRELUDE + """,
r AS (
  SELECT ra.race_year, r.raceId AS race_id, r.constructorId AS constructor_id,
         r.driverId AS driver_id, r.positionOrder AS position_order
  FROM res r JOIN lraces ra ON r.raceId = ra.race_id WHERE r.driverId IS NOT NULL
),
per_race AS (
  SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, a.race_id,
         max(CASE WHEN a.position_order < b.position_order THEN 1 ELSE 0 END) AS a_won,
         max(CASE WHEN b.position_order < a.position_order THEN 1 ELSE 0 END) AS b_won
  FROM r a JOIN r b
    ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
  GROUP BY ALL
)
SELECT race_year, constructor_id, driver_a, driver_b, count(*) AS races,
       CAST(sum(a_won) AS BIGINT) AS a_ahead, CAST(sum(b_won) AS BIGINT) AS b_ahead
FROM per_race GROUP BY race_year, constructor_id, driver_a, driver_b
"""

LOAD_CUTOVER_SQL = """
WITH first_drop AS (
  SELECT min(file_date) AS d FROM (
    SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
    UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers)
)
SELECT 'circuits' AS table_name, count(*) AS row_count FROM circuits WHERE file_date = (SELECT d FROM first_drop)
UNION ALL SELECT 'races', count(*) FROM races WHERE file_date = (SELECT d FROM first_drop)
UNION ALL SELECT 'constructors', count(*) FROM constructors WHERE file_date = (SELECT d FROM first_drop)
UNION ALL SELECT 'drivers', count(*) FROM drivers WHERE file_date = (SELECT d FROM first_drop)
"""

LOAD_BACKFILL_SQL = PRELUDE + """
SELECT 'results' AS table_name, count(*) AS row_count FROM res
UNION ALL SELECT 'pit_stops', count(*) FROM stops
UNION ALL SELECT 'lap_times', count(*) FROM laps
UNION ALL SELECT 'qualifying', count(*) FROM quali
"""

_FACT_COLUMNS = {
    "results": (
        "resultId, raceId, driverId, constructorId, number, grid, position, positionText, "
        "positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime, "
        "fastestLapSpeed, statusId, file_date"
    ),
    "qualifying": "qualifyId, raceId, driverId, constructorId, number, position, q1, q2, q3, file_date",
    "pit_stops": "raceId, driverId, stop, lap, time, duration, milliseconds, file_date",
    "lap_times": "raceId, driverId, lap, position, time, milliseconds, file_date",
}
_FACT_KEYS = {
    "results": ("resultId", "raceId", "driverId"),
    "qualifying": ("qualifyId", "raceId", "driverId"),
    "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
}


def _rejects(name: str) -> str:
    null_key = " OR ".join(f"{k} IS NULL" for k in _FACT_KEYS[name])
    return f"""
SELECT '{name}' AS table_name, file_date,
  CASE WHEN {null_key} THEN 'null_key'
       WHEN NOT EXISTS (SELECT 1 FROM races x WHERE x.raceId = f.raceId) THEN 'unknown_race'
       WHEN NOT EXISTS (SELECT 1 FROM drivers x WHERE x.driverId = f.driverId) THEN 'unknown_driver'
       WHEN row_number() OVER (PARTITION BY {_FACT_COLUMNS[name]}) > 1 THEN 'repeated_row'
  END AS reason
FROM {name} f
"""


VALIDATE_FACT_ROWS_SQL = (
    "SELECT table_name, file_date, reason, count(*) AS row_count FROM ("
    + " UNION ALL ".join(_rejects(n) for n in ("results", "qualifying", "pit_stops", "lap_times"))
    + ") WHERE reason IS NOT NULL GROUP BY table_name, file_date, reason"
)


def _late(name: str) -> str:
    return f"""
SELECT '{name}' AS table_name, file_date, count(*) AS late_rows, count(DISTINCT raceId) AS late_races
FROM (SELECT DISTINCT * FROM {name}) r
WHERE file_date > (SELECT min(file_date) FROM {name} x WHERE x.raceId = r.raceId)
GROUP BY file_date
"""


LATE_ARRIVALS_SQL = " UNION ALL ".join(
    _late(n) for n in ("results", "qualifying", "pit_stops", "lap_times")
)

DROP_MERGE_COUNTS_SQL = """
WITH d AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
),
m AS (SELECT file_date, file_date = min(file_date) OVER (PARTITION BY resultId, raceId) AS is_new FROM d)
SELECT file_date, count(*) AS source_rows, count(CASE WHEN is_new THEN 1 END) AS inserted,
       count(CASE WHEN NOT is_new THEN 1 END) AS replaced
FROM m GROUP BY file_date
"""

MERGE_DRIVER_SNAPSHOTS_SQL = """
WITH s AS (
  SELECT driverId AS driver_id, dob, name.forename AS forename, name.surname AS surname, file_date,
         min(file_date) OVER (PARTITION BY driverId) AS first_date,
         count(*) OVER (PARTITION BY driverId) AS n
  FROM drivers
)
SELECT driver_id, dob, forename, surname, CAST(first_date AS DATE) AS created_date,
       CASE WHEN n > 1 THEN CAST(file_date AS DATE) END AS updated_date
FROM s
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY file_date DESC) = 1
"""

MERGE_MAPPED_COLUMNS_SQL = """
WITH t AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, name.forename || ' ' || name.surname AS name,
         number, nationality
  FROM drivers WHERE file_date = (SELECT min(file_date) FROM drivers)
),
s AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, number, nationality
  FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)
)
SELECT coalesce(t.driver_id, s.driver_id) AS driver_id,
       CASE WHEN t.driver_id IS NOT NULL THEN t.driver_ref ELSE s.driver_ref END AS driver_ref,
       t.name AS name,
       CASE WHEN t.driver_id IS NOT NULL AND s.driver_id IS NOT NULL THEN s.number
            WHEN t.driver_id IS NOT NULL THEN t.number END AS number,
       CASE WHEN t.driver_id IS NOT NULL AND s.driver_id IS NOT NULL THEN s.nationality
            WHEN t.driver_id IS NOT NULL THEN t.nationality END AS nationality
FROM t FULL OUTER JOIN s ON t.driver_id = s.driver_id
"""

UPDATE_POINTS_WHERE_SQL = PRELUDE + """
SELECT resultId AS result_id, raceId AS race_id, position,
       CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points
FROM res
"""

DELETE_RESULTS_WHERE_SQL = PRELUDE + """
SELECT resultId AS result_id, raceId AS race_id, position, points
FROM res WHERE NOT coalesce(position > 10, false)
"""

# Change history by comparing each constructors snapshot with the one before it.
_HISTORY = """
WITH dates AS (
  SELECT snap, row_number() OVER (ORDER BY snap) AS idx, count(*) OVER () AS last_idx
  FROM (SELECT DISTINCT file_date AS snap FROM constructors)
),
s AS (
  SELECT c.constructorId AS id, c.constructorRef AS ref, c.name, c.nationality, d.idx, d.last_idx
  FROM constructors c JOIN dates d ON c.file_date = d.snap
),
o AS (SELECT id, ref, name, nationality, idx + 1 AS idx, last_idx FROM s),
pairs AS (
  SELECT coalesce(n.id, o.id) AS constructor_id,
         CASE WHEN n.id IS NULL THEN o.ref ELSE n.ref END AS constructor_ref,
         CASE WHEN n.id IS NULL THEN o.name ELSE n.name END AS name,
         CASE WHEN n.id IS NULL THEN o.nationality ELSE n.nationality END AS nationality,
         coalesce(n.idx, o.idx) AS at_idx, coalesce(n.last_idx, o.last_idx) AS last_idx,
         CASE WHEN o.id IS NULL THEN 'insert'
              WHEN n.id IS NULL THEN 'delete'
              WHEN o.ref IS DISTINCT FROM n.ref OR o.name IS DISTINCT FROM n.name
                   OR o.nationality IS DISTINCT FROM n.nationality THEN 'update'
         END AS operation
  FROM s n FULL OUTER JOIN o ON n.id = o.id AND n.idx = o.idx
),
chg AS (SELECT * FROM pairs WHERE operation IS NOT NULL AND at_idx <= last_idx),
ver AS (
  SELECT at_idx, CAST(row_number() OVER (ORDER BY at_idx) - 1 AS INTEGER) AS version
  FROM (SELECT DISTINCT at_idx FROM chg)
),
hist AS (
  SELECT c.constructor_id, c.constructor_ref, c.name, c.nationality, v.version,
         CAST(d.snap AS DATE) AS changed_at, c.operation
  FROM chg c JOIN ver v USING (at_idx) JOIN dates d ON d.idx = c.at_idx
)
"""

HISTORY_RECORD_SQL = _HISTORY + "SELECT * FROM hist"

HISTORY_SUMMARY_SQL = _HISTORY + """
SELECT version, changed_at, count(CASE WHEN operation = 'insert' THEN 1 END) AS inserted,
       count(CASE WHEN operation = 'update' THEN 1 END) AS updated,
       count(CASE WHEN operation = 'delete' THEN 1 END) AS deleted
FROM hist GROUP BY version, changed_at
"""


def _as_of(condition: str) -> str:
    return _HISTORY + f"""
SELECT constructor_id, constructor_ref, name, nationality FROM (
  SELECT * FROM hist WHERE {condition}
  QUALIFY row_number() OVER (PARTITION BY constructor_id ORDER BY version DESC) = 1
) WHERE operation <> 'delete'
"""


AS_OF_VERSION_SQL = _as_of("version <= 1")
AS_OF_TIMESTAMP_SQL = _as_of("changed_at <= DATE '2024-06-30'")

INSERT_BY_NAME_SQL = PRELUDE + """
SELECT team, race_year, sum(CAST(points AS DOUBLE)) AS total_points
FROM rr WHERE race_year = 2020 GROUP BY race_year, team
"""

REGISTER_EXTERNAL_TABLE_SQL = PRELUDE + """
SELECT race_id, race_year, race_name, driver_name, team, points, position
FROM rr WHERE race_year = 2020
"""

PIT_LANE_TIME_LOSS_SQL = PRELUDE + """,
timed AS (SELECT * FROM laps WHERE milliseconds IS NOT NULL),
med AS (SELECT raceId, driverId, CAST(median(milliseconds) AS DOUBLE) AS median_lap_ms FROM timed GROUP BY ALL)
SELECT s.raceId AS race_id, s.driverId AS driver_id, s.stop, s.lap,
       i.milliseconds AS in_lap_ms, o.milliseconds AS out_lap_ms,
       m.median_lap_ms,
       i.milliseconds + o.milliseconds - 2 * m.median_lap_ms AS loss_ms
FROM stops s
LEFT JOIN timed i ON i.raceId = s.raceId AND i.driverId = s.driverId AND i.lap = s.lap
LEFT JOIN timed o ON o.raceId = s.raceId AND o.driverId = s.driverId AND o.lap = s.lap + 1
LEFT JOIN med m ON m.raceId = s.raceId AND m.driverId = s.driverId
"""

RESULT_CORRECTIONS_SQL = PRELUDE + """,
firsts AS (
  SELECT * FROM res_drop
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date) = 1
),
lasts AS (
  SELECT * FROM res_drop
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
)
SELECT f.resultId AS result_id, f.raceId AS race_id, f.file_date AS first_drop, l.file_date AS last_drop,
       f.points AS points_before, l.points AS points_after,
       f.positionText AS position_text_before, l.positionText AS position_text_after,
       f.position AS position_before, l.position AS position_after
FROM firsts f JOIN lasts l USING (resultId, raceId)
WHERE EXISTS (
  SELECT 1 FROM res_drop d WHERE d.resultId = f.resultId AND d.raceId = f.raceId
    AND (d.points IS DISTINCT FROM f.points OR d.positionText IS DISTINCT FROM f.positionText
         OR d.position IS DISTINCT FROM f.position)
)
"""
