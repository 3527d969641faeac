"""Championships: season tables by id, when titles were decided, and what the points scale does to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _entrants(rows: DataFrame, kind: str, entrant: str) -> DataFrame:
    """Every row twice: once for its driver and once for its constructor, as ``kind`` and ``entrant``."""
    both = [F.struct(F.lit(name).alias(kind), F.col(f"{name}_id").alias(entrant)) for name in ("driver", "constructor")]
    return rows.withColumn("who", F.explode(F.array(*both))).select("*", "who.*").drop("who", "driver_id", "constructor_id")


def _of_known_seasons(rows: DataFrame, races: DataFrame) -> DataFrame:
    return rows.join(races.where("race_year IS NOT NULL").select("race_id", "race_year", "round"), "race_id")


def championship_tables(results: DataFrame, sprints: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Per season the standings of drivers and of constructors, with the points of races and sprints.

    Entrants are told apart by id, so namesakes have rows of their own; one
    that no snapshot lists has a null name.  Standing goes by points, then by
    race wins; ties share a place.
    """
    entry = ["race_id", "driver_id", "constructor_id"]
    points, none = F.col("points").cast("double"), F.lit(None).cast("double")
    scored = results.select(*entry, points.alias("race"), none.alias("sprint"), (F.col("position") == 1).alias("won")).unionByName(
        sprints.select(*entry, none.alias("race"), points.alias("sprint"), F.lit(False).alias("won"))
    )
    totals = (
        _entrants(_of_known_seasons(scored, races), "entrant", "entrant_id")
        .where("entrant_id IS NOT NULL")
        .groupBy("race_year", "entrant", "entrant_id")
        .agg(
            F.coalesce(F.sum("race"), F.lit(0.0)).alias("race_points"),
            F.coalesce(F.sum("sprint"), F.lit(0.0)).alias("sprint_points"),
            F.count_if("won").alias("wins"),
        )
        .withColumn("total_points", F.col("race_points") + F.col("sprint_points"))
    )
    names = drivers.select(F.lit("driver").alias("entrant"), F.col("driver_id").alias("entrant_id"), F.col("name").alias("entrant_name")).unionByName(
        constructors.select(F.lit("constructor").alias("entrant"), F.col("constructor_id").alias("entrant_id"), F.col("name").alias("entrant_name"))
    )
    order = Window.partitionBy("race_year", "entrant").orderBy(F.desc("total_points"), F.desc("wins"))
    return (
        totals.join(names, ["entrant", "entrant_id"], "left")
        .withColumn("standing", F.rank().over(order))
        .select("race_year", "entrant", "entrant_id", "entrant_name", "race_points", "sprint_points", "total_points", "wins", "standing")
    )


def _leaders(totals: DataFrame, stages: DataFrame, title: list[str]) -> DataFrame:
    """The entrant with the highest ``total`` after each race, and the ``next`` best total.

    ``totals`` hold from race ``nth`` to race ``until``.  Such a span is cut into
    blocks of 1, 2, 4, ... races that start at multiples of their length, a few
    however long it is.  The best two of a block stand for all that it holds
    when a race looks up the blocks around it.
    """
    levels = "explode(sequence(0, length(bin({})) - 1))"
    size = F.expr("shiftleft(1L, level)")
    blocks = (
        totals.withColumn("level", F.expr(levels.format("until - nth + 1")))
        .withColumns({"first": F.ceil(F.col("nth") / size), "end": F.floor((F.col("until") + 1) / size)})
        .where("first < end")
        # What two neighbours cover together is left to the next level.
        .withColumn("block", F.explode(F.array(F.when(F.col("first") % 2 == 1, F.col("first")), F.when(F.col("end") % 2 == 1, F.col("end") - 1))))
        .where("block IS NOT NULL")
        .select(*title, "level", "block", "entrant", "total")
    )
    order = [F.desc("total"), F.asc("entrant")]
    best = blocks.withColumn("place", F.row_number().over(Window.partitionBy(*title, "level", "block").orderBy(*order))).where("place <= 2")
    around = stages.withColumn("level", F.expr(levels.format("races"))).select(*title, "nth", "level", F.floor(F.col("nth") / size).alias("block"))
    after = Window.partitionBy(*title, "nth").orderBy(*order)
    return (
        around.join(best.drop("place"), [*title, "level", "block"])
        .withColumns({"place": F.row_number().over(after), "next": F.lead("total").over(after)})
        .where("place = 1")
        .select(*title, "nth", "entrant", "total", "next")
    )


def title_decided(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and title, the race after which nobody could catch the leader any more.

    That is so once the leader is ahead of everybody else by more than the
    open points: the sum of the most points that one entrant scored in each
    later race.  An entrant's total is carried to the races it missed, from
    the first of the season on.
    """
    rows = _of_known_seasons(results, races).select(
        "race_year", "race_id", "round", "driver_id", "constructor_id", F.coalesce(F.col("points").cast("double"), F.lit(0.0)).alias("points")
    )
    title = ["race_year", "title"]
    calendar = Window.partitionBy(*title).orderBy(F.asc_nulls_last("round"), "race_id")
    scored = (
        _entrants(rows, "title", "entrant")
        .groupBy(*title, "round", "race_id", "entrant")
        .agg(F.sum("points").alias("points"))
        .withColumn("nth", F.dense_rank().over(calendar))
        .withColumn("races", F.max("nth").over(Window.partitionBy(*title)).cast("bigint"))
    )
    # Backwards, so that each sum goes on from the one before it.
    later = Window.partitionBy(*title).orderBy(F.desc("nth")).rowsBetween(Window.unboundedPreceding, -1)
    stages = (
        scored.groupBy(*title, "races", "nth", "race_id")
        .agg(F.max(F.when(F.col("entrant").isNotNull(), F.col("points"))).alias("most"))
        .withColumn("open", F.coalesce(F.sum("most").over(later), F.lit(0.0)))
    )
    raced = Window.partitionBy(*title, "entrant").orderBy("nth")
    since = F.struct("nth", F.coalesce(F.lead("nth").over(raced) - 1, F.col("races")).alias("until"), F.sum("points").over(raced).alias("total"))
    # Nothing scored yet, up to the entrant's first race.
    ahead = F.struct(F.lit(1).alias("nth"), (F.col("nth") - 1).cast("bigint").alias("until"), F.lit(0.0).alias("total"))
    totals = (
        scored.where("entrant IS NOT NULL")
        .withColumns({"since": since, "ahead": F.when(F.lag("nth").over(raced).isNull() & (F.col("nth") > 1), ahead)})
        .select(*title, "entrant", F.inline(F.array_compact(F.array("since", "ahead"))))
    )
    leaders = _leaders(totals, stages.select(*title, "nth", "races"), title)
    safe = F.col("entrant").isNotNull() & (F.col("next").isNull() | (F.col("total") - F.col("next") > F.col("open")))
    decision = F.struct(
        "nth",
        F.col("entrant").alias("winner_id"),
        "race_id",
        (F.col("races") - F.col("nth")).alias("races_left"),
        (F.col("total") - F.coalesce("next", F.lit(0.0))).alias("lead"),
    )
    return (
        stages.join(leaders, [*title, "nth"], "left")
        .groupBy(*title)
        .agg(F.max("races").alias("races"), F.min(F.when(safe, decision)).alias("decided"))
        .select(*title, "races", "decided.winner_id", "decided.race_id", "decided.races_left", "decided.lead")
    )


def points_scale_effect(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's place in a season under its own points scale, and the best and worst under any season's.

    A season's scale gives a position the points that it most often earned
    there.  Drivers' positions are counted before they meet the scales, and
    there is one scale a season, so all scales together are small.
    """
    rows = _of_known_seasons(results, races).select("race_year", "driver_id", "position", F.coalesce(F.col("points").cast("double"), F.lit(0.0)).alias("points"))
    scales = (
        rows.where("position IS NOT NULL")
        .groupBy("race_year", "position", "points")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("race_year").alias("scale"), "position")
        .agg(F.max_by("points", F.struct("n", "points")).alias("worth"))
    )
    # One row a season, also for a season in which no position counts.
    worths = (
        rows.select(F.col("race_year").alias("scale")).distinct()
        .join(scales, "scale", "left")
        .groupBy("scale")
        .agg(F.map_from_entries(F.collect_list(F.when(F.col("position").isNotNull(), F.struct("position", "worth")))).alias("worths"))
    )
    finishes = (
        rows.where("driver_id IS NOT NULL")
        .groupBy("race_year", "driver_id", "position")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("race_year", "driver_id")
        .agg(F.collect_list(F.struct(F.coalesce("position", F.lit(-1)).alias("position"), "n")).alias("finishes"))
    )

    def earned(total, finish):
        return total + finish["n"] * F.coalesce(F.element_at("worths", finish["position"]), F.lit(0.0))

    place = F.rank().over(Window.partitionBy("race_year", "scale").orderBy(F.desc("total")))
    return (
        # A driver's season meets the scales as one row: joined by position, all drivers would meet in a few tasks.
        finishes.crossJoin(F.broadcast(worths))
        .select("race_year", "driver_id", "scale", F.aggregate("finishes", F.lit(0.0), earned).alias("total"))
        .withColumn("place", place)
        .groupBy("race_year", "driver_id")
        .agg(
            F.max(F.when(F.col("scale") == F.col("race_year"), F.col("place"))).alias("own_place"),
            F.min("place").alias("best_place"),
            F.max("place").alias("worst_place"),
        )
    )


#: Results as stored after all drops, and the seasons of the latest calendar.
_STORED = """
WITH calendar AS (
    SELECT raceId AS race_id, year AS race_year, round FROM races
    WHERE file_date = (SELECT max(file_date) FROM races) AND year IS NOT NULL
), first_of_drop AS (
    SELECT DISTINCT ON (file_date, raceId, driverId) * FROM results ORDER BY file_date, raceId, driverId, resultId
), scored AS (
    SELECT c.*, r.driverId AS driver_id, r.constructorId AS constructor_id, r.position, CAST(r.points AS DOUBLE) AS points
    FROM (SELECT DISTINCT ON (resultId, raceId) * FROM first_of_drop ORDER BY resultId, raceId, file_date DESC) r
    JOIN calendar c ON c.race_id = r.raceId
)"""

CHAMPIONSHIP_TABLES_SQL = (
    _STORED
    + """, sprinted AS (
    SELECT c.race_year, s.driverId AS driver_id, s.constructorId AS constructor_id, CAST(s.points AS DOUBLE) AS points
    FROM (SELECT DISTINCT ON (sprintId) * FROM sprints ORDER BY sprintId, file_date DESC) s JOIN calendar c ON c.race_id = s.raceId
), entries AS (
    SELECT race_year, 'driver' AS entrant, driver_id AS entrant_id, points AS race, 0 AS sprint, position = 1 AS won FROM scored
    UNION ALL SELECT race_year, 'constructor', constructor_id, points, 0, position = 1 FROM scored
    UNION ALL SELECT race_year, 'driver', driver_id, 0, points, false FROM sprinted
    UNION ALL SELECT race_year, 'constructor', constructor_id, 0, points, false FROM sprinted
), names AS (
    SELECT 'driver' AS entrant, driverId AS entrant_id, name.forename || ' ' || name.surname AS entrant_name
    FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)
    UNION ALL SELECT 'constructor', constructorId, name FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)
), totals AS (
    SELECT race_year, entrant, entrant_id, coalesce(sum(race), 0) AS race_points, coalesce(sum(sprint), 0) AS sprint_points,
        count(*) FILTER (WHERE won) AS wins
    FROM entries WHERE entrant_id IS NOT NULL GROUP BY ALL
)
SELECT race_year, entrant, entrant_id, entrant_name, race_points, sprint_points, race_points + sprint_points AS total_points, wins,
    rank() OVER (PARTITION BY race_year, entrant ORDER BY race_points + sprint_points DESC, wins DESC) AS standing
FROM totals LEFT JOIN names USING (entrant, entrant_id)
"""
)

TITLE_DECIDED_SQL = (
    _STORED
    + """, stages AS (
    SELECT race_year, race_id, row_number() OVER (PARTITION BY race_year ORDER BY round NULLS LAST, race_id) AS nth,
        count(*) OVER (PARTITION BY race_year) AS races
    FROM (SELECT DISTINCT race_year, race_id, round FROM scored)
), entries AS (
    SELECT 'driver' AS title, driver_id AS id, race_year, race_id, coalesce(points, 0) AS points FROM scored
    UNION ALL SELECT 'constructor', constructor_id, race_year, race_id, coalesce(points, 0) FROM scored
), gained AS (
    SELECT title, race_year, nth, id, sum(points) AS points FROM entries JOIN stages USING (race_year, race_id) WHERE id IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT e.title, e.race_year, e.id, s.nth, s.race_id, s.races,
        coalesce((SELECT sum(points) FROM gained g WHERE g.title = e.title AND g.race_year = e.race_year AND g.id = e.id AND g.nth <= s.nth), 0) AS total,
        coalesce((SELECT sum(most) FROM (SELECT title, race_year, nth, max(points) AS most FROM gained GROUP BY ALL) m
            WHERE m.title = e.title AND m.race_year = e.race_year AND m.nth > s.nth), 0) AS open
    FROM (SELECT DISTINCT title, race_year, id FROM gained) e JOIN stages s USING (race_year)
), ahead AS (
    SELECT *, total - coalesce((SELECT max(o.total) FROM totals o WHERE o.title = t.title AND o.race_year = t.race_year AND o.nth = t.nth AND o.id <> t.id), 0) AS lead,
        (SELECT count(*) FROM totals o WHERE o.title = t.title AND o.race_year = t.race_year AND o.nth = t.nth AND o.id <> t.id) AS others
    FROM totals t
), decided AS (
    SELECT DISTINCT ON (race_year, title) * FROM ahead WHERE lead > open OR others = 0 ORDER BY race_year, title, nth
)
SELECT race_year, title, s.races, id AS winner_id, race_id, d.races - nth AS races_left, lead
FROM (SELECT DISTINCT race_year, races, unnest(['driver', 'constructor']) AS title FROM stages) s LEFT JOIN decided d USING (race_year, title)
"""
)

POINTS_SCALE_EFFECT_SQL = (
    _STORED
    + """, scales AS (
    SELECT DISTINCT ON (race_year, position) race_year AS scale, position, points AS worth
    FROM (SELECT race_year, position, coalesce(points, 0) AS points, count(*) AS n FROM scored WHERE position IS NOT NULL GROUP BY ALL)
    ORDER BY race_year, position, n DESC, points DESC
), totals AS (
    SELECT r.race_year, r.driver_id, y.scale, coalesce(sum(s.worth), 0) AS total
    FROM scored r CROSS JOIN (SELECT DISTINCT race_year AS scale FROM scored) y LEFT JOIN scales s ON s.scale = y.scale AND s.position = r.position
    WHERE r.driver_id IS NOT NULL GROUP BY ALL
), places AS (SELECT *, rank() OVER (PARTITION BY race_year, scale ORDER BY total DESC) AS place FROM totals)
SELECT race_year, driver_id, max(place) FILTER (WHERE scale = race_year) AS own_place, min(place) AS best_place, max(place) AS worst_place
FROM places GROUP BY race_year, driver_id
"""
)
