"""Loading drops into the processed layer.

Dimensions (circuits, races, constructors, drivers) are replaced whole by each
drop that delivers them.  Facts (results, pit stops, lap times, qualifying)
are deduplicated within the drop and upserted on their merge key, rewriting
only the partitions the drop touches.  :func:`backfill` computes the state
after all drops in one pass instead of a loop: per key, the latest drop wins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.columns import full_name, int_id, race_timestamp
from pitwall.operators import tables
from pitwall.operators.dedupe import keep_lowest, latest_per_key
from pitwall.plans.lake import Lake
from pitwall.sources.datasets import (
    DEFAULT_RACE_BLOCK_SIZE,
    DIMENSION,
    DIMENSIONS,
    FACTS,
    RACE_BLOCK,
    RACE_BLOCKS,
    dataset,
)
from pitwall.sources.raw import MissingDropError

# Processed column order of each table, lineage columns last.
PROCESSED_COLUMNS = {
    "circuits": [
        "circuit_id", "circuit_ref", "name", "location", "country",
        "latitude", "longitude", "altitude",
    ],
    "races": ["race_id", "race_year", "round", "circuit_id", "name", "race_timestamp"],
    "constructors": ["constructor_id", "constructor_ref", "name", "nationality"],
    "drivers": ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality"],
    "results": [
        "result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position",
        "position_text", "position_order", "points", "laps", "time", "milliseconds",
        "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed",
    ],
    "pit_stops": ["race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds"],
    "lap_times": ["race_id", "driver_id", "lap", "position", "time", "milliseconds"],
    "qualifying": [
        "qualify_id", "race_id", "driver_id", "constructor_id", "number", "position",
        "q1", "q2", "q3",
    ],
}


def stored_columns(name: str) -> list[str]:
    """Columns of a processed table as readers see them (no storage partition column)."""
    lineage = ["data_source", "ingestion_date"]
    if dataset(name).kind != DIMENSION:
        lineage = ["data_source", "file_date", "ingestion_date"]
    return PROCESSED_COLUMNS[name] + lineage


def shape(
    name: str,
    raw: DataFrame,
    data_source: str = "",
    now: Column | None = None,
    block_size: int = DEFAULT_RACE_BLOCK_SIZE,
) -> DataFrame:
    """Raw frame → processed rows: typed, renamed to snake_case, lineage stamped."""
    ds = dataset(name)
    df = raw
    if name == "races":
        df = df.withColumns(
            {
                "race_timestamp": race_timestamp("date", "time"),
                "circuitId": int_id("circuitId"),
            }
        )
    elif name == "drivers":
        df = df.withColumn("name", full_name(F.col("name.forename"), F.col("name.surname")))
    df = df.withColumnsRenamed(ds.renames)
    stamp = {
        "data_source": F.lit(data_source).cast("string"),
        "ingestion_date": now if now is not None else F.current_timestamp(),
    }
    cols = PROCESSED_COLUMNS[name]
    if ds.kind == DIMENSION:
        return df.select(*cols).withColumns(stamp)
    # Rows that were dealt out by block keep that column, and with it their order.
    block = F.col(RACE_BLOCK) if RACE_BLOCK in df.columns else race_block(F.col("race_id"), block_size).alias(RACE_BLOCK)
    return df.select(*cols, "file_date", block).withColumns(stamp).select(*stored_columns(name), RACE_BLOCK)


def race_block(race_id: Column, block_size: int = DEFAULT_RACE_BLOCK_SIZE) -> Column:
    """Storage partition of a fact row: consecutive race ids share one, and numbers wrap around."""
    return F.pmod(F.floor(race_id / F.lit(block_size)), F.lit(RACE_BLOCKS)).cast("bigint")


def dedupe_drop(name: str, raw: DataFrame) -> DataFrame:
    """Within each drop: results keep the lowest ``resultId`` per race and driver;
    every fact keeps one copy of rows repeated exactly (equal in the merge key)."""
    ds = dataset(name)
    if name == "results":
        return keep_lowest(raw, ["file_date", "raceId", "driverId"], "resultId")
    return raw.dropDuplicates(["file_date", *ds.raw_merge_keys])


def backfill(name: str, raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """The raw rows a drop-by-drop upsert of every drop would leave stored, in one pass.

    Each drop is deduplicated as :func:`dedupe_drop` does, then per merge key
    the latest drop's row wins.  Every key contains ``raceId``, so the rows
    are hash-partitioned by race once: both windows, and any later grouping
    by race and driver, run inside that one shuffle.  A race holds a bounded
    number of rows however large the data set grows, so no task gets a hot
    key even when one driver holds a large share of all laps.  ``tasks`` sets
    the number of partitions, which Spark otherwise chooses.
    """
    return _latest_rows(name, raw.repartition(tasks, "raceId") if tasks else raw.repartition("raceId"), ["raceId"])


def _latest_rows(name: str, dealt: DataFrame, by: list[str]) -> DataFrame:
    """What all drops leave stored, from rows that are partitioned by the columns ``by``."""
    keys = [*by, *[k for k in dataset(name).raw_merge_keys if k not in by]]
    if name == "results":
        dealt = keep_lowest(dealt, [*by, "file_date", "driverId"], "resultId")
    return latest_per_key(dealt, keys)


def store_backfill(
    name: str, raw: DataFrame, path: str, data_source: str = "", now: Column | None = None,
    block_size: int = DEFAULT_RACE_BLOCK_SIZE,
) -> None:
    """Replace the fact table at ``path`` with the rows that :func:`backfill` gives.

    Rows are dealt out by storage block and race and sorted in that order, so
    they are deduplicated and written within one shuffle and one sort.
    """
    by = [RACE_BLOCK, "raceId"]
    dealt = raw.withColumn(RACE_BLOCK, race_block(F.col("raceId"), block_size)).repartitionByRange(*by)
    tables.overwrite(shape(name, _latest_rows(name, dealt, by), data_source, now), path, RACE_BLOCK, dealt=True)


def stored_view(name: str, stored: DataFrame) -> DataFrame:
    """A processed table with its public columns only."""
    return stored.select(*stored_columns(name))


# ---------------------------------------------------------------------------
# Writing one drop


def ingest_dimension(
    spark: SparkSession,
    raw_drop: DataFrame,
    name: str,
    path: str,
    data_source: str = "",
    now: Column | None = None,
) -> None:
    """Replace the processed dimension at ``path`` with one drop's rows."""
    if raw_drop.isEmpty():
        raise MissingDropError(f"the drop has no {name}")
    ds = dataset(name)
    tables.overwrite(shape(name, raw_drop, data_source, now), path, ds.partition)


def ingest_fact(
    spark: SparkSession,
    raw_drop: DataFrame,
    name: str,
    path: str,
    data_source: str = "",
    now: Column | None = None,
    block_size: int = DEFAULT_RACE_BLOCK_SIZE,
) -> int:
    """Upsert one drop's fact rows into the processed table at ``path``.

    Creates the table partitioned on first load; afterwards only the race
    blocks the drop touches are read, and those it changes rewritten.  Returns
    the drop's rows.
    """
    ds = dataset(name)
    rows = shape(name, dedupe_drop(name, raw_drop), data_source, now, block_size)
    return tables.upsert_partitioned(spark, path, rows, ds.merge_keys, RACE_BLOCK, clocks=["ingestion_date"])


def load_cutover(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    file_date: str,
    lake: Lake,
    data_source: str = "",
) -> DataFrame:
    """Replace the four dimension tables with one drop's snapshots.

    Every dimension is checked before anything is written, so a drop that
    lacks one fails without replacing any table.
    """
    drops = {}
    for name in DIMENSIONS:
        rows = raw[name].where(F.col("file_date") == file_date)
        if rows.isEmpty():
            raise MissingDropError(f"drop {file_date} has no {name}")
        drops[name] = rows
    now = F.lit(spark.range(1).select(F.current_timestamp()).first()[0])
    for name in DIMENSIONS:
        ingest_dimension(spark, drops[name], name, lake.processed(name), data_source, now)
    return table_counts(spark, lake, DIMENSIONS)


def load_backfill(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    lake: Lake,
    data_source: str = "",
    block_size: int = DEFAULT_RACE_BLOCK_SIZE,
) -> DataFrame:
    """Load the four fact tables from every drop at once; the latest drop wins per key."""
    for name in FACTS:
        store_backfill(name, raw[name], lake.processed(name), data_source, block_size=block_size)
    return table_counts(spark, lake, FACTS)


def table_counts(spark: SparkSession, lake: Lake, names, layer: str = "processed") -> DataFrame:
    """``table_name, row_count`` of stored tables, counted by Spark from the files."""
    parts = []
    for name in names:
        path = lake.processed(name) if layer == "processed" else lake.presentation(name)
        parts.append(
            tables.for_counting(spark, path)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def processed_schema(spark: SparkSession, name: str) -> StructType:
    """A processed table's columns as they are stored."""
    return shape(name, spark.createDataFrame([], dataset(name).landed_schema)).schema


def read_processed(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    return stored_view(name, tables.read_table(spark, lake.processed(name), processed_schema(spark, name)))
