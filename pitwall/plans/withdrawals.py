"""Taking faulty drops back out of the stored tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import tables
from pitwall.plans import ingest, pipeline
from pitwall.plans.drops import Drops
from pitwall.plans.lake import Lake
from pitwall.sources.datasets import DATASETS, DIMENSIONS, FACTS

CLOCKS = ("ingestion_date", *pipeline.CLOCKS)


def withdraw_drops(
    spark: SparkSession, drops: Drops, lake: Lake, staging: Lake, file_dates: Collection[str], data_source: str = ""
) -> DataFrame:
    """Leave every stored table as if the drops of ``file_dates`` had never arrived.

    Rows that they inserted go, rows that they replaced return to the latest
    remaining version, and dimensions to the latest remaining snapshot.  The
    tables are computed from the remaining drops in ``staging``, an empty lake;
    then the partitions that differ are written to ``lake`` and all others keep
    their files.  The run log forgets the drops last, so a stopped withdrawal
    can simply run again.  Drops that the log does not list stay out.  A lake
    without a log gets all drops first.

    Returns ``table_name, rows_before, removed, added``: the rows that only the
    old and only the new table has, each copy counted, without regard to when
    rows were written.
    """
    if not pipeline.completed_drops(spark, lake):
        pipeline.rebuild_layers(spark, drops, lake, data_source)
    log = spark.read.parquet(lake.control(pipeline.RUN_LOG)).where(~F.col("file_date").isin(list(file_dates))).checkpoint()
    # One date for each drop.
    remaining = [r[0] for r in log.select("file_date").distinct().collect()]
    kept = Drops(spark, {n: df.where(F.col("file_date").isin(remaining)) for n, df in drops.frames.items()})
    pipeline.rebuild_layers(spark, kept, staging, data_source)

    counts = []
    for name in (*DIMENSIONS, *FACTS, *pipeline.PRESENTATION_TABLES):
        old, new = _stored(spark, lake, name), _stored(spark, staging, name)
        partition = DATASETS[name].partition if name in DATASETS else pipeline.SEASON
        if partition:
            # Rows are compared one by one only in partitions that differ.
            changed = tables.differing(new, old, partition, CLOCKS)
            here = tables.in_partitions(partition, [r["old"] if r["gone"] else r["new"] for r in changed])
            before = old.count()
            removed, added = _difference(old.where(here), new.where(here)) if changed else (0, 0)
            tables.write_differing(spark, new, changed, _path(lake, name), partition)
        else:
            before = old.count()
            removed, added = _difference(old, new)
            if removed or added:
                tables.overwrite(new, _path(lake, name))
        counts.append((name, before, removed, added))
    log.write.mode("overwrite").parquet(lake.control(pipeline.RUN_LOG))
    return spark.createDataFrame(counts, "table_name STRING, rows_before BIGINT, removed BIGINT, added BIGINT")


def _path(lake: Lake, name: str) -> str:
    return lake.processed(name) if name in DATASETS else lake.presentation(name)


def _stored(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """A stored table with all its columns."""
    schema = ingest.processed_schema(spark, name) if name in DATASETS else None
    return tables.read_table(spark, _path(lake, name), schema)


def _difference(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """Rows that only ``old`` has and rows that only ``new`` has."""
    compared = [c for c in old.columns if c not in CLOCKS]
    both = old.select(*compared, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*compared, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    copies = both.groupBy(*compared).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    more = F.col("_old") - F.col("_new")
    total = copies.agg(F.sum(F.greatest(more, F.lit(0))), F.sum(F.greatest(-more, F.lit(0)))).first()
    return tuple(int(n or 0) for n in total)
