"""Ranks over many rows without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, name: str, by: str, within: Sequence[str] = ()) -> DataFrame:
    """``df`` with the column ``name``: each row's rank by falling ``by`` within the groups of ``within``.

    The ranks are those of ``rank()``: equal values share one and the next rank
    skips.  Null values rank last, tied among themselves; null groups are groups.

    Equal values are counted first, so a frequent one is a single row from then
    on.  The distinct values are dealt to tasks by range.  A value's rank is the
    number of rows before it in its range plus those of earlier ranges of its
    group.  Only the latter are added up in one place, from one row per range.
    """
    # A struct needs a field, also where all rows are one group.
    group = F.struct(F.lit(0).alias("all"), *within)
    rows = df.checkpoint().withColumn("_key", F.struct(group.alias("group"), F.col(by).alias("value")))
    falling = F.col("_key.value").desc_nulls_last()
    values = (
        rows.groupBy("_key").agg(F.count(F.lit(1)).alias("_rows"))
        .repartitionByRange(F.col("_key.group"), falling)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_group", F.col("_key.group"))
        .checkpoint()
    )
    earlier_ranges = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = values.groupBy("_group", "_range").agg(F.sum("_rows").alias("_total")).select(
        "_group", "_range", F.coalesce(F.sum("_total").over(earlier_ranges), F.lit(0)).alias("_start")
    )
    greater = Window.partitionBy("_group", "_range").orderBy(falling).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        values.withColumn("_before", F.coalesce(F.sum("_rows").over(greater), F.lit(0)))
        .join(starts, ["_group", "_range"])
        .select("_key", (F.col("_start") + F.col("_before") + 1).cast("int").alias(name))
    )
    return rows.join(ranks, "_key").drop("_key")
