"""Stored tables on a path: create, replace, upsert and delete by partition.

Parquet has no transaction log, so a merge is written back the way a Spark
user would do it by hand:

1. read only the partitions the change touches (static partition pruning),
2. merge in memory with :mod:`pitwall.operators.merge`,
3. cut the lineage with ``checkpoint()`` so the write does not read the files
   it replaces (the checkpoint lives in ``spark.checkpoint.dir``, a shared
   folder that survives the loss of an executor),
4. write with ``partitionOverwriteMode=dynamic``, which replaces exactly the
   partitions present in the output and leaves all others intact.

A partition that a delete empties has no output row, so dynamic overwrite
would keep it; those are cleared with a static ``INSERT OVERWRITE … PARTITION``.
The write is single-writer and not atomic across partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.operators.merge import delete_where, update_where, upsert


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A stored table.  One that may have no rows needs its ``schema``, as it may have no file to tell it."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def for_counting(spark: SparkSession, path: str) -> DataFrame:
    """A stored table's rows without their values; a table without rows may have no file to tell its columns."""
    return spark.read.schema("race_id BIGINT").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_partitions(
    spark: SparkSession, path: str, schema: StructType | str, partition: str, values: list
) -> DataFrame:
    """The rows of the listed partitions; those that are not stored, or a table that does not exist, have none.

    Only these partitions' folders are listed, so the cost does not grow with the table.
    """
    if values:
        names = ",".join("__HIVE_DEFAULT_PARTITION__" if v is None else str(v) for v in values)
        try:
            return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/{partition}={{{names}}}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
    return spark.createDataFrame([], schema)


def _cols(partition: Sequence[str] | str) -> list[str]:
    return [partition] if isinstance(partition, str) else list(partition)


def rebalanced(df: DataFrame, partition: Sequence[str] | str) -> DataFrame:
    """Rows grouped by storage partition before a partitioned write.

    The ``rebalance`` hint lets adaptive execution split a large partition
    value over several tasks and merge small ones, so each partition folder
    gets a few well-sized files instead of one file per task.
    """
    return df.hint("rebalance", *_cols(partition))


def overwrite(df: DataFrame, path: str, partition: Sequence[str] | str | None = None, dealt: bool = False) -> None:
    """Replace a whole table (static overwrite: every old partition goes).

    ``dealt`` says that few tasks hold rows of the same storage partition, so they are not shuffled again.
    """
    if partition and not dealt:
        df = rebalanced(df, partition)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition:
        w = w.partitionBy(*_cols(partition))
    w.parquet(path)


def _contents(columns: Sequence[str], clocks: Sequence[str]) -> Column:
    """A row's values as one number; of ``clocks``, which tell when it was written, only whether they are set."""
    return F.xxhash64(*[F.col(c).isNotNull() if c in clocks else F.col(c) for c in sorted(columns)])


def overwrite_changed(spark: SparkSession, df: DataFrame, path: str, partition: str, clocks: Sequence[str] = ()) -> None:
    """Replace a table's rows with ``df``, leaving the files of partitions that stay the same.

    Partitions are compared by count and checksum of their rows, in which the
    values of ``clocks`` do not count.  A missing table, or one with other columns, is written whole.
    """
    stored = read_table(spark, path) if table_exists(spark, path) else None
    if stored is None or set(stored.columns) != set(df.columns):
        overwrite(df, path, partition)
    else:
        write_changed(spark, df, stored, path, partition, clocks)


def write_changed(
    spark: SparkSession, df: DataFrame, stored: DataFrame, path: str, partition: str, clocks: Sequence[str]
) -> None:
    """Write the partitions of ``df`` that differ from the ``stored`` ones and clear those it lacks."""
    df = df.checkpoint()
    write_differing(spark, df, differing(df, stored, partition, clocks), path, partition)


def write_differing(spark: SparkSession, df: DataFrame, changed: list, path: str, partition: str) -> None:
    """Write the partitions that :func:`differing` found; ``df`` must not read the table at ``path``."""
    fresh = [r["new"] for r in changed if not r["gone"]]
    if fresh:
        _write_dynamic(_touched(df, partition, fresh), path, partition)
    gone = [r["old"] for r in changed if r["gone"] and r["old"] is not None]
    if gone:
        clear_partitions(spark, path, partition, gone)


def differing(df: DataFrame, stored: DataFrame, partition: str, clocks: Sequence[str]) -> list:
    """Partitions whose rows differ: their value in ``df`` and in ``stored``, and whether ``df`` has none of their rows."""

    def summary(rows: DataFrame, side: str) -> DataFrame:
        # A partition's value may be stored as another type than it had.
        contents = _contents([c for c in rows.columns if c != partition], clocks).cast("decimal(38,0)")
        return rows.groupBy(F.col(partition).alias(side)).agg(F.struct(F.count(F.lit(1)), F.sum(contents)).alias(f"{side}_rows"))

    both = summary(df, "new").join(summary(stored, "old"), F.col("new").eqNullSafe(F.col("old")), "full_outer")
    # Partition values only, one for each that changed.
    return both.where(~F.col("new_rows").eqNullSafe(F.col("old_rows"))).select("new", "old", F.col("new_rows").isNull().alias("gone")).collect()


def create_new(df: DataFrame, path: str, partition: Sequence[str] | str | None = None) -> None:
    """Write a new table; fails if the path already holds one."""
    w = df.write.mode("errorifexists")
    if partition:
        w = w.partitionBy(*([partition] if isinstance(partition, str) else partition))
    w.parquet(path)


def _values(df: DataFrame, column: str) -> list:
    # Distinct partition values only: bounded by the number of partitions, not rows.
    return [r[0] for r in df.select(column).distinct().collect()]


def in_partitions(partition: str, values: list) -> Column:
    """True for rows of the listed partition values; a None value selects the null partition."""
    non_null = [v for v in values if v is not None]
    cond = F.col(partition).isin(non_null) if non_null else F.lit(False)
    if len(non_null) != len(values):
        cond = cond | F.col(partition).isNull()
    return cond


def sorted_values(values) -> list:
    """Partition values in order, a null value last."""
    return sorted(set(values), key=lambda v: (v is None, v if v is not None else 0))


def _touched(target: DataFrame, partition: str, values: list) -> DataFrame:
    return target.where(in_partitions(partition, values))


def _write_dynamic(df: DataFrame, path: str, partition: str) -> None:
    (
        rebalanced(df, partition).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def upsert_partitioned(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    keys: Sequence[str],
    partition: str,
    clocks: Sequence[str] = (),
) -> int:
    """Merge ``source`` into the table at ``path`` on ``keys``; create it partitioned on first load.

    The partition value must follow from the key, so that a key never moves
    between partitions.  Only the partitions that ``source`` touches are read,
    and only those where it changes more than ``clocks``, columns that tell
    when a row was written, are rewritten.  Returns the number of source rows.
    """
    per_partition = source.groupBy(partition).agg(F.count(F.lit(1)).alias("n")).collect()
    written = sum(r["n"] for r in per_partition)
    touched = read_partitions(spark, path, source.schema, partition, [r[partition] for r in per_partition])
    if not touched.inputFiles():
        # New partitions only: nothing to merge with.
        _write_dynamic(source, path, partition)
        return written
    if clocks:
        # A partition changes if the rows with the source's keys do.
        replaced = touched.join(source.select(*keys), list(keys), "left_semi")
        changed = [r["new"] for r in differing(source, replaced, partition, clocks)]
        if not changed:
            return written
        touched, source = _touched(touched, partition, changed), _touched(source, partition, changed)
    # The old files go only after all new ones are written.
    _write_dynamic(upsert(touched, source, keys), path, partition)
    return written


def rewrite_partitions(spark: SparkSession, path: str, changed: DataFrame, partition: str) -> None:
    """Replace the partitions present in ``changed`` with its rows.

    Old files go only after all new ones are written, so ``changed`` may read the partitions that it replaces.
    """
    _write_dynamic(changed, path, partition)


def update_partitioned(
    spark: SparkSession,
    path: str,
    condition: Column,
    assignments: dict[str, Column],
    partition: str,
) -> int:
    """``UPDATE`` on a stored table, rewriting only partitions that hold a matching row.

    Returns the number of rows whose values changed.
    """
    target = read_table(spark, path)
    hit = F.coalesce(condition, F.lit(False))
    changes = None
    for c, v in assignments.items():
        differs = ~F.col(c).eqNullSafe(v.cast(target.schema[c].dataType))
        changes = differs if changes is None else changes | differs
    affected = _values(target.where(hit & changes), partition)
    if not affected:
        return 0
    touched = _touched(target, partition, affected)
    changed_rows = touched.where(hit & changes).count()
    updated = update_where(touched, condition, assignments).checkpoint()
    _write_dynamic(updated, path, partition)
    return changed_rows


def delete_partitioned(
    spark: SparkSession, path: str, condition: Column, partition: str
) -> int:
    """``DELETE`` on a stored table: rewrite partitions that lose rows, clear the ones it empties.

    Returns the number of deleted rows.
    """
    target = read_table(spark, path)
    hit = F.coalesce(condition, F.lit(False))
    per_partition = (
        target.groupBy(partition)
        .agg(F.count_if(hit).alias("gone"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("gone") > 0)
        .collect()
    )
    if not per_partition:
        return 0
    affected = [r[partition] for r in per_partition]
    # The null partition cannot be named in a static overwrite, so only named ones are cleared.
    emptied = [r[partition] for r in per_partition if r["gone"] == r["rows"] and r[partition] is not None]
    kept = delete_where(_touched(target, partition, affected), condition).checkpoint()
    _write_dynamic(kept, path, partition)
    if emptied:
        clear_partitions(spark, path, partition, emptied)
    return sum(r["gone"] for r in per_partition)


def clear_partitions(spark: SparkSession, path: str, partition: str, values: list) -> None:
    """Empty whole partitions with a static ``INSERT OVERWRITE … PARTITION`` of no rows."""
    target = read_table(spark, path)
    name = f"pitwall_clear_{uuid.uuid4().hex[:12]}"
    nothing = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in target.schema.fields
        if f.name != partition
    )
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    try:
        for v in values:
            spark.sql(
                f"INSERT OVERWRITE {name} PARTITION ({partition} = {int(v)}) "
                f"SELECT {nothing} WHERE false"
            )
    finally:
        # Dropping an external table's name keeps its files.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.refreshByPath(path)
