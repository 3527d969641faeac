"""Named tables and views in the Spark catalog.

Raw drop files can be exposed as schema-on-read SQL tables without copying
them; query results can be stored as new managed tables, appended to typed
tables by column name, written to a chosen folder and registered as external
tables, or named as views of session, application or catalog scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.datasets import CSV_FOLDER, CSV_HEADER, JSON_ARRAY, JSON_ARRAY_FOLDER, dataset
from pitwall.sources.raw import MissingDropError, drop_path, read_drop


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """A database whose managed tables live under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{_quote(location)}'")


def register_raw_table(spark: SparkSession, table: str, raw_root: str, name: str, file_date: str) -> None:
    """An external SQL table over one drop's file of dataset ``name``, with its declared schema."""
    ds = dataset(name)
    path = drop_path(raw_root, name, file_date)
    if ds.layout in (CSV_HEADER, CSV_FOLDER):
        fmt = "csv"
        options = f"path '{_quote(path)}', header '{str(ds.layout == CSV_HEADER).lower()}'"
    else:
        fmt = "json"
        multi = str(ds.layout in (JSON_ARRAY, JSON_ARRAY_FOLDER)).lower()
        options = f"path '{_quote(path)}', multiLine '{multi}'"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({ds.raw_schema}) USING {fmt} OPTIONS ({options})")


def register_raw_tables(
    spark: SparkSession, database: str, raw_root: str, file_date: str, names
) -> list[str]:
    """Register every dataset the drop delivers; datasets it lacks are skipped.

    Returns the names of the registered tables.
    """
    registered = []
    for name in names:
        try:
            read_drop(spark, raw_root, name, file_date)
        except MissingDropError:
            continue
        register_raw_table(spark, f"{database}.{name}", raw_root, name, file_date)
        registered.append(name)
    return registered


def create_table_as(df: DataFrame, table: str) -> DataFrame:
    """Store a query's result as a new managed Parquet table; fails if the name exists."""
    df.write.format("parquet").mode("errorifexists").saveAsTable(table)
    return df.sparkSession.table(table)


def create_typed_table(spark: SparkSession, table: str, schema_ddl: str) -> None:
    """An empty managed table with the given columns, created only if missing."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet")


def insert_by_name(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Append ``df`` to ``table`` matching columns by name, whatever their order in ``df``."""
    view = f"__pitwall_insert_{abs(hash(table))}"
    df.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def write_external(df: DataFrame, table: str, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` and register ``table`` over it; dropping the name keeps the files."""
    df.write.mode("errorifexists").parquet(folder)
    spark = df.sparkSession
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{_quote(folder)}'")
    return spark.table(table)


def name_views(df: DataFrame, session_name: str, global_name: str) -> None:
    """Session-scoped and application-scoped (``global_temp.<name>``) views of ``df``."""
    df.createOrReplaceTempView(session_name)
    df.createOrReplaceGlobalTempView(global_name)


def create_permanent_view(spark: SparkSession, view: str, query: str) -> None:
    """A view stored in the catalog; its query may reference catalog tables only."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
