"""Reading raw drops.

Drops arrive in one of two shapes, and both read into the same *raw frame*:
the delivered columns under their source names plus ``file_date``.

* **Drop folders** ``<raw_root>/<yyyy-MM-dd>/<file>`` in the source formats
  (quoted CSV with a header, a folder of headerless CSV parts, JSON lines,
  a multi-line JSON array, a folder of such arrays).  Every read passes a
  fixed schema, so no job is spent on inference and ill-typed fields become
  null instead of failing the load.
* **A landing table**: one Parquet table per dataset holding every drop, with
  ``file_date`` as a column.  Reading it with a declared schema keeps the
  same types and lets filters on ``file_date`` reach the scan.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.datasets import (
    CSV_FOLDER,
    CSV_HEADER,
    JSON_ARRAY,
    JSON_ARRAY_FOLDER,
    JSON_LINES,
    Dataset,
    dataset,
)

DATE_FOLDER = r"/(\d{4}-\d{2}-\d{2})/"  # followed by the dataset's file or folder


class MissingDropError(FileNotFoundError):
    """A drop does not deliver the requested dataset."""


def _reader(spark: SparkSession, ds: Dataset):
    r = spark.read.schema(ds.raw_schema)
    if ds.layout in (CSV_HEADER, CSV_FOLDER):
        # Quotes inside a quoted value are doubled; a backslash is a character like others.
        r = r.option("header", ds.layout == CSV_HEADER).option("mode", "PERMISSIVE").option("escape", '"')
    else:
        r = r.option("multiLine", ds.layout in (JSON_ARRAY, JSON_ARRAY_FOLDER)).option(
            "mode", "PERMISSIVE"
        )
    return r


def _load(spark: SparkSession, ds: Dataset, path: str) -> DataFrame:
    r = _reader(spark, ds)
    if ds.layout in (CSV_HEADER, CSV_FOLDER):
        return r.csv(path)
    if ds.layout in (JSON_LINES, JSON_ARRAY, JSON_ARRAY_FOLDER):
        return r.json(path)
    raise ValueError(f"unknown layout {ds.layout}")


def drop_path(raw_root: str, name: str, file_date: str) -> str:
    return f"{raw_root.rstrip('/')}/{file_date}/{dataset(name).location}"


def read_drop(spark: SparkSession, raw_root: str, name: str, file_date: str) -> DataFrame:
    """One drop's delivery of ``name`` as a raw frame; :class:`MissingDropError` if absent."""
    ds = dataset(name)
    path = drop_path(raw_root, name, file_date)
    try:
        df = _load(spark, ds, path)
        df.schema  # resolves the path now, so a missing file fails here
    except AnalysisException as e:
        raise MissingDropError(f"drop {file_date} has no {name} at {path}") from e
    return df.select(*ds.raw_columns).withColumn("file_date", F.lit(file_date))


def read_all_drops(spark: SparkSession, raw_root: str, name: str) -> DataFrame:
    """Every drop's delivery of ``name`` in one scan; ``file_date`` comes from each file's folder.

    Drops without the dataset are passed over; :class:`MissingDropError` if none has it.
    """
    ds = dataset(name)
    pattern = f"{raw_root.rstrip('/')}/*/{ds.location}"
    try:
        df = _load(spark, ds, pattern)
        df.schema  # resolves the path now
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingDropError(f"no drop in {raw_root} has {name}") from e
    folder = DATE_FOLDER + re.escape(ds.location)
    return df.select(*ds.raw_columns, F.regexp_extract(F.col("_metadata.file_path"), folder, 1).alias("file_date"))


def read_landed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A landing table of ``name`` (all drops, with ``file_date``) read with its fixed schema."""
    ds = dataset(name)
    return spark.read.schema(ds.landed_schema).parquet(path)


def landed_drop(raw: DataFrame, name: str, file_date: str) -> DataFrame:
    """The rows of one drop from a raw frame; :class:`MissingDropError` if the drop has none."""
    rows = raw.where(F.col("file_date") == file_date)
    if rows.isEmpty():
        raise MissingDropError(f"drop {file_date} has no {name}")
    return rows


def drop_dates(raw: DataFrame) -> list[str]:
    """The drops present in a raw frame, in date order.

    Only the distinct dates reach the Spark driver: one value per drop.
    """
    return sorted(r[0] for r in raw.select("file_date").distinct().collect() if r[0] is not None)


def first_drop(raw: DataFrame) -> str:
    """The earliest drop in a raw frame (one aggregate, one value)."""
    value = raw.agg(F.min("file_date")).first()[0]
    if value is None:
        raise MissingDropError("no drops")
    return value


def last_drop(raw: DataFrame) -> str:
    value = raw.agg(F.max("file_date")).first()[0]
    if value is None:
        raise MissingDropError("no drops")
    return value


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines read without a declared schema: Spark samples the files to infer types
    (ids become ``bigint``, dates stay ``string``).  Costs an extra pass over the input."""
    return spark.read.json(path)
