"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.lake import shared_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path nobody has used yet, under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    What is computed once is not computed again by later steps, and it
    outlives the executors that made it.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like :func:`stored`, with rows put into buckets by ``key``.

    They are shuffled once, as they are written; later joins on ``key`` only
    move the other side.  There are as many buckets as shuffle partitions.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key)
    writer.option("path", new_folder(spark, name)).saveAsTable(table)
    rows = spark.table(table)
    # Only the name goes: the files lie outside the warehouse, and what was read knows its buckets.
    spark.sql(f"DROP TABLE {table}")
    return rows
