"""Exact deduplication against a persistent index of text digests.

Texts are equal when they are identical once spaces and the control
characters 9 to 13 are deleted.  The index is a Parquet table bucketed and
sorted by digest with one row per distinct text.  A new batch is reduced to
one row per digest, anti-joined to the index by sort-merge without
reshuffling the index, and what is new is appended under the batch's name.  A
batch that is loaded again, say after a failure, finds its own rows by that
name, appends only what is missing and gets the same answers.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.store import stored
from pitwall.operators.tables import table_exists

WHITE_SPACE = " \t\n\x0b\x0c\r"


class DigestIndex:
    """The index at ``folder``; ``buckets`` counts when the folder is first used.

    Choose ``buckets`` so that one bucket of digests (about 50 bytes a
    distinct text) sorts in a task's memory.  Their number is kept in a table
    beside the folder, so sessions without a lasting catalog read the index right.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64, id_type: str = "bigint") -> None:
        self.spark = spark
        settings = f"{folder.rstrip('/')}-settings"
        if table_exists(spark, settings):
            buckets = spark.read.parquet(settings).first()["buckets"]
        else:
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(settings)
        self.table = f"digest_index_{hashlib.md5(folder.encode()).hexdigest()}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}, batch STRING) "
            f"USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'"
        )

    def rows(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, groups: DataFrame, batch: str) -> None:
        """Append the digests of ``groups`` that the index does not hold."""
        fresh = groups.join(self.rows().hint("merge"), "digest", "left_anti")
        fresh.select("digest", "keep_id", F.lit(batch).alias("batch")).write.insertInto(self.table)


def deduplicate(
    docs: DataFrame, index: DigestIndex, batch: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: which of its equals stays.

    Returns the id, ``keep_id`` (the row that stays, possibly from an earlier
    batch), ``group_size`` (equal rows in this batch), ``kept`` and
    ``text_sha256`` of the text without white space.  Of equal texts the one
    with the most characters stays, then the smallest id, then any one of
    repeated rows.  Null texts are empty texts, and all empty texts are
    equal; a null id sorts first.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.length(text).alias("n"),
            F.unhex(F.sha2(F.translate(text, WHITE_SPACE, "").cast("binary"), 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    groups = stored(
        rows.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(F.struct(-F.col("n"), "id", "row")).alias("best"))
        .select("digest", "group_size", F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row")),
        "digest-groups",
    )
    index.add(groups, batch)
    known = index.rows().select("digest", F.col("keep_id").alias("known_id"), "batch")
    # Written, so that both sides of the last join are shuffled and a digest
    # with very many copies can be split over tasks.
    standing = stored(
        groups.join(known.hint("merge"), "digest").select(
            "digest",
            "group_size",
            F.col("known_id").alias("keep_id"),
            F.when(F.col("batch") == batch, F.col("keep_row")).alias("keep_row"),
        ),
        "digest-standing",
    )
    return rows.join(standing, "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
