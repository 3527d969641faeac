"""Where the stored layers live.

A lake root holds two layers of Parquet tables, ``processed`` (typed,
snake_case copies of the drops) and ``presentation`` (joined and aggregated
tables), plus a ``control`` folder with the run log.  The root is any
Hadoop-compatible path the whole cluster can reach.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

PROCESSED = "processed"
PRESENTATION = "presentation"
CONTROL = "control"


@dataclass(frozen=True)
class Lake:
    root: str

    def processed(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{PROCESSED}/{name}"

    def presentation(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{PRESENTATION}/{name}"

    def control(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{CONTROL}/{name}"

    def layer(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Intermediate results that must survive the loss of an executor go here.
    Without that setting the session's warehouse folder, which the cluster
    also shares, holds them under ``_pitwall``.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if not folder and current:
        # The checkpoint folder was set on the context (Spark adds a unique subfolder).
        folder = current.rsplit("/", 1)[0]
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_pitwall"
    if current is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder
