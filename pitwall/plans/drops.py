"""The raw drops of all eight datasets, and the processed views derived from them.

Analytical jobs do not need the processed layer on disk: the state after all
drops is a pure function of the raw frames (:func:`pitwall.plans.ingest.backfill`),
so they read a :class:`Drops` and let Spark plan the derivation together with
the query.  Writing jobs use the same frames as their input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans import ingest
from pitwall.sources.datasets import DATASETS, DIMENSION, FACTS, dataset
from pitwall.sources.raw import MissingDropError, read_all_drops, read_landed


@dataclass
class Drops:
    spark: SparkSession
    frames: Mapping[str, DataFrame]

    @classmethod
    def from_landing(cls, spark: SparkSession, root: str, suffix: str = ".parquet") -> "Drops":
        """Landing tables named ``<root>/<dataset><suffix>``, each holding every drop."""
        return cls(
            spark,
            {n: read_landed(spark, f"{root.rstrip('/')}/{n}{suffix}", n) for n in DATASETS},
        )

    @classmethod
    def from_drop_folders(cls, spark: SparkSession, raw_root: str, names=None) -> "Drops":
        """Drop folders ``<raw_root>/<yyyy-MM-dd>/…`` in the source file formats.

        Datasets that no drop delivers are left out.
        """
        frames = {}
        for name in names or DATASETS:
            with suppress(MissingDropError):
                frames[name] = read_all_drops(spark, raw_root, name)
        return cls(spark, frames)

    def of_seasons(self, years: Sequence[int]) -> "Drops":
        """The same drops with only the facts of races in ``years``.

        Every fact is deduplicated within its race, so other races can go
        before that shuffle without changing what is left.
        """
        races = self.latest("races").where(F.col("race_year").isin(list(years))).select(F.col("race_id").alias("raceId"))
        return Drops(
            self.spark,
            {n: df.join(races, "raceId", "left_semi") if n in FACTS else df for n, df in self.frames.items()},
        )

    def raw(self, name: str) -> DataFrame:
        return self.frames[name]

    def snapshot(self, name: str, file_date: str, now: Column | None = None) -> DataFrame:
        """A dimension as one drop delivered it, processed."""
        rows = self.raw(name).where(F.col("file_date") == file_date)
        return ingest.shape(name, rows, now=now)

    def latest(self, name: str, now: Column | None = None) -> DataFrame:
        """A dimension as its latest drop delivered it, processed.

        The latest date is found by Spark as a one-row aggregate joined back,
        so nothing is collected to the Spark driver.
        """
        raw = self.raw(name)
        newest = raw.agg(F.max("file_date").alias("file_date"))
        return ingest.shape(name, raw.join(F.broadcast(newest), "file_date"), now=now)

    def earliest(self, name: str, now: Column | None = None) -> DataFrame:
        raw = self.raw(name)
        oldest = raw.agg(F.min("file_date").alias("file_date"))
        return ingest.shape(name, raw.join(F.broadcast(oldest), "file_date"), now=now)

    def stored(self, name: str, now: Column | None = None, tasks: int | None = None) -> DataFrame:
        """A fact table as stored after every drop (latest drop wins per key), public columns, in ``tasks`` partitions."""
        if dataset(name).kind == DIMENSION:
            return self.latest(name, now)
        return ingest.stored_view(name, ingest.shape(name, ingest.backfill(name, self.raw(name), tasks), now=now))

    def delivered(self, name: str) -> DataFrame:
        """Each drop's own fact rows after its in-drop deduplication, processed, with ``file_date``."""
        return ingest.stored_view(name, ingest.shape(name, ingest.dedupe_drop(name, self.raw(name))))
