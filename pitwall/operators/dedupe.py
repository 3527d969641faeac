"""Keeping one row per key.

Both helpers filter ``row_number() == 1`` over a key window.  Spark plans this
as a ``WindowGroupLimit`` that already drops losing rows before the shuffle, so
repeated deliveries of one key cost little network traffic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__pitwall_rn"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order``.  Null keys form their own group.

    ``order`` should make the choice deterministic; rows tied on it must be
    interchangeable (exact copies) for the result to be stable.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str = "file_date") -> DataFrame:
    """One row per ``keys``: the one with the greatest ``version`` (the latest drop wins)."""
    return keep_first(df, keys, [F.col(version).desc()])


def keep_lowest(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """One row per ``keys``: the one with the smallest ``by``."""
    return keep_first(df, keys, [F.col(by).asc()])
