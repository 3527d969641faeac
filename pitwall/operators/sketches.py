"""Approximate answers in bounded memory: distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` values per group (relative error ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).alias("distinct"))


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Sequence[float], accuracy: int = 1000
) -> DataFrame:
    """Per group: exact row count ``n`` and approximate quantiles (rank error at most n / accuracy)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(column, list(quantiles), accuracy).alias("q"),
    )


def heavy_hitters(df: DataFrame, column: str, top: int = 10, counters: int = 2000) -> DataFrame:
    """The ``top`` most frequent values of ``column`` with estimated counts, in one pass.

    Each partition keeps a Misra-Gries summary of at most ``counters``
    entries while it streams its Arrow batches, so memory is bounded whatever
    the number of distinct values.  Summaries are added up per value; an
    estimate is never above the true count and at most N / (counters + 1)
    below it, N being the number of rows.
    """
    out_type = df.schema[column].dataType.simpleString()

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict = {}
        for batch in batches:
            vc = batch[column].value_counts(dropna=True)
            for v, c in zip(vc.index.tolist(), vc.tolist()):
                state[v] = state.get(v, 0) + c
            if len(state) > counters:
                # Subtract the (counters+1)-th largest count everywhere; drop what falls to zero.
                cut = np.partition(np.fromiter(state.values(), dtype=np.int64), -(counters + 1))[-(counters + 1)]
                state = {v: c - cut for v, c in state.items() if c > cut}
        yield pd.DataFrame({"value": list(state.keys()), "estimate": list(state.values())})

    summaries = df.select(column).mapInPandas(summarize, f"value {out_type}, estimate long")
    return (
        summaries.groupBy("value")
        .agg(F.sum("estimate").alias("estimate"))
        .orderBy(F.col("estimate").desc(), F.col("value").asc())
        .limit(top)
    )


def bernoulli_keep(keys: Sequence[str | Column], fraction: float, seed: int) -> Column:
    """True for a reproducible, independent ``fraction`` of rows, decided by a hash of their keys.

    The decision depends only on the row's keys and the seed, never on how
    the data is partitioned, so the same seed and input give the same sample.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in keys])
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return unit < F.lit(fraction)
