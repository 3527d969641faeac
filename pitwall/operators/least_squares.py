"""Additive effects of two groupings, fitted by least squares over distributed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def two_way_effects(
    rows: DataFrame, a: str, b: str, value: str, ridge: float, tolerance: float = 1e-10
) -> tuple[DataFrame, DataFrame]:
    """Effects x of ``a`` and y of ``b`` that minimise the penalised squared error.

    That is the sum over all rows of (value - x - y)^2 plus ``ridge`` times
    the sum of all effects squared; with a positive ``ridge`` the minimum is
    unique.  Returns one table for each grouping: its key, ``n`` (rows) and
    ``effect``.  No effect is off by more than ``tolerance``.

    Given x, every y is a mean of what x leaves over, so only x is searched
    for, by conjugate gradients.  A step is two grouped sums over the table of
    occurring pairs; a few numbers per step reach the Spark driver.  Keys with
    very many rows are one row per pair here, whatever their number.
    """
    if ridge <= 0:
        raise ValueError("ridge must be positive")
    pairs = rows.groupBy(F.col(a).alias("a"), F.col(b).alias("b")).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total")).checkpoint()
    of_b = pairs.groupBy("b").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).checkpoint()

    def back(state: DataFrame) -> DataFrame:
        """Per ``a``: the sum, over its rows, of the y that the direction ``p`` of all x would take away."""
        per_b = pairs.join(state.select("a", "p"), "a").groupBy("b").agg(F.sum(F.col("n") * F.col("p")).alias("part"))
        means = per_b.join(of_b.select("b", F.col("n").alias("size")), "b").select("b", (F.col("part") / (F.col("size") + ridge)).alias("mean"))
        return pairs.join(means, "b").groupBy("a").agg(F.sum(F.col("n") * F.col("mean")).alias("back"))

    means = of_b.select("b", (F.col("total") / (F.col("n") + ridge)).alias("mean"))
    start = pairs.join(means, "b").groupBy("a").agg(
        F.sum("n").alias("n"), (F.sum("total") - F.sum(F.col("n") * F.col("mean"))).alias("r")
    )
    # The search direction is the residual over the diagonal.
    state = start.select("a", "n", F.lit(0.0).alias("x"), "r", (F.col("r") / (F.col("n") + ridge)).alias("p")).checkpoint()
    scale = F.col("n") + ridge
    left = start.agg(F.sum(F.col("r") * F.col("r"))).first()[0] or 0.0
    # All eigenvalues are at least ``ridge``, which bounds the error by the residual.
    while left > (tolerance * ridge) ** 2:
        state = state.join(back(state), "a").withColumn("q", scale * F.col("p") - F.col("back")).drop("back").checkpoint()
        r, p, q = F.col("r"), F.col("p"), F.col("q")
        pq, rr, rq, qq, scaled_rr, scaled_rq, scaled_qq = state.agg(
            *[F.sum(v) for v in (p * q, r * r, r * q, q * q, r * r / scale, r * q / scale, q * q / scale)]
        ).first()
        step = scaled_rr / pq
        # What the residual will be, without another pass over the table.
        left = rr - 2 * step * rq + step**2 * qq
        turn = (scaled_rr - 2 * step * scaled_rq + step**2 * scaled_qq) / scaled_rr
        state = state.select("a", "n", (F.col("x") + step * p).alias("x"), (r - step * q).alias("r"), ((r - step * q) / scale + turn * p).alias("p"))
    effects = state.select("a", "n", F.col("x").alias("effect"))
    explained = pairs.join(effects.select("a", "effect"), "a").groupBy("b").agg(F.sum(F.col("n") * F.col("effect")).alias("part"))
    others = of_b.join(explained, "b").select("b", "n", ((F.col("total") - F.col("part")) / (F.col("n") + ridge)).alias("effect"))
    return effects.withColumnRenamed("a", a), others.withColumnRenamed("b", b)
