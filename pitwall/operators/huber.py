"""Linear regression that single far-off rows cannot sway, fitted in a few passes over a distributed table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Residuals beyond so many times the scale count by their size, not their square.
EPSILON = 1.35
MAX_STEPS = 50


def linear(terms: Sequence[Column], weights: Sequence[float]) -> Column:
    """The sum of the terms, each times its weight."""
    total = F.lit(0.0)
    for term, weight in zip(terms, weights, strict=True):
        total = total + term * F.lit(float(weight))
    return total


def huber_regression(rows: DataFrame, features: Sequence[str], label: str, tolerance: float = 1e-6) -> list[float]:
    """The intercept and one coefficient per feature that minimise the Huber loss over all rows.

    The scale of the residuals is fitted with them (Huber's concomitant
    scale), so the result does not depend on the label's unit.  The loss is
    convex, and a Newton step takes one aggregate over the rows, whose few
    dozen sums are all that reaches the Spark driver.  A step that raised the
    loss is halved.  The search ends with a step that promises to lower the loss
    by no more than ``tolerance`` times its value: so close to the minimum, a
    step about squares the relative error.  Features and label must not be null.
    """
    size = len(features) + 1
    terms = [F.lit(1.0), *[F.col(f"x{i}") for i in range(1, size)]]
    named = rows.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features, 1)], F.col(label).cast("double").alias("y"))

    # All rows count by their square: ordinary least squares, and the spread it leaves.
    n, _, squares, _, with_label, _, products = _sums(named, terms, np.zeros(size), np.inf)
    start = _solve(products, with_label)
    left = squares - with_label @ start
    if left <= 1e-12 * squares:
        return start.tolist()
    first = np.sqrt(left / n)
    at, step, lowest = np.append(start, first), np.zeros(size + 1), np.inf
    for _ in range(MAX_STEPS):
        scale = at[-1]
        if scale <= 1e-12 * first:
            # Most rows lie on a plane.
            break
        n, near, squares, beyond, residuals, signs, products = _sums(named, terms, at[:-1], EPSILON * scale)
        far = (n - near) * EPSILON**2
        loss = n * scale + squares / scale + 2 * EPSILON * beyond - far * scale
        if loss > lowest:
            step = step / 2
            at = at - step
            continue
        lowest = loss
        slope = np.append(-2 * residuals / scale - 2 * EPSILON * signs, n - squares / scale**2 - far)
        across = 2 * residuals[:, None] / scale**2
        bend = np.block([[2 * products / scale, across], [across.T, np.array([[2 * squares / scale**3]])]])
        step = -_solve(bend, slope)
        promised = -(slope @ step)
        if step[-1] < -0.9 * scale:
            # The scale stays positive.
            step = step * (-0.9 * scale / step[-1])
        at = at + step
        if promised <= tolerance * loss:
            break
    return at[:-1].tolist()


def _sums(rows: DataFrame, terms: list[Column], at: np.ndarray, reach: float) -> tuple:
    """What a step needs to know of all rows, given the coefficients ``at``.

    The number of rows and of those whose residual is within ``reach``; the
    latter's squared residuals and the others' absolute ones; per term its
    products with the former's residuals and with the latter's signs; and the
    terms' products with each other over rows within reach.
    """
    size = len(terms)
    pairs = list(combinations_with_replacement(range(size), 2))
    rows = rows.withColumn("r", F.col("y") - linear(terms, at))
    rows = rows.withColumn("near", (F.abs("r") <= F.lit(float(reach))).cast("double"))
    rows = rows.withColumns({"inner": F.col("near") * F.col("r"), "sign": (1 - F.col("near")) * F.signum("r")})
    n, near, squares, beyond, *sums = rows.agg(
        F.count(F.lit(1)), F.sum("near"), F.sum(F.col("inner") * F.col("r")), F.sum(F.col("sign") * F.col("r")),
        *[F.sum(F.col("inner") * t) for t in terms],
        *[F.sum(F.col("sign") * t) for t in terms],
        *[F.sum(F.col("near") * terms[i] * terms[j]) for i, j in pairs],
    ).first()
    if not n:
        raise ValueError("no rows to fit")
    products = np.zeros((size, size))
    for (i, j), v in zip(pairs, sums[2 * size :], strict=True):
        products[i, j] = products[j, i] = v
    return n, near, squares, beyond, np.array(sums[:size]), np.array(sums[size : 2 * size]), products


def _solve(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The shortest solution in scaled units, so terms that follow from others do no harm."""
    unit = np.sqrt(np.diag(matrix))
    unit = np.where(unit > 0, unit, 1.0)
    return np.linalg.lstsq(matrix / np.outer(unit, unit), target / unit, rcond=1e-10)[0] / unit
