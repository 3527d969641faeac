"""Driver and car strengths against a dense solution, on made-up races."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from pitwall.operators.least_squares import two_way_effects
from pitwall.plans.strengths import RIDGE, driver_car_strengths


def dense(rows, ridge):
    """Effects of all first and second keys by the normal equations."""
    keys = sorted({("a", a) for a, _, _ in rows} | {("b", b) for _, b, _ in rows})
    at = {k: i for i, k in enumerate(keys)}
    design = np.zeros((len(rows), len(keys)))
    for i, (a, b, _) in enumerate(rows):
        design[i, at["a", a]] = design[i, at["b", b]] = 1
    found = np.linalg.solve(design.T @ design + ridge * np.eye(len(keys)), design.T @ np.array([v for *_, v in rows]))
    return dict(zip(keys, found))


def test_strengths_equal_the_dense_solution(spark):
    r = random.Random(11)
    races = [(k, 2000 + k % 4 if k != 29 else None) for k in range(30)]
    results, rows = [], []
    for race, season in races:
        field = r.sample(range(15), 1 if race == 28 else r.randint(2, 9)) + ([0] if race % 2 else [])  # driver 0 races most, at times twice
        order = [(r.randint(1, 9), 100 * race + k, d, d % 4) for k, d in enumerate(field)]  # ties in the order
        results += [(race, i, d, c, o) for o, i, d, c in order]
        if season and len(order) > 1:
            n = len(order)
            rows += [(d, (c, season), (n - place) / (n - 1) - 0.5) for place, (_, _, d, c) in enumerate(sorted(order), 1)]
    results += [(3, 9001, None, 1, 1), (3, 9002, 1, None, 1), (3, 9003, 1, 1, None), (999, 9004, 1, 1, 1)]  # say nothing
    got = driver_car_strengths(
        spark.createDataFrame(results, "race_id bigint, result_id bigint, driver_id bigint, constructor_id bigint, position_order int"),
        spark.createDataFrame(races, "race_id bigint, race_year int"),
    ).collect()
    want, counts = dense(rows, RIDGE), defaultdict(int)
    for a, b, _ in rows:
        counts["a", a] += 1
        counts["b", b] += 1
    found = {("a", g.id) if g.kind == "driver" else ("b", (g.id, g.season)): (g.results, g.strength) for g in got}
    assert {k: n for k, (n, _) in found.items()} == counts
    assert all(found[k][1] == pytest.approx(0.5 + want[k], abs=1e-9) for k in want)


def test_no_rows_have_no_effects(spark):
    a, b = two_way_effects(spark.createDataFrame([], "a int, b int, v double"), "a", "b", "v", 1.0)
    assert a.count() == b.count() == 0
    with pytest.raises(ValueError):
        two_way_effects(spark.createDataFrame([], "a int, b int, v double"), "a", "b", "v", 0)
