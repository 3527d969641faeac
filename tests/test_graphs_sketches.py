"""Graph jobs against brute force; sketches against exact answers and their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.operators import graphs, sketches
from pitwall.plans.drops import Drops


def test_components_match_union_find(spark, data_dir):
    landing = str(data_dir / "sf0.001")
    got = {r.driver_id: (r.component, r.component_size) for r in jobs.teammate_components(spark, landing).collect()}
    rows = Drops.from_landing(spark, landing).stored("results").where(F.col("driver_id").isNotNull()).collect()
    parent = {r.driver_id: r.driver_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    teams = defaultdict(set)
    for r in rows:
        teams[(r.race_id, r.constructor_id)].add(r.driver_id)
    for members in teams.values():
        m = sorted(members)
        for other in m[1:]:
            a, b = find(m[0]), find(other)
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    assert got == expected


def test_components_on_a_chain(spark):
    v = spark.createDataFrame([(i,) for i in range(1, 8)], "id BIGINT")
    e = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (7, 6)], "src BIGINT, dst BIGINT")
    got = {r.id: r.label for r in graphs.connected_components(v, e).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 2, 5: 2, 6: 6, 7: 6}


def test_pagerank_matches_power_iteration(spark, data_dir):
    landing = str(data_dir / "sf0.001")
    got = {r.driver_id: r.score for r in jobs.driver_beat_rank(spark, landing).collect()}
    rows = (Drops.from_landing(spark, landing).stored("results")
            .where(F.col("driver_id").isNotNull() & F.col("position").isNotNull()).collect())
    ids = sorted({r.driver_id for r in rows})
    at = {d: i for i, d in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    races = defaultdict(list)
    for r in rows:
        races[r.race_id].append((r.position, r.driver_id))
    for placed in races.values():
        for pu, u in placed:
            for pv, v in placed:
                if pu > pv:
                    w[at[u], at[v]] += 1
    out = w.sum(axis=1)
    pr = np.full(n, 1.0 / n)
    for _ in range(500):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += pr[i] * w[i] / out[i]
        new = 0.15 / n + 0.85 * (flow + pr[out == 0].sum() / n)
        if np.abs(new - pr).sum() < 1e-13:
            pr = new
            break
        pr = new
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    for d in ids:
        assert math.isclose(got[d], pr[at[d]], rel_tol=1e-6, abs_tol=1e-9)


def test_heavy_hitters_within_bound(spark, data_dir):
    laps = Drops.from_landing(spark, str(data_dir / "sf0.01")).raw("lap_times")
    exact = Counter(r.driverId for r in laps.select("driverId").collect())
    n = sum(exact.values())
    counters = 20  # small on purpose, so the summaries are pruned
    got = sketches.heavy_hitters(laps.repartition(8), "driverId", top=10, counters=counters).collect()
    bound = n / (counters + 1) * 1.0
    for r in got:
        assert 0 <= exact[r.value] - r.estimate <= bound
    listed = {r.value for r in got}
    assert all(v in listed for v, c in exact.items() if c > 0.05 * n)


def test_quantiles_and_distinct_are_within_bounds(spark, data_dir):
    landing = str(data_dir / "sf0.01")
    q = {r.circuit_id: r for r in jobs.approx_lap_quantiles(spark, landing).collect()}
    d = Drops.from_landing(spark, landing)
    laps = d.stored("lap_times").where(F.col("milliseconds").isNotNull()).join(
        d.latest("races").select("race_id", "circuit_id"), "race_id").collect()
    by = defaultdict(list)
    for r in laps:
        if r.circuit_id is not None:
            by[r.circuit_id].append(r.milliseconds)
    for cid, values in by.items():
        values.sort()
        n = len(values)
        assert q[cid].n == n
        for qq, got in ((0.5, q[cid].p50_ms), (0.9, q[cid].p90_ms)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            target = math.ceil(qq * n)
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1
    seasons = {r.race_year: r.drivers for r in jobs.approx_season_drivers(spark, landing).collect()}
    starts = d.stored("results").where(F.col("driver_id").isNotNull()).join(
        d.latest("races").select("race_id", "race_year"), "race_id")
    exact = {r.race_year: r.n for r in starts.groupBy("race_year").agg(F.count_distinct("driver_id").alias("n")).collect()}
    assert seasons.keys() == exact.keys()
    assert all(abs(seasons[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_sample_is_reproducible_and_even(spark, data_dir):
    landing = str(data_dir / "sf0.01")
    a = jobs.sample_laps_by_season(spark, landing, fraction=0.05, seed=7)
    b = jobs.sample_laps_by_season(spark, landing, fraction=0.05, seed=7)
    ka = sorted((r.race_id, r.driver_id, r.lap) for r in a.collect())
    assert ka == sorted((r.race_id, r.driver_id, r.lap) for r in b.collect())
    assert len(ka) == len(set(ka))
    d = Drops.from_landing(spark, landing)
    seasons = {r.race_year: r.n for r in d.stored("lap_times").join(
        d.latest("races").select("race_id", "race_year"), "race_id").groupBy("race_year").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    got = Counter(r.race_year for r in a.collect())
    for y, n in seasons.items():
        assert abs(got[y] - n * 0.05) <= 4 * math.sqrt(n * 0.05 * 0.95) + 1
