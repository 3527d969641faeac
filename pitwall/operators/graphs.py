"""Graph algorithms as iterated DataFrame joins: connected components and PageRank.

Vertices and edges are DataFrames; every iteration is one distributed join
and aggregation, and its result is checkpointed so the lineage stays short.
Only a convergence number per iteration reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest vertex id reachable from each vertex: columns ``id`` and ``label``.

    ``vertices`` has ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction suffices).  Two steps alternate until every component is a star
    around its smallest vertex: each vertex links its larger neighbours to the
    smallest one it knows, then its smaller neighbours and itself.  That takes
    a number of rounds that grows with the logarithm of the longest chain.
    Joins carry the links, so a vertex with very many can be split over tasks.
    """
    id_type = vertices.schema["id"].dataType
    links = edges.select(F.col("src").cast(id_type).alias("a"), F.col("dst").cast(id_type).alias("b"))
    links = links.where(F.col("a") != F.col("b")).distinct().checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        outward = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        outward = outward.distinct().checkpoint()
        # ``a`` is now the larger end of every link.
        least = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(least, "a")
        links = (
            inward.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b")))
            .distinct()
            .checkpoint()
        )
        # Stars: no vertex hangs on two others, or on one while others hang on it.
        ends = links.select(F.col("a").alias("v"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            links.select(F.col("b").alias("v"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        ends = ends.groupBy("v").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty():
            break
    found = vertices.select("id").join(links.withColumnRenamed("a", "id"), "id", "left")
    return found.select("id", F.coalesce("b", "id").alias("label"))


def pagerank_from_rows(
    placed: DataFrame, damping: float = 0.85, tol: float = 1e-10
) -> DataFrame:
    """PageRank over the "finished ahead of" graph, computed from finishing rows.

    ``placed`` has ``race_id``, ``driver_id`` and ``position``.  In every
    race each row links to every row placed ahead of it.  Those links are
    never materialised: the share a driver receives in a race is the sum of
    ``PR(u) / W(u)`` over the rows behind it, a running sum over the race's
    rows in position order, so a race of n rows costs n, not n squared.
    Drivers with no outgoing link spread their rank evenly.  Rounds go on until
    the scores change by less than ``tol`` in all; a damping below 1 ensures that.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    rows = placed.select("race_id", "driver_id", "position").checkpoint()
    in_race = Window.partitionBy("race_id").orderBy("position")
    ahead_count = F.count(F.lit(1)).over(in_race.rangeBetween(Window.unboundedPreceding, -1))
    out_weight = (
        rows.select("driver_id", ahead_count.alias("ahead"))
        .groupBy("driver_id")
        .agg(F.sum("ahead").cast("double").alias("w"))
        .checkpoint()
    )
    n = out_weight.count()
    if n == 0:
        return out_weight.select("driver_id", F.lit(0.0).alias("score"))
    ranks = out_weight.select("driver_id", "w", F.lit(1.0 / n).alias("pr")).checkpoint()
    while True:
        dangling = ranks.where(F.col("w") == 0).agg(F.sum("pr")).first()[0] or 0.0
        x = F.when(F.col("w") > 0, F.col("pr") / F.col("w")).otherwise(F.lit(0.0))
        share = rows.join(ranks.select("driver_id", x.alias("x")), "driver_id")
        behind = F.sum("x").over(in_race.rangeBetween(1, Window.unboundedFollowing))
        received = (
            share.select("driver_id", behind.alias("got"))
            .groupBy("driver_id")
            .agg(F.sum(F.coalesce("got", F.lit(0.0))).alias("got"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            ranks.select("driver_id", "w", F.col("pr").alias("old"))
            .join(received, "driver_id", "left")
            .select(
                "driver_id", "w", "old",
                (F.lit(base) + F.lit(damping) * F.coalesce("got", F.lit(0.0))).alias("pr"),
            )
            .checkpoint()
        )
        delta = new.agg(F.sum(F.abs(F.col("pr") - F.col("old")))).first()[0]
        ranks = new.select("driver_id", "w", "pr")
        if delta < tol:
            break
    return ranks.select("driver_id", F.col("pr").alias("score"))
