"""Mix sources to target weights by hash thresholds.

Every document has a fixed pseudo-random number.  A source that should give
less than all its words takes the documents below a threshold; one that
should give more takes everything several times and the documents below a
threshold once more.  The threshold comes from word counts by source and
range of numbers: only the range in which the budget runs out is split
further, so no document is ever sorted.  A source's few large documents spend
their share of the budget first, by a threshold of their own; the others then
make up for the document that missed or broke that share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Each pass splits a range of numbers into this many.
_STEP_BITS = 12
_STEPS = 5
#: A document is large if it holds more than this part of its source's words.
LARGE = 0.01


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source, from ``source`` and ``source_size``.

    Sources in code point order, null last, get the weights in turn.  Together
    they share all words; a source stops at ``most`` times its size, and the
    rest is shared by weight among the others.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn]).withColumn(
        "most", F.col("source_size") * F.lit(float(most))
    )
    # Sources are full in order of most / weight.  With those before a source
    # full, the others get ``level`` per unit of weight; the highest level that
    # does not fill the source it was computed at is the common one.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full_before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full_before) / weight_left
    return (
        weighed.withColumn("level", level)
        .withColumn("common", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.coalesce(F.least("most", F.col("common") * F.col("weight")), F.lit(0.0)).alias("target"),
        )
    )


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    most: int = MOST_REPEATS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns the id, ``size`` (words; null text: 0), ``source_size``,
    ``target`` of its source, ``copies`` and ``taken`` (words, repeats
    counted).  Reruns agree, as a document's number depends on its id alone;
    rows with equal ids are taken alike.  A null source is a source of its own.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - _STEP_BITS * _STEPS).alias("number"),
        ),
        "sizes",
    )
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    wanted = stored(
        targets(by_source, weights, most)
        .withColumn("whole", whole.cast("int"))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("large", F.floor(F.col("source_size") * F.lit(LARGE))),
        "targets",
    )
    terms = wanted.withColumnRenamed("source", "of")
    dealt = sized.join(terms, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    once_more = F.when(F.col("size") > F.col("large"), F.col("number") < F.col("large_limit")).otherwise(
        F.col("number") < F.col("limit")
    )
    limits = thresholds(dealt, wanted).withColumnRenamed("source", "of")
    copies = F.col("whole") + F.coalesce(once_more.cast("int"), F.lit(0))
    return (
        dealt.join(limits, F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("copies", copies)
        .select(
            F.col("id").alias(id_col),
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("size") * F.col("copies")).alias("taken"),
        )
    )


def thresholds(dealt: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source the numbers below which documents add up to about its ``budget``.

    ``large_limit`` holds for documents of more than ``large`` words, ``limit``
    for the others; either is null where a source has no such documents.
    """
    large = dealt.where(F.col("size") > F.col("large"))
    share = (
        large.groupBy("source", "budget", "source_size")
        .agg(F.sum("size").alias("words"))
        .select("source", (F.col("budget") * F.col("words") / F.col("source_size")).alias("budget"))
    )
    first = boundary(large, share).withColumnsRenamed({"source": "of", "limit": "large_limit"})
    rest = (
        wanted.join(first, F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("budget", F.col("budget") - F.coalesce(F.col("spent"), F.lit(0)))
        .select("source", "budget", "large_limit")
    )
    second = boundary(dealt.where(F.col("size") <= F.col("large")), rest.select("source", "budget"))
    second = second.select(F.col("source").alias("of"), "limit")
    return rest.join(second, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "large_limit", "limit")


def boundary(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the ``limit`` below which documents ``spent`` about its ``budget``.

    The document on which the budget runs out is in if that comes nearer.
    """
    rows = sized.select("source", "size", "number")
    edge = budgets.select(
        F.col("source").alias("of"), "budget", F.lit(0).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("spent")
    )
    for bits in range(_STEP_BITS * (_STEPS - 1), -1, -_STEP_BITS):
        # A range holds 2^bits numbers; in the last pass that is one.
        ranges = (
            rows.join(edge, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("step", F.shiftright(F.col("number") - F.col("low"), bits))
            .where(F.col("step").between(0, (1 << _STEP_BITS) - 1))
            .groupBy("source", "budget", "low", "spent", "step")
            .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("documents"))
        )
        before = F.sum("words").over(Window.partitionBy("source").orderBy("step")) - F.col("words") + F.col("spent")
        at = stored(
            ranges.withColumn("before", before)
            .where(F.col("before") <= F.col("budget"))
            .groupBy("source", "budget", "low")
            .agg(F.max_by(F.struct("step", "before", "words", "documents"), "step").alias("at"))
            .select(
                "source",
                "budget",
                (F.col("low") + F.col("at.step") * F.lit(1 << bits)).alias("low"),
                F.col("at.before").alias("spent"),
                "at.words",
                "at.documents",
            ),
            "boundary",
        )
        if at.where(F.col("documents") > 1).isEmpty():
            break
        edge = at.select(F.col("source").alias("of"), "budget", "low", "spent")
    taken = (F.col("spent") + F.col("words") / 2 <= F.col("budget")).cast("bigint")
    return at.select(
        "source",
        (F.col("low") + taken * F.lit(1 << bits)).alias("limit"),
        (F.col("spent") + taken * F.col("words")).alias("spent"),
    )
