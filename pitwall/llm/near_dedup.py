"""Near-duplicate groups by probability MinHash, banding and exact verification.

Texts are sets of runs of five words; how often a run occurs in a text does
not count, neither for candidates nor for links.  A
sketch has ``REGISTERS`` registers; every run is a Poisson process whose
arrivals land in random registers, at a rate equal to its weight, and the
earliest arrival wins a register.  Two texts agree in a register with the
probability Jaccard similarity of their runs.  A text's processes stop once
they are later than all its registers, so long texts cost little more than
one arrival per run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.store import stored, stored_by
from pitwall.llm.words import Words, mix, sliced_words, windows
from pitwall.operators.graphs import connected_components

RUN_WORDS = 5
SIMILARITY = 0.8
#: Texts that agree in all registers of a band are compared: at similarity 0.8
#: one of the bands agrees with probability 0.9999.
BANDS = 24
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
#: Texts of a bucket that a later turn compares the others with.
HUBS = 4
#: Turns end when one finds no more links than this share of the texts it compared; all other pairs follow then.
FEW_LINKS = 0.01
#: Counters for how many texts have a run.  Runs that share one only make the search for rare runs less sharp.
COUNTERS = 1 << 20
#: Texts with a common run are dealt to tasks in blocks of about so many.
BLOCK_TEXTS = 1000
#: A text's outline has so many words of 64 bits.
OUTLINE = 8


def distinct_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of all texts in order: text and 48-bit hash."""
    hashes, at = windows(words, RUN_WORDS)
    keys = np.unique((words.texts[at].astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1)


def sketches(text: np.ndarray, runs: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Per text and register 32 bits of the run that arrives first; texts without runs get zeros."""
    # Time in the upper half, run in the lower: the minimum is the first arrival and says whose it is.
    first = np.full(n * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    time = np.zeros(len(runs))
    low = mix(runs) & np.uint64(0xFFFFFFFF)
    arrivals = done = 0
    while len(runs):
        arrivals = max(1, 2 * arrivals)
        index = np.arange(done, done + arrivals, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        random = mix(runs[:, None] * np.uint64(0xD1342543DE82EF95) + index)
        done += arrivals
        gaps = -np.log(((random >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52)
        times = time[:, None] + np.cumsum(gaps, axis=1) / weights[:, None]
        cells = text[:, None] * REGISTERS + (mix(random) % np.uint64(REGISTERS)).astype(np.int64)
        packed = (times.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | low[:, None]
        np.minimum.at(first, cells.ravel(), packed.ravel())
        latest = (first.reshape(n, REGISTERS).max(1) >> np.uint64(32))[text]
        on = packed[:, -1] >> np.uint64(32) <= latest
        text, runs, weights, low, time = text[on], runs[on], weights[on], low[on], times[on, -1]
    first[first == np.iinfo(np.uint64).max] = 0
    return (first & np.uint64(0xFFFFFFFF)).reshape(n, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """Per text a 64-bit key for each band."""
    bands = registers.reshape(len(registers), BANDS, BAND_REGISTERS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(BAND_REGISTERS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for words in sliced_words(batch.column(1)):
            n = len(words.counts)
            text, runs = distinct_runs(words)
            keys = band_keys(sketches(text, runs, np.ones(len(runs)), n))
            cuts = np.searchsorted(text, np.arange(n + 1))
            # 32 bits of each run are plenty to compare two texts.
            small = (runs >> np.uint64(16)).astype("<u4")
            sets = [small[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            same = [hashlib.md5(runs[a:b].tobytes()).digest() for a, b in zip(cuts[:-1], cuts[1:])]
            offsets = pa.array(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(at, n),
                    pa.array(same, pa.binary()),
                    pa.array(sets, pa.binary()),
                    pa.ListArray.from_arrays(offsets, pa.array(keys.ravel())),
                ],
                ["id", "same", "runs", "keys"],
            )
            at += n


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = []
        for a, b in zip(batch.column("runs"), batch.column("hub_runs")):
            x, y = (np.frombuffer(s.as_buffer(), "<u4") for s in (a, b))
            common = len(np.intersect1d(x, y, assume_unique=False))
            alike.append(common >= SIMILARITY * (len(x) + len(y) - common))
        chosen = pa.array(alike, pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column(c).filter(chosen) for c in ("a", "b")], ["src", "dst"])


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        runs = np.frombuffer(b"".join(batch.column("runs").to_pylist()), "<u4")
        counts += np.bincount(runs % COUNTERS, minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "texts"])


def _rare_runs(texts: DataFrame) -> DataFrame:
    """The rarest runs of every text, one of which any two similar texts have in common.

    A text of n runs shares at least 0.8 n with a similar one, and 1.6 / 1.8 n
    if that is no shorter.  So when both sort their runs alike, the first
    0.2 n + 1 of the longer text and the first 0.2 / 1.8 n + 1 of the shorter
    one have a run in common.  ``as_long`` and ``as_short`` are these runs, each
    with the number of a block: a text is in one block of a run as the longer
    text and meets all blocks as the shorter one.  ``outline`` has a bit for
    each remainder of runs, set if an odd number of them have it.
    """
    counted = texts.select("runs").mapInArrow(_count_runs, "counter bigint, texts bigint")
    table = counted.groupBy("counter").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(COUNTERS, np.int32)
    counts[table["counter"].to_numpy()] = np.minimum(table["texts"].to_numpy(), np.iinfo(np.int32).max)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, outlines, as_long, as_short = [], [], [], []
            for row, data in zip(batch.column("row").to_numpy(), batch.column("runs")):
                runs = np.frombuffer(data.as_buffer(), "<u4")
                n = len(runs)
                outlines.append(np.packbits(np.bincount(runs % (64 * OUTLINE), minlength=64 * OUTLINE) & 1).view(np.int64))
                runs = np.unique(runs)
                often = counts[runs % COUNTERS]
                order = np.lexsort((runs, often))[: int((1 - SIMILARITY) * n + 1e-6) + 1]
                few = int((1 - SIMILARITY) / (1 + SIMILARITY) * n + 1e-6) + 1
                few -= int((often[order[:few]] == 1).sum())
                order = order[often[order] > 1]  # no other text has the rest
                keys, blocks = runs[order].astype(np.int64) << 20, often[order] // BLOCK_TEXTS + 1
                own = (mix(np.full(1, row, np.uint64)) >> np.uint64(32)).astype(np.int64)
                sizes.append(n)
                as_long.append(keys + own % blocks)
                as_short.append(np.concatenate([key + np.arange(b) for key, b in zip(keys[:few], blocks)] or [keys[:0]]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("label"),
                    pa.array(sizes, pa.int64()),
                    pa.array(outlines, pa.list_(pa.int64())),
                    pa.array(as_long, pa.list_(pa.int64())),
                    pa.array(as_short, pa.list_(pa.int64())),
                ],
                ["row", "label", "size", "outline", "as_long", "as_short"],
            )

    return texts.select("row", "label", "runs").mapInArrow(
        pick, "row bigint, label bigint, size bigint, outline array<bigint>, as_long array<bigint>, as_short array<bigint>"
    )


def _candidates(texts: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of texts with different labels that can be similar.

    Every bit in which two outlines differ stands for a run that only one text
    has.  Similar texts of n runs in all differ in 0.2 / 1.8 n runs at most,
    so pairs with more such bits don't leave the join.
    """
    rare = stored(_rare_runs(texts), "rare-runs")

    def side(names: tuple[str, str, str, str], keys: str) -> DataFrame:
        row, label, size, bits = names
        outline = [F.col("outline")[k].alias(f"{bits}{k}") for k in range(OUTLINE)]
        return rare.select(F.col("row").alias(row), F.col("label").alias(label), F.col("size").alias(size), *outline, F.explode(keys).alias("key"))

    short, long = side(("a", "of_a", "less", "x"), "as_short"), side(("b", "of_b", "more", "y"), "as_long")
    differing = sum(F.bit_count(F.col(f"x{k}").bitwiseXOR(F.col(f"y{k}"))) for k in range(OUTLINE))
    most = (F.col("less") + F.col("more")) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    return (
        short.join(long, "key")
        .where((F.col("of_a") != F.col("of_b")) & F.col("less").between(F.col("more") * SIMILARITY - 1e-6, F.col("more")) & (differing <= most))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the group of near-duplicates it is in.

    Returns the id, ``group_id`` (the smallest id of the group), ``group_size``
    and ``kept``, true for one row of each group.  Texts are linked when 0.8 or
    more of their runs of five words are common to both, and links are
    followed from text to text.  Texts with the same runs are one text; that
    holds for all texts without words, null ones included.  Of repeated rows
    one stays; a null id sorts first.  Columns other than id and text are
    ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    # Runs take nearly as much room as the texts; in buckets they stay where they are in all joins by row.
    sketched = stored_by(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(_sketch, f"id {id_type}, same binary, runs binary, keys array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()),
        "row",
        "sketches",
    )
    # One row per distinct set of runs; ``text`` is the row that stands for it.
    texts = stored(
        sketched.groupBy("same").agg(F.min(F.struct("id", "row")).alias("best"), F.count(F.lit(1)).alias("copies"))
        .select("same", F.col("best.id").alias("id"), F.col("best.row").alias("row"), "copies"),
        "distinct-texts",
    )
    links = find_links(sketched, texts.select("row"))
    labels = connected_components(texts.select(F.col("row").alias("id")), links)
    classes = stored(texts.join(labels.withColumnRenamed("id", "row"), "row"), "classes")
    groups = classes.groupBy("label").agg(
        F.min(F.struct("id", "row")).alias("best"), F.sum("copies").alias("group_size")
    )
    standing = stored(classes.select("same", "label").join(groups, "label").drop("label"), "standing")
    return sketched.select("id", "row", "same").join(standing, "same").select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("group_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
    )


def _hubs(turn: int) -> Column:
    """The texts of a bucket that the others are compared with in a turn, as rows and labels.

    The first is the most central text; later ones are drawn at random, central texts more often.
    """
    at = F.struct("row", "label")
    if turn == 0:
        return F.array(F.max_by(at, F.struct("central", F.xxhash64("row"))))
    draws = []
    for k in range(HUBS):
        chance = (F.pmod(F.xxhash64("row", F.lit(turn * HUBS + k)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
        draws.append(F.min_by(at, F.struct(-F.log(chance) / F.pow("central", F.lit(2.0)), "row")))
    return F.array(*draws)


def find_links(sketched: DataFrame, distinct: DataFrame) -> DataFrame:
    """Links ``src``, ``dst`` that connect all similar texts, by row number.

    ``sketched`` has the ``runs`` and band ``keys`` of all rows, in buckets by
    ``row``; ``distinct`` lists the rows to compare.

    In every bucket of texts with a common band, all are compared with one of
    them, the hub, instead of with each other.  A text that shares bands with
    many others lies in the middle of its copies and makes the best hub.  Where
    a bucket's texts are not all connected yet, the next turn compares them
    with ``HUBS`` other ones, until a turn finds hardly any.  What is left are
    mostly texts that are less than similar, such as filled-in forms, with
    similar ones hidden among them: there every pair that can be similar is
    compared.
    """
    keys = sketched.select("row", "keys").join(distinct, "row", "left_semi").select("row", F.explode("keys").alias("key"))
    common = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    members = stored(
        keys.join(common, "key").groupBy("row").agg(F.sum("members").alias("central"), F.collect_list("key").alias("keys")),
        "members",
    ).withColumn("label", F.col("row"))
    sets = sketched.select("row", "runs")

    def similar(pairs: DataFrame) -> DataFrame:
        return stored(
            pairs.join(sets.withColumnRenamed("row", "a"), "a")
            .join(sets.toDF("b", "hub_runs"), "b")
            .mapInArrow(_verify, "src bigint, dst bigint"),
            "links",
        )

    found = None
    for turn in count():
        buckets = members.select("row", "label", "central", F.explode("keys").alias("key"))
        # A bucket whose texts are all connected is done.
        hubs = (
            buckets.groupBy("key")
            .agg(_hubs(turn).alias("hubs"), F.min("label").alias("low"), F.max("label").alias("high"))
            .where(F.col("low") != F.col("high"))
            .select("key", "hubs")
        )
        # Buckets of similar texts have hubs in common: a text meets each of its hubs once.
        left = stored(
            buckets.join(hubs, "key")
            .groupBy("row")
            .agg(
                F.first("label").alias("label"),
                F.first("central").alias("central"),
                F.collect_list("key").alias("keys"),
                F.array_distinct(F.flatten(F.collect_set("hubs"))).alias("hubs"),
            ),
            "open-texts",
        )
        pairs = (
            left.select(F.col("row").alias("a"), "label", F.explode("hubs").alias("hub"))
            .where(F.col("label") != F.col("hub.label"))
            .select("a", F.col("hub.row").alias("b"))
        )
        new = similar(pairs)
        found = new if found is None else found.unionByName(new)
        if new.count() <= left.count() * FEW_LINKS:
            return found.unionByName(similar(_candidates(left.select("row", "label").join(sets, "row"))))
        labels = connected_components(left.select(F.col("row").alias("id")), found).withColumnRenamed("id", "row")
        members = stored(left.select("row", "central", "keys").join(labels, "row"), "members")
