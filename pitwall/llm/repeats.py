"""Remove byte strings that repeat anywhere in the corpus, by suffix arrays.

A suffix array of a whole corpus does not fit in a task.  Equal strings of
``LENGTH`` bytes contain the same bytes of ``GRAM`` length with the lowest hash,
so the corpus falls into short passages by that hash, and strings can only
repeat between passages of one group.  Passages that are alone drop out,
equal passages repeat as a whole, and the others are compared in a suffix
array: its intervals of common prefixes are scanned with a stack, and an
interval whose members differ in the byte before them is a repeat that cannot
be longer to the left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.store import stored
from pitwall.llm.words import byte_hashes, slices, text_bytes

LENGTH = 200
GRAM = 64
#: Different passages of one group that are compared in one suffix array.  The
#: strings of larger groups are counted one by one, as are those of groups with
#: a passage that repeats itself.
MOST_PASSAGES = 20_000
#: Bytes of passages in one suffix array, but for the last group added to it.
ARRAY_BYTES = 4 << 20


def _lowest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    low, done = hashes, 1
    while 2 * done <= width:
        low, done = np.minimum(low[:-done], low[done:]), 2 * done
    return np.minimum(low[: len(low) - (width - done)], low[width - done :]) if done < width else low


def _holds_twice(grams: np.ndarray, low: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether a passage has its lowest gram twice, so that strings may repeat within it."""
    width = LENGTH - GRAM + 1
    edge = np.zeros(width - 1, np.uint64)
    # Grams that are the lowest of some string: the highest of the minima over them is themselves.
    highest = ~_lowest(~np.concatenate((edge, low, edge)), width)
    lowest = np.flatnonzero(highest == grams)
    pairs = np.flatnonzero(grams[lowest[1:]] == grams[lowest[:-1]])
    left, right = lowest[pairs], lowest[pairs + 1]
    twice = np.zeros(len(first), bool)
    if len(pairs):
        runs, at = np.arange(len(first)), np.searchsorted(left, first)
        while len(runs):
            near = at < len(left)
            runs, at = runs[near], at[near]
            near = right[at] <= last[runs] + width - 1
            runs, at = runs[near], at[near]
            same = grams[left[at]] == low[first[runs]]
            twice[runs[same]] = True
            runs, at = runs[~same], at[~same] + 1
    return twice


def passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts with the same lowest gram.

    Returns for each: text, group, content, first and last start, and whether
    strings may repeat within it.  Starts count from the beginning of their text.
    """
    none = (*[np.zeros(0, np.int64)] * 5, np.zeros(0, bool))
    if len(data) < LENGTH:
        return none
    hashes = byte_hashes(data)
    grams = hashes.between(np.arange(len(data) - GRAM + 1), GRAM)
    low = group = _lowest(grams, LENGTH - GRAM + 1)
    start = np.arange(len(group))
    text = np.searchsorted(bounds, start, "right") - 1
    whole = start + LENGTH <= bounds[text + 1]
    start, text, group = start[whole], text[whole], group[whole]
    if not len(start):
        return none
    new = np.flatnonzero(np.concatenate(([True], (group[1:] != group[:-1]) | (text[1:] != text[:-1]))))
    first, last, text = start[new], start[np.concatenate((new[1:], [len(start)])) - 1], text[new]
    content = hashes.between(first, last - first + LENGTH)
    twice = _holds_twice(grams, low, first, last)
    return text, group[new].view(np.int64), content.view(np.int64), first - bounds[text], last - bounds[text], twice


def longest_repeats(common: list[int], before: list[int]) -> list[int]:
    """Per suffix the length of the longest repeat that begins there, or 0.

    ``common[i]`` is the length of the common prefix of the suffixes ``i`` and
    ``i + 1``, ``before[i]`` the byte before suffix ``i``.
    """
    found = [0] * len(before)
    stack: list[list] = []  # intervals: common length, byte before (-1: several), suffixes without a repeat yet
    for i, byte in enumerate(before):
        node = [1 << 60, byte, [i]]
        following = common[i] if i < len(common) else 0
        while node[0] > following:
            if node[1] == -1:
                for k in node[2]:
                    found[k] = node[0]
                node[2] = []
            if stack and stack[-1][0] >= following:
                parent = stack.pop()
                parent[1] = parent[1] if parent[1] == node[1] else -1
                parent[2] += node[2]
                node = parent
            else:
                node = [following, node[1], node[2]]
        stack.append(node)
    return found


def _common(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    different = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (different.bit_length() + 7) // 8


def repeats(contents: list[bytes]) -> tuple[list[int], list[int], list[int]]:
    """Maximal repeats between and within passages: passage, start and length of every occurrence."""
    data = np.frombuffer(b"".join(contents), np.uint8)
    ends = np.cumsum([len(c) for c in contents])
    counts = np.diff(ends, prepend=0) - LENGTH + 1
    owner = np.repeat(np.arange(len(contents)), counts)
    begin = ends - counts - LENGTH + 1
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = begin[owner] + place
    # Suffixes in the order of their first LENGTH bytes' hash: that keeps those with a common prefix together.
    prefix = byte_hashes(data).between(start, LENGTH)
    order = np.argsort(prefix)
    prefix = prefix[order]
    runs = np.flatnonzero(np.concatenate(([True], prefix[1:] != prefix[:-1])))
    # What stands before a passage is not known, so it differs from everything.
    before = np.where(place == 0, 256 + owner, data[start - 1])[order]
    several = np.minimum.reduceat(before, runs) != np.maximum.reduceat(before, runs)
    found: tuple[list[int], list[int], list[int]] = ([], [], [])
    for a, b in zip(runs[several], np.append(runs[1:], len(order))[several]):
        members = [(contents[owner[k]][place[k] :], int(k), int(x)) for k, x in zip(order[a:b], before[a:b])]
        members.sort()
        common = [_common(x[0], y[0]) for x, y in zip(members, members[1:])]
        for (_, k, _), length in zip(members, longest_repeats(common, [m[2] for m in members])):
            if length >= LENGTH:
                found[0].append(int(owner[k]))
                found[1].append(int(place[k]))
                found[2].append(length)
    return found


def _find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column(2))
        for i, j in slices(bounds):
            text, *columns = passages(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
            rows = pa.array(text + i)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), *map(pa.array, columns)],
                ["id", "version", "group", "content", "first", "last", "twice"],
            )


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, groups, counted, firsts, contents = [], [], [], [], []
        for row, (text, wanted) in enumerate(zip(batch.column(2), batch.column(3).to_pylist())):
            data = text.as_py().encode()
            for p in wanted:
                rows.append(row)
                groups.append(p["group"])
                counted.append(p["counted"])
                firsts.append(p["first"])
                contents.append(data[p["first"] : p["last"] + LENGTH])
        taken = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(groups, pa.int64()),
                pa.array(counted, pa.bool_()),
                batch.column(0).take(taken),
                batch.column(1).take(taken),
                pa.array(firsts, pa.int64()),
                pa.array(contents, pa.binary()),
            ],
            ["group", "counted", "id", "version", "first", "content"],
        )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix arrays over whole groups; rows come in order of their group."""
    held: list[pa.RecordBatch] = []
    size = 0

    def result() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        passage, place, length = repeats(table["content"].to_pylist())
        rows = table.select(["id", "version", "first"]).take(pa.array(passage, pa.int64()))
        first = rows["first"].to_numpy() + np.array(place, np.int64)
        columns = [rows[c].combine_chunks() if len(rows) else pa.array([], rows[c].type) for c in ("id", "version")]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(first), pa.array(first + np.array(length, np.int64))], ["id", "version", "first", "end"]
        )

    for batch in batches:
        groups = batch.column("group").to_numpy()
        if size >= ARRAY_BYTES and len(groups):
            # Finish the group that the last batch broke off, then start anew.
            same = int(np.searchsorted(groups != held[-1].column("group")[-1].as_py(), True))
            held.append(batch.slice(0, same))
            batch = batch.slice(same)
            if len(batch):
                yield result()
                held, size = [], 0
        if len(batch):
            held.append(batch)
            size += batch.column("content").nbytes
    if held:
        yield result()


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per different string of a passage, and places of those it has several times."""
    for batch in batches:
        for row, content in enumerate(batch.column("content")):
            data = np.frombuffer(content.as_buffer(), np.uint8)
            strings = byte_hashes(data).between(np.arange(len(data) - LENGTH + 1), LENGTH).view(np.int64)
            values, place, which, times = np.unique(strings, return_index=True, return_inverse=True, return_counts=True)
            several = np.diff(np.concatenate(([0], times[which] > 1, [0])).astype(np.int8))
            begin, end = np.flatnonzero(several == 1), np.flatnonzero(several == -1)
            first = np.concatenate((place, begin)) + batch.column("first")[row].as_py()
            length = np.concatenate((np.ones(len(place), np.int64), end - begin)) + LENGTH - 1
            rows = pa.array(np.full(len(first), row))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(rows),
                    batch.column("version").take(rows),
                    pa.array(first),
                    pa.array(first + length),
                    pa.array([*values.tolist(), *[None] * len(begin)], pa.int64()),
                ],
                ["id", "version", "first", "end", "string"],
            )


def find_repeats(docs: DataFrame) -> DataFrame:
    """Every place of a repeated string: ``id``, ``version``, ``first`` and ``end`` byte.

    ``docs`` has ``id``, ``version`` (a hash of the text, which tells rows with
    equal ids apart) and ``text`` without nulls.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    found = docs.mapInArrow(
        _find_passages,
        f"id {id_type}, version bigint, group bigint, content bigint, first bigint, last bigint, "
        "twice boolean",
    )
    # One shuffle by group serves all of these.
    group, content = Window.partitionBy("group"), Window.partitionBy("group", "content")
    shared = stored(
        found.withColumn("copies", F.count(F.lit(1)).over(content))
        .withColumn("number", F.row_number().over(content.orderBy("id", "version", "first")))
        .withColumn("members", F.count(F.lit(1)).over(group))
        .withColumn("contents", F.sum((F.col("number") == 1).cast("bigint")).over(group))
        .withColumn("counted", F.max("twice").over(group) | (F.col("contents") > MOST_PASSAGES))
        .where((F.col("members") > 1) | F.col("twice"))
        .drop("content", "members", "twice"),
        "passages",
    )
    whole = shared.where(F.col("copies") > 1).select("id", "version", "first", (F.col("last") + LENGTH).alias("end"))
    wanted = (
        shared.where((F.col("number") == 1) & ((F.col("contents") > 1) | F.col("counted")))
        .groupBy("id", "version")
        .agg(F.collect_list(F.struct("group", "counted", "first", "last")).alias("wanted"))
    )
    cut = stored(
        docs.join(
            wanted.withColumnsRenamed({"id": "of", "version": "of_version"}),
            F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")),
        )
        .select("id", "version", "text", "wanted")
        .mapInArrow(
            _cut_passages, f"group bigint, counted boolean, id {id_type}, version bigint, first bigint, content binary"
        ),
        "passage-contents",
    )
    span = f"id {id_type}, version bigint, first bigint, end bigint"
    compared = cut.where(~F.col("counted")).repartition("group").sortWithinPartitions("group").mapInArrow(_compare, span)
    strings = cut.where("counted").mapInArrow(_strings, f"id {id_type}, version bigint, first bigint, end bigint, string bigint")
    again = strings.groupBy("string").count().where(F.col("count") > 1).select("string")
    places = ["id", "version", "first", "end"]
    elsewhere, within = strings.join(again, "string").select(places), strings.where(F.col("string").isNull()).select(places)
    return whole.unionByName(compared).unionByName(elsewhere).unionByName(within)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for text, firsts, ends in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            data = text.as_py().encode()
            rest, at, count = [], 0, 0
            for first, end in sorted(zip(firsts or [], ends or [])):
                if first > at or not count:
                    rest.append(data[at:first])
                    count += 1
                at = max(at, end)
            rest.append(data[at:])
            rest = b"".join(rest)
            sizes.append(len(data))
            removed.append(len(data) - len(rest))
            spans.append(count)
            kept.append(rest)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                *[pa.array(x, pa.int64()) for x in (sizes, removed, spans)],
                pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                pa.array(kept, pa.binary()),
            ],
            ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes of repeated strings.

    A byte goes if a string of 200 bytes that covers it also begins anywhere
    else, in the same text or another.  Texts are judged as they are, not by
    what is left of others, so no copy of a repeated passage stays.  Returns
    the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept_sha256`` and ``kept``, the remaining bytes, which may begin or end
    inside a character.  Null texts are empty; repeated rows are repeats of
    each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    # Repeated rows have the same spans, so one of each will do.
    spans = find_repeats(rows).groupBy("id", "version").agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    spans = spans.select(F.col("id").alias("of"), F.col("version").alias("of_version"), F.col("spans.first").alias("firsts"), F.col("spans.end").alias("ends"))
    id_type = rows.schema["id"].dataType.simpleString()
    return (
        rows.join(spans, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
        .select("id", "text", "firsts", "ends")
        .mapInArrow(
            _remove,
            f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary",
        )
        .withColumnRenamed("id", id_col)
    )
