"""The tree of beginnings that conversations have in common.

Turns are numbered by a dictionary, so that a conversation is a row of
numbers.  The rows are sorted and dealt to shards by range.  Every shard builds
a ternary search tree of its rows, the middle row first, which keeps the tree
balanced, and adds up the figures of its nodes in one pass over them.

A node is in two neighbouring shards only if it is a beginning of the last row
of one and of the first row of the next.  Nodes on a shard's first and last row
are therefore merged by what they stand for, less what two neighbours both
counted; all others are finished.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.store import stored

#: About how many turns one shard holds.
SHARD_TURNS = 250_000
#: Ids of conversations that end at one node are handed on in texts of so many.
ENDS_TOGETHER = 10_000
WORD = r"[^\x20\x09-\x0D]+"

FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
#: What a shard tells: its nodes, which conversations end at those that may be split, and its first and last row.
_SHARD_COLUMNS = {
    "kind": "string",
    "shard": "int",
    "key": "binary",
    "parent_key": "binary",
    "id": "id",
    "parent_id": "id",
    "depth": "bigint",
    **dict.fromkeys(FIGURES, "bigint"),
    "ends_sha256": "string",
    "part": "bigint",
    "ends": "string",
    "first_row": "array<bigint>",
    "last_row": "array<bigint>",
    "words": "array<bigint>",
}
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}


def coded_conversations(
    turns: DataFrame, conversations: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str
) -> DataFrame:
    """One row per conversation: ``id``, ``path`` (its turns' numbers in order) and ``words`` (per turn)."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    said = stored(
        turns.where(F.col(id_col).isNotNull()).select(
            F.col(id_col).alias("id"),
            F.struct(F.col(turn_col).alias("turn"), role.alias("role"), F.xxhash64(text).alias("text")).alias("at"),
            # The length tells where the role ends.
            F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("digest"),
            F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
        ),
        "turns",
    )
    dictionary = stored(said.select("digest").distinct().withColumn("code", F.monotonically_increasing_id()), "turn-dictionary")
    coded = said.join(dictionary, "digest").select("id", F.struct("at", "code", "words").alias("told"))
    rows = coded.groupBy("id").agg(F.sort_array(F.collect_list("told")).alias("told"))
    if conversations is not None:
        rows = conversations.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct().join(rows, "id", "left")
    return rows.select(
        "id",
        F.coalesce(F.col("told.code"), F.array().cast("array<bigint>")).alias("path"),
        F.coalesce(F.col("told.words"), F.array().cast("array<bigint>")).alias("words"),
    )


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    A node of depth d stands for the first d turns, by role and text, of its
    members.  Returns the smallest member's id, ``depth``, ``parent_`` and
    that id for the node one turn shorter (null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (nodes without children in its
    subtree, itself included), ``saved_tokens`` (words that need not be
    processed again: summed over its subtree, those of the last turn for every
    member but one) and ``ends_sha256`` of the ids of members that have no
    further turn, in order and joined by commas.

    ``conversations`` may list ids that count even if they have no turns.
    Turns are in order of number, null first, then of role and text; null
    roles and texts are empty; repeated rows are repeated turns.  Turns without
    a conversation's id belong to none and are left out.  Without
    conversations there are no nodes.  A conversation is a row of numbers, so
    it has to fit in a task's memory.
    """
    rows = stored(coded_conversations(turns, conversations, id_col, turn_col, role_col, text_col), "coded-conversations")
    n_turns = rows.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    # The id takes part in the order, so that equal conversations can be split over shards.
    order = ["path", "id"]
    id_type = rows.schema["id"].dataType.simpleString()
    schema = ", ".join(f"{c} {id_type if kind == 'id' else kind}" for c, kind in _SHARD_COLUMNS.items())
    shards = stored(
        rows.repartitionByRange(max(1, -(-n_turns // SHARD_TURNS)), *order).sortWithinPartitions(*order).mapInArrow(_shard, schema),
        "shards",
    )
    nodes = shards.where(F.col("kind") == "node")

    # One row per shard, beside the last row of the shard before.
    edges = shards.where(F.col("kind") == "edge").withColumn("before", F.lag("last_row").over(Window.orderBy("shard")))
    twice = (
        edges.where(F.col("before").isNotNull())
        .select("before", "first_row", "words")
        .mapInArrow(_counted_twice, "key binary, " + ", ".join(f"{c} bigint" for c in FIGURES))
    )
    totals = (
        nodes.where(F.col("key").isNotNull())
        .select("key", "id", "depth", "parent_key", *FIGURES)
        .unionByName(twice, allowMissingColumns=True)
        .groupBy("key")
        .agg(*[F.min(c).alias(c) for c in ("id", "depth", "parent_key")], *[F.sum(c).alias(c) for c in FIGURES])
    )
    ends = (
        shards.where(F.col("kind") == "ends")
        .select("key", "shard", "part", "ends")
        .repartition("key")
        .sortWithinPartitions("key", "shard", "part")
        .mapInArrow(_digest_ends, "key binary, ends_sha256 string")
    )
    none = F.lit(hashlib.sha256().hexdigest())
    split = stored(totals.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none)), "split-nodes")

    columns = ["id", "depth", "parent_id", *FIGURES, "ends_sha256"]
    whole = nodes.where(F.col("key").isNull())
    parents = split.select(F.col("key").alias("parent_key"), F.col("id").alias("parent_id"))
    hanging = whole.where(F.col("parent_key").isNotNull()).drop("parent_id").unionByName(split, allowMissingColumns=True)
    found = whole.where(F.col("parent_key").isNull()).select(columns).unionByName(hanging.join(parents, "parent_key", "left").select(columns))
    return found.toDF(id_col, "depth", f"parent_{id_col}", *FIGURES, "ends_sha256")


def beginnings(row: np.ndarray) -> list[bytes]:
    """A key for each beginning of a row, the empty one first."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for code in row.astype("<i8"):
        digest.update(code.tobytes())
        keys.append(digest.digest())
    return keys


class SearchTree:
    """A ternary search tree over rows of numbers.

    A node has a turn's number, nodes for smaller and larger numbers in its
    place, and one for the turn after it.
    """

    def __init__(self) -> None:
        self.code, self.less, self.more, self.next = [0], [0], [0], [0]

    def insert(self, row: list[int]) -> int:
        """The node at the end of ``row``, which is added where it is missing.  Node 0 is the empty row."""
        code, less, more, after = self.code, self.less, self.more, self.next
        at = 0
        for turn in row:
            links, place = after, at
            while (at := links[place]) and code[at] != turn:
                links, place = (less if turn < code[at] else more), at
            if not at:
                at = links[place] = len(code)
                code.append(turn)
                for new in (less, more, after):
                    new.append(0)
        return at

    def walk(self) -> Iterator[tuple[int, int]]:
        """Nodes after their parents, with these, in the order of the rows."""
        yield 0, -1
        waiting = [(self.next[0], 0, False)]
        while waiting:
            at, parent, smaller_done = waiting.pop()
            if not at:
                continue
            if smaller_done:
                yield at, parent
                waiting += [(self.more[at], parent, False), (self.next[at], at, False)]
            else:
                waiting += [(at, parent, True), (self.less[at], parent, False)]


def median_order(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard's rows, which come in order."""
    filled = [batch for batch in batches if batch.num_rows]
    if not filled:
        return
    table = pa.Table.from_batches(filled).combine_chunks()
    shard, types = TaskContext.get().partitionId(), _ARROW_TYPES | {"id": table.schema.field("id").type}
    ids, paths = table["id"].to_pylist(), table["path"].chunk(0)
    codes, bounds = paths.flatten().to_numpy(), np.append(0, np.cumsum(paths.value_lengths().to_numpy()))
    words = dict(zip(codes.tolist(), table["words"].chunk(0).flatten().to_pylist()))
    rows = [codes[a:b] for a, b in zip(bounds, bounds[1:])]
    # Equal rows are one after the other.
    starts = [k for k in range(len(rows)) if not k or not np.array_equal(rows[k - 1], rows[k])] + [len(rows)]

    tree = SearchTree()
    members, smallest, ends = {}, {}, {}
    for k in median_order(len(starts) - 1):
        a, b = starts[k], starts[k + 1]
        at = tree.insert(rows[a].tolist())
        members[at], smallest[at], ends[at] = b - a, ids[a], range(a, b)

    size = len(tree.code)
    nodes = list(tree.walk())
    up, depth = [-1] * size, [0] * size
    for at, parent in nodes[1:]:
        up[at], depth[at] = parent, depth[parent] + 1
    n_convs, first = [members.get(k, 0) for k in range(size)], [smallest.get(k) for k in range(size)]
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for at, parent in reversed(nodes):
        leaves[at] = leaves[at] or 1
        if at:
            saved[at] += (n_convs[at] - 1) * words[tree.code[at]]
            n_convs[parent] += n_convs[at]
            children[parent] += 1
            leaves[parent] += leaves[at]
            saved[parent] += saved[at]
            if first[parent] is None or first[at] < first[parent]:
                first[parent] = first[at]

    # Nodes on the first and the last row may have more members in other shards.
    key: list[bytes | None] = [None] * size
    for row in (rows[0], rows[-1]):
        at = tree.insert(row.tolist())
        for name in reversed(beginnings(row)):
            key[at], at = name, up[at]

    digests: list[str | None] = [None] * size
    for at in range(size):
        if key[at] is None:
            digests[at] = hashlib.sha256(",".join(str(ids[k]) for k in ends.get(at, ())).encode()).hexdigest()
    parts = [(key[at], a, [ids[k] for k in ends[at][a : a + ENDS_TOGETHER]]) for at in ends if key[at] for a in range(0, len(ends[at]), ENDS_TOGETHER)]

    def batch(kind: str, n: int, **columns: list) -> pa.RecordBatch:
        columns |= {"kind": [kind] * n, "shard": [shard] * n}
        return pa.RecordBatch.from_pydict({c: pa.array(columns.get(c, [None] * n), types[t]) for c, t in _SHARD_COLUMNS.items()})

    yield batch(
        "node",
        size,
        key=key,
        parent_key=[None if p < 0 else key[p] for p in up],
        id=first,
        parent_id=[None if p < 0 or key[p] else first[p] for p in up],
        depth=depth,
        n_convs=n_convs,
        n_children=children,
        n_leaves=leaves,
        saved_tokens=saved,
        ends_sha256=digests,
    )
    yield batch("ends", len(parts), key=[p[0] for p in parts], part=[p[1] for p in parts], ends=[",".join(map(str, p[2])) for p in parts])
    yield batch("edge", 1, first_row=[rows[0].tolist()], last_row=[rows[-1].tolist()], words=[[words[c] for c in rows[0].tolist()]])


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to add to the figures of nodes that two neighbouring shards both counted.

    They stand for the beginnings that the last row ``before`` a shard and its first row have in common.
    """
    for batch in batches:
        for before, first, words in zip(*(column.to_pylist() for column in batch.columns)):
            common = next((k for k, (a, b) in enumerate(zip(before, first)) if a != b), min(len(before), len(first)))
            saved = np.append(np.cumsum(words[:common][::-1])[::-1], 0).astype(np.int64)  # from each turn on
            # The row before is a leaf of its shard, but here it goes on or is a leaf again.
            leaf = -1 if common == len(before) else 0
            yield pa.RecordBatch.from_pydict(
                {
                    "key": pa.array(beginnings(np.array(first[:common], np.int64)), pa.binary()),
                    "n_convs": np.zeros(common + 1, np.int64),
                    "n_children": np.append(np.full(common, -1), 0),
                    "n_leaves": np.full(common + 1, leaf),
                    # A node's own turn counts too; the root has none.
                    "saved_tokens": np.append(saved[0], saved[:-1]),
                }
            )


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key over the texts that follow each other."""
    key = digest = None
    for batch in batches:
        for name, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if name == key:
                digest.update(b",")
            else:
                if key is not None:
                    yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})
                key, digest = name, hashlib.sha256()
            digest.update(ends.encode())
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})
