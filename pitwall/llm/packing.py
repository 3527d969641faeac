"""Best-fit packing of tokenized documents into sequences of a fixed length.

The plan is made over counts: a histogram says how many pieces have each
length, and best-fit places whole runs of equal lengths at once.  Pieces then
take the planned slots by their rank within their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.store import stored
from pitwall.llm.tokens import WordEncoder, read_definition

#: About how many pieces of one length are ranked together in one task.
RANKED_TOGETHER = 1_000


@dataclass(frozen=True)
class Slots:
    """Places for the pieces of one length with ranks ``first_rank`` to ``last_rank``.

    ``per_bin`` of them follow each other from ``offset`` in every sequence
    from ``first_bin`` on.
    """

    slot_length: int
    first_rank: int
    last_rank: int
    first_bin: int
    per_bin: int
    slot_offset: int


def plan(counts: dict[int, int], capacity: int) -> list[Slots]:
    """Best-fit decreasing over a histogram of lengths, none above ``capacity``.

    Work and result depend on the number of different lengths, not of pieces.
    """
    slots: list[Slots] = []
    free: dict[int, list[tuple[int, int]]] = {}  # room left -> runs of (first bin, bins)
    rooms: list[int] = []  # the keys of ``free`` in order
    bins = 0

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in free:
                free[room] = []
                insort(rooms, room)
            free[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                room, first, n = capacity, bins, -(-left // (capacity // length))
                bins += n
            each = min(room // length, left)
            used = min(n, left // each)
            slots.append(Slots(length, rank, rank + used * each - 1, first, each, capacity - room))
            put(room - each * length, first, used)
            put(room, first + used, n - used)
            rank, left = rank + used * each, left - used * each
    return slots


def encode_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token counts and checksums of every document's pieces of at most ``capacity`` tokens.

    A document is its text's token ids followed by ``end_id``; a null text is empty.
    """
    definition = read_definition(tokenizer_path)
    id_type = docs.schema[id_col].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(definition)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = encoder.token_ids(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """A place in a sequence of at most ``capacity`` tokens for every piece of every document.

    Returns the id, ``piece``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  Only documents
    longer than a sequence are cut.  Repeated rows are packed each; ids may be
    null.  An empty table gives no rows.
    """
    pieces = stored(encode_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col), "pieces")
    # At most ``capacity`` rows, whatever the number of documents.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = docs.sparkSession.createDataFrame(
        [astuple(s) for s in plan(counts, capacity)],
        "slot_length bigint, first_rank bigint, last_rank bigint, first_bin bigint, per_bin bigint, slot_offset bigint",
    )
    ranked = rank_within_length(pieces, counts)
    place = F.col("rank") - F.col("first_rank")
    return ranked.join(
        slots,
        (F.col("length") == F.col("slot_length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")),
    ).select(
        F.col("id").alias(id_col),
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("first_bin") + F.floor(place / F.col("per_bin"))).alias("sequence_id"),
        (F.col("slot_offset") + place % F.col("per_bin") * F.col("length")).alias("offset"),
    )


def rank_within_length(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Number the pieces of each length from 0.

    A frequent length is dealt out over shares that are ranked side by side;
    each share starts where the shares before it end.
    """
    common = {n: -(-c // RANKED_TOGETHER) for n, c in counts.items() if c > RANKED_TOGETHER}
    shares = F.lit(1)
    if common:
        by_length = F.create_map(*[F.lit(x) for pair in common.items() for x in pair])
        shares = F.coalesce(by_length[F.col("length")], F.lit(1))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("id", "piece"), shares))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("length", "share")
        .count()
        .select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("length", "share").orderBy("id", "piece")
    return (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["length", "share"])
        .withColumn("rank", F.col("before") + F.col("place"))
    )
