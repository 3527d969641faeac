"""Ranked lexical search: the documents that score highest for each of a set of texts.

Terms are runs of ASCII letters and digits and of all characters beyond
ASCII, with A to Z in lower case.  A document scores, for every term it has in
common with an item, the term's weight times a share that grows with how often
the document has the term and falls with the document's length.

Documents are searched block by block.  A bitmap per document says which of an
item's terms it holds; documents with the same bitmap form a group, whose
score can be no higher than the sum of its terms' best scores in the block.
Groups are scored in descending order of that limit until the next one lies
below the scores already found, so most documents are never scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from pitwall.llm.store import stored
from pitwall.llm.words import Words, hash_words, slices, text_bytes

#: Items that are searched for together, and the characters that they have in all, unless a single one has more.
BLOCK_ITEMS = 1000
BLOCK_CHARS = 1 << 20
#: One in so many documents is searched first, to learn which scores are too low for the result.
FIRST_SEARCH = 64

#: UTF-8 bytes with those that end a term as spaces and A to Z in lower case.
_FOLDED = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)] + [*range(128, 256)], np.uint8)
_BITS = np.arange(64, dtype=np.uint64)


def terms(column: pa.Array) -> Iterator[Words]:
    """The terms of a string column, slice by slice."""
    data, bounds = text_bytes(column)
    for i, j in slices(bounds):
        yield hash_words(_FOLDED[data[bounds[i] : bounds[j]]], bounds[i : j + 1] - bounds[i])


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The items in blocks that the Spark driver and every task can hold."""
    block, chars = [], 0
    for item in items.repartition(max(1, -(-items.count() // BLOCK_ITEMS))).toLocalIterator():
        size = len(item["text"] or "")
        if block and (len(block) == BLOCK_ITEMS or chars + size > BLOCK_CHARS):
            yield block
            block, chars = [], 0
        block.append(item)
        chars += size
    if block:
        yield block


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item.

    Returns the item's id, ``rank`` from 1, the document's id and ``score``.
    Equal scores are in order of document id, a null id first.  Null texts
    have no terms, and an item without a match has no rows.  Repeated items
    are ranked each, and so are repeated documents.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    found = [_search_block(docs, block, items.schema["item"].dataType.simpleString(), k) for block in _blocks(items)]
    if not found:
        found = [docs.join(items.limit(0), F.lit(False)).select("item", F.lit(0).alias("rank"), "id", F.lit(0).cast("bigint").alias("score"))]
    return reduce(DataFrame.unionByName, found).toDF(item_col, "rank", id_col, "score")


def _search_block(docs: DataFrame, block: list[Row], item_type: str, k: int) -> DataFrame:
    per_item = [np.unique(w.hashes[a:b]) for w in terms(pa.array([i["text"] for i in block], pa.string())) for a, b in zip(w.first, w.first[1:])]
    vocabulary = np.unique(np.concatenate(per_item))
    matches = stored(match(docs, vocabulary), "term-matches")
    texts, length = matches.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    # One row per term of the block's items.
    holders = dict(matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in holders.items():
        weights[term] = math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1)))
    queries = [q[weights[q] > 0] for q in (np.searchsorted(vocabulary, hashes) for hashes in per_item)]

    matches = matches.where(F.size("terms") > 0)
    first = best_of_tasks(matches.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_SEARCH)) == 0), queries, weights, texts, length, k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    floors = np.ones(len(block), np.int64)
    for query, floor in first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select("query", "score").collect():
        floors[query] = floor
    best = best_of_tasks(matches, queries, weights, texts, length, k, floors)
    names = docs.sparkSession.createDataFrame([(n, i["item"]) for n, i in enumerate(block)], f"query int, item {item_type}")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return stored(ranked.join(names, "query").select("item", "rank", "id", "score"), "search-results")


def match(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document ``n``, its number of terms, and which ``terms`` of the vocabulary it has how ``often``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(len(vocabulary), 1)
        for batch in batches:
            at = 0
            for words in terms(batch.column(1)):
                n = len(words.counts)
                place = np.searchsorted(vocabulary, words.hashes)
                known = np.flatnonzero(np.isin(words.hashes, vocabulary))
                pairs, often = np.unique(words.texts[known] * size + place[known], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs, np.arange(n + 1) * size), pa.int32())
                columns = [
                    batch.column(0).slice(at, n),
                    pa.array(words.counts, pa.int64()),
                    pa.ListArray.from_arrays(cuts, pa.array(pairs % size, pa.int32())),
                    pa.ListArray.from_arrays(cuts, pa.array(often, pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "often"])
                at += n

    return docs.mapInArrow(find, f"id {docs.schema['id'].dataType.simpleString()}, n bigint, terms array<int>, often array<bigint>")


class _Best:
    """The ``k`` best documents found so far; ``floor`` is the lowest score that can still enter."""

    def __init__(self, k: int, floor: int, id_type: pa.DataType) -> None:
        self.k, self.floor = k, floor
        self.found = pa.table({"id": pa.array([], id_type), "score": pa.array([], pa.int64())})

    def add(self, ids: pa.Array, scores: np.ndarray) -> None:
        good = np.flatnonzero(scores >= self.floor)
        if len(good):
            both = pa.concat_tables([self.found, pa.table({"id": ids.take(pa.array(good)), "score": scores[good]})])
            order = pc.sort_indices(both, [("score", "descending"), ("id", "ascending")], null_placement="at_start")
            self.found = both.take(order[: self.k])
            if len(self.found) == self.k:
                self.floor = self.found["score"][-1].as_py()


def group_by_mask(holders: list[np.ndarray], limits: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Group ``n`` documents by which terms they hold.

    ``holders`` has the documents of every term and ``limits`` its highest
    score.  Returns each document's group and each group's highest score.
    """
    group, highest = np.zeros(n, np.int64), np.zeros(1, np.int64)
    for at in range(0, len(holders), 64):
        mask = np.zeros(n, np.uint64)
        for bit, docs in enumerate(holders[at : at + 64]):
            mask[docs] |= np.uint64(1 << bit)
        masks, part = np.unique(mask, return_inverse=True)
        part_limits = limits[at : at + 64]
        part_highest = ((masks[:, None] >> _BITS[: len(part_limits)]) & np.uint64(1)).astype(np.int64) @ part_limits
        # Items of more than 64 terms have several masks; their combinations are the groups.
        if at:
            both, part = np.unique(group * len(masks) + part, return_inverse=True)
            part_highest = highest[both // len(masks)] + part_highest[both % len(masks)]
        group, highest = part, part_highest
    return group, highest


def best_of_tasks(
    matches: DataFrame,
    queries: list[np.ndarray],
    weights: np.ndarray,
    texts: int,
    length: int,
    k: int,
    floors: np.ndarray | None = None,
) -> DataFrame:
    """For every query and task the ``k`` best documents with a score of at least the query's floor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[_Best] = []
        for batch in batches:
            ids = batch.column("id")
            best = best or [_Best(k, 1 if floors is None else int(floors[q]), ids.type) for q in range(len(queries))]
            _search_documents(batch, queries, weights, texts, length, best)
        for query, b in enumerate(best):
            for part in b.found.combine_chunks().to_batches():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), query, np.int32)), *part.columns], ["query", "id", "score"])

    return matches.mapInArrow(find, f"query int, id {matches.schema['id'].dataType.simpleString()}, score bigint")


def _search_documents(
    batch: pa.RecordBatch, queries: list[np.ndarray], weights: np.ndarray, texts: int, length: int, best: list[_Best]
) -> None:
    """Update ``best`` with a block of documents."""
    n = batch.num_rows
    sizes = batch.column("terms").value_lengths().to_numpy()
    first = np.cumsum(sizes) - sizes
    term, often = (batch.column(c).flatten().to_numpy() for c in ("terms", "often"))
    doc = np.repeat(np.arange(n), sizes)
    damping = 50 + 50 * batch.column("n").to_numpy() * texts // length
    share = 1_000_000_000 * often // (1000 * often + 20 * damping[doc])
    order = np.argsort(term, kind="stable")
    holders = np.split(doc[order], np.searchsorted(term[order], np.arange(1, len(weights))))
    highest = np.zeros(len(weights), np.int64)
    np.maximum.at(highest, term, share)

    weight = np.zeros(len(weights), np.int64)
    for query, found in zip(queries, best):
        if not len(query):
            continue
        group, limit = group_by_mask([holders[t] for t in query], (highest * weights)[query], n)
        by_limit = np.argsort(-limit)
        rank = np.empty_like(by_limit)
        rank[by_limit] = np.arange(len(by_limit))
        chosen = np.argsort(rank[group], kind="stable")
        ends = np.cumsum(np.bincount(rank[group]))
        weight[query] = weights[query]
        done = scored = 0  # groups, documents
        step = found.k
        while True:
            open_groups = int(np.searchsorted(-limit[by_limit], -found.floor, "right"))
            if done >= open_groups:
                break
            done = min(open_groups, int(np.searchsorted(ends, scored + step)) + 1)
            docs = chosen[scored : ends[done - 1]]
            counts = sizes[docs]
            starts = np.cumsum(counts) - counts
            at = np.repeat(first[docs] - starts, counts) + np.arange(counts.sum())
            found.add(batch.column("id").take(pa.array(docs)), np.add.reduceat(weight[term[at]] * share[at], starts))
            scored, step = ends[done - 1], 2 * step
        weight[query] = 0
