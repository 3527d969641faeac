"""Ranked search against a plain scorer over all documents, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from pitwall.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = [f"w{k}" for k in range(150)] + ["Été", "ÉTÉ", "naïve", "日本", "x"]


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, k):
    """What the search has to return: (item, rank, document, score)."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(1 for _, c in counted if c)
    length = sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, counts in counted:
            score = 0
            for t in set(terms(text)) & set(counts):
                damping = 50 + 50 * counts.total() * n_docs // length
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += weight * (10**9 * counts[t] // (1000 * counts[t] + 20 * damping))
            if score > 0:
                scores.append((-score, doc is not None, doc or 0, doc))
        rows += [(item, r, s[3], -s[0]) for r, s in enumerate(sorted(scores)[:k], 1)]
    return Counter(rows)


def made_up():
    r = random.Random(7)

    def text(n):
        return r.choice([" ", ", ", "\n", "_"]).join(r.choice(WORDS).title() for _ in range(n))

    docs = [(k, text(r.choice([1, 3, 20, 200]))) for k in range(400)]
    docs += [(1000 + k, docs[5][1]) for k in range(30)]  # ties
    docs += [(400, None), (401, ""), (402, "--- !"), (403, "w1 " * 30000), (None, docs[7][1]), docs[9], docs[9]]
    items = [(k, text(r.choice([1, 4, 30]))) for k in range(20)]
    items += [(20, None), (21, "unheard-of"), (22, " ".join(WORDS)), (None, "w1 w2"), items[3], (23, docs[5][1])]
    return docs, items


@pytest.mark.parametrize("k, per_batch", [(50, "10000"), (5, "37")])
def test_search_equals_scoring_every_document(spark, monkeypatch, k, per_batch):
    docs, items = made_up()
    monkeypatch.setattr(search, "BLOCK_ITEMS", 10)
    monkeypatch.setattr(search, "FIRST_SEARCH", 4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", per_batch)
    try:
        # Columns whose names clash with those of the result.
        found = search.search(
            spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id bigint, text string, score int, item_id int").repartition(3),
            spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, rank int"),
            k,
        )
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert Counter(map(tuple, found.collect())) == ranked(docs, items, k)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "w1")], "item_id int, text string")
    assert search.search(docs, items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
