"""The tree of shared beginnings against a plain count of all beginnings, on made-up chats."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from pitwall.llm import prefixes

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string, id int, path int"


def made_up():
    """Made-up chats that begin alike, with nulls, ties, repeated rows, equal ones and a very long one."""
    r = random.Random(5)
    rows = []
    for c in range(300):
        for turn in range(r.choice([1, 2, 3, 3, 6])):
            said = r.choice(["hello", "hello there you", "Tell me  more\n", None, "", "x"]) if turn else r.choice(["hi", "good day"])
            rows.append((c, turn if turn else None, r.choice(["user", "user", None]) if turn > 1 else "user", said))
    for c in range(1000, 1150):  # the same chat again and again
        rows += [(c, 0, "user", "hi"), (c, 1, "assistant", "hello there you"), (c, 2, "user", "bye now")]
    rows += [(2000, k, "user", f"turn {k}") for k in range(700)]
    rows += [(2001, 1, "user", "b"), (2001, 1, "user", "a"), (2001, 1, "user", "a"), (-5, 0, "user", "hi"), (None, 0, "user", "hi")]
    return [(*row, "x", 1, 2) for row in rows]


def nodes(rows, ids=()):
    chats = {c: [] for c in ids if c is not None}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            chats.setdefault(c, []).append((-1 if turn is None else turn, role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(told)) for c, told in chats.items()}
    members, children, saved, leaves = defaultdict(list), defaultdict(set), defaultdict(int), defaultdict(int)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[: d - 1]].add(path[:d])
    for path in members:
        for d in range(len(path) + 1):
            words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
            saved[path[:d]] += (len(members[path]) - 1) * words
            leaves[path[:d]] += path not in children
    return sorted(
        (
            min(m),
            len(path),
            min(members[path[:-1]]) if path else None,
            len(m),
            len(children[path]) if path in children else 0,
            leaves[path],
            saved[path],
            hashlib.sha256(",".join(map(str, sorted(c for c in m if paths[c] == path))).encode()).hexdigest(),
        )
        for path, m in members.items()
    )


@pytest.mark.parametrize("shard_turns", [90, 10**6])
def test_tree_equals_a_count_of_all_beginnings(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefixes, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefixes, "ENDS_TOGETHER", 7)
    rows = made_up()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = prefixes.prefix_tree(turns)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect())) == nodes(rows)


def test_conversations_without_turns_are_members_of_the_root(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "SHARD_TURNS", 2)
    rows = [(3, 0, "user", "hi there", "x", 1, 2)]
    ids = [1, 2, 3, 9, 9, None]
    listed = spark.createDataFrame([(i,) for i in ids], "conv_id bigint")
    assert sorted(map(tuple, prefixes.prefix_tree(spark.createDataFrame(rows, SCHEMA), listed).collect())) == nodes(rows, ids)
    empty = spark.createDataFrame([], SCHEMA)
    assert prefixes.prefix_tree(empty).count() == 0


def test_search_tree_stays_flat_and_in_order():
    tree = prefixes.SearchTree()
    for k in prefixes.median_order(1000):
        tree.insert([k * 3, 1])
    at, steps = tree.next[0], 0
    while at:
        at, steps = tree.less[at], steps + 1
    assert steps <= 10
    assert [tree.code[at] for at, parent in tree.walk() if parent == 0] == [k * 3 for k in range(1000)]
