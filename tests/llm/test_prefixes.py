"""The prefix trie of conversations against a trie of dictionaries, over invented turns."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from credence.llm import prefixes

COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def plain_trie(talks: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[talks[c][:d]].append(c)
            if d:
                children[talks[c][:d - 1]].add(talks[c][:d])
    rows = []
    for p in members:
        below = [q for q in members if q[:len(p)] == p]
        ends = ",".join(str(c) for c in members[p] if talks[c] == p)
        rows.append((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]),
                     sum(not children[q] for q in below), sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: (r[0], r[1]))


# Made up for the test: openings shared by many, whole copies, conversations without turns, one very long one.
HELLO, ANSWER, BYE = ("user", "hello"), ("assistant", "été, good day"), ("user", "")
TALKS = {
    1: (HELLO,), 2: (HELLO, ANSWER), 3: (HELLO, ANSWER), 4: (HELLO, ANSWER, BYE), 5: (), 6: (), 7: (("assistant", "hello"),),
    9: (HELLO, BYE), 10: tuple(("user", str(i)) for i in range(300)), 11: (HELLO, ANSWER), 12: (("user", "hello "),),
} | {100 + i: (HELLO, ANSWER, ("user", f"question {i % 7}"), BYE)[:i % 5] for i in range(60)}


@pytest.mark.parametrize("parts", ["1", "3", "40"])
def test_trie(spark, parts):
    rows = [(c, [*turns]) for c, turns in TALKS.items()]
    talks = spark.createDataFrame(rows, "conv_id long, turns array<struct<role string, text string>>")
    settings = {"spark.sql.shuffle.partitions": parts, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = prefixes.prefix_trie(talks).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((tuple(r[c] for c in COLUMNS) for r in found), key=lambda r: (r[0], r[1])) == plain_trie(TALKS)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefixes.prefix_trie(prefixes.conversations(turns)).count() == 0


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "b", "second", 0), (1, None, None, "first", 0), (1, 2, "a", None, 0), (1, 2, "a", None, 0), (None, 1, "a", "lost", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    found = prefixes.conversations(turns).collect()
    assert [(r["conv_id"], [tuple(t) for t in r["turns"]]) for r in found] == [
        (1, [("", "first"), ("a", ""), ("a", ""), ("b", "second")])]


def test_range_minimum_finds_each_extent():
    values = np.random.default_rng(0).integers(0, 5, 37)
    table = prefixes.RangeMinimum(values)
    for least in range(6):
        at = np.arange(37)
        right, left = table.right_extent(at, np.full(37, least)), table.left_extent(at, np.full(37, least))
        for i in range(37):
            assert right[i] == next((p - 1 for p in range(i + 1, 37) if values[p] < least), 36)
            assert left[i] == next((p for p in range(i, 0, -1) if values[p] < least), 0)
