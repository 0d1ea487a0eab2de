import hashlib
import random
from collections import defaultdict

import pytest

from pulseroll.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, note string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(rows, members=()):
    """Every beginning of every conversation, looked up in a dictionary."""
    turns = defaultdict(list, {conv_id: [] for conv_id in members if conv_id is not None})
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    begins = defaultdict(list)
    for conv_id, own in turns.items():
        path = tuple(t[1:] for t in sorted(own))
        for depth in range(len(path) + 1):
            begins[path[:depth]].append((conv_id, depth == len(path)))
    found = []
    for path, those in begins.items():
        below = [p for p in begins if p[:len(path)] == path]
        ends = ",".join(str(c) for c, last in sorted(those) if last)
        found.append((min(those)[0], len(path), min(begins[path[:-1]])[0] if path else None, len(those),
                      sum(len(p) == len(path) + 1 for p in below), sum(not any(q[:-1] == p and q for q in below) for p in below),
                      sum((len(begins[p]) - 1) * len(p[-1][1].split()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


def nodes(frame):
    return sorted((tuple(row) for row in frame.select(COLUMNS).collect()), key=repr)


# Made-up chat turns.
def chats(seed, n=60):
    rng = random.Random(seed)
    return [(conv_id * 40_000, turn, rng.choice(["user", "assistant"]) if turn > 2 else "user", " ".join("ab"[:rng.randint(1, 2)]), None)
            for conv_id in range(n) for turn in range(rng.choice([1, 2, 5, 9]))]


@pytest.mark.parametrize("limits", [{}, {"least_capacity": 8, "containers": 1000}, {"least_capacity": 1, "containers": 1000}])
def test_equals_plain_trie(spark, limits):
    rows = chats(3)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert nodes(conversation_trie(turns, **limits)) == plain_trie(rows)


def test_rows_of_any_kind(spark):
    rows = [(1, None, None, None, "x"), (1, 0, "", "hi there", None), (1, 0, "user", "hi", None), (2, None, "", "", "y"), (None, 1, "user", "hi", None),
            (3, 1, "user", "long " * 200_000, None), (4, 1, "user", "long " * 200_000, None), (4, 2, None, "end", None), (4, 2, None, "end", None)]
    ids = [2, 5, 5, None, 9]
    turns, members = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long")
    for capacity in (1, 100):
        assert nodes(conversation_trie(turns, members, least_capacity=capacity)) == plain_trie(rows, ids)
    assert conversation_trie(turns.limit(0)).count() == 0
    assert nodes(conversation_trie(turns.limit(0), members)) == plain_trie([], ids)


def test_long_common_beginning(spark):
    rows = [(conv_id, turn, "user", f"{turn}" if turn < 70 else f"{conv_id}", None) for conv_id in range(12) for turn in range(72)]
    got = nodes(conversation_trie(spark.createDataFrame(rows, SCHEMA), least_capacity=3))
    assert got == plain_trie(rows)
