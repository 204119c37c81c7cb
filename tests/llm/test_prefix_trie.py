"""The prefix trie against a plain dictionary of openings, on turns made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tickertape.llm import prefix_trie

TURNS = "conv_id long, place int, role string, text string"


def _plain(conversations):
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        path = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
        ends[path].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    below = {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        below[path] = (sum(below[c][0] for c in children[path]) or 1,
                       sum(below[c][1] for c in children[path]) + (len(members[path]) - 1) * words)
    return sorted((min(members[p]), len(p), min(members[p[:-1]]) if p else -1, len(members[p]), len(children[p]), *below[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p in members)


def _nodes(spark, conversations):
    rows = [(conv, place, *turn) for conv, turns in conversations.items() for place, turn in enumerate(turns, 1)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    return sorted(tuple(-1 if value is None else value for value in row) for row in found)


def _conversations(longest):
    rng = random.Random(longest)
    found = {}
    for conv in rng.sample(range(-20, 5000), 400):
        turns = [(rng.choice(["user", None]), rng.choice(["a b", "c", "", None])) for _ in range(rng.randint(0, 4))]
        if found and rng.random() < 0.5:
            turns = [*rng.choice(list(found.values())), *turns][:longest]
        found[conv] = turns
    return found | {9000 + i: found[next(iter(found))] for i in range(700)}


@pytest.mark.parametrize("width, rows, longest", [(16, 20_000, 12), (3, 20_000, 14), (2, 15, 9)])
def test_nodes_match_a_plain_trie(spark, monkeypatch, width, rows, longest):
    monkeypatch.setattr(prefix_trie, "WIDTH", width)
    monkeypatch.setattr(prefix_trie, "ROWS", rows)
    conversations = _conversations(longest)
    got, wanted = _nodes(spark, conversations), _plain(conversations)
    assert got == wanted


def test_one_very_long_conversation_and_none_at_all(spark):
    conversations = {1: [("user", f"turn {k}") for k in range(200)], 2: [("user", "turn 0")], 3: []}
    assert _nodes(spark, conversations) == _plain(conversations)
    assert _nodes(spark, {5: []}) == _plain({5: []})
    assert _nodes(spark, {}) == []
