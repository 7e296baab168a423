"""The prefix trie against one built turn by turn. All conversations are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from rowguard.llm import conversations

COLUMNS = "conv_id long, turn int, role string, text string, key string"  # the last column clashes with a name used inside


def plain_trie(turns):
    """All nodes from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv_id, own in turns.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv_id)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(node))
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below)
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), leaves,
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def made_up(rng, n):
    """Few distinct turns, so that most beginnings are shared; a third of all conversations are the same."""
    turns = {}
    for conv_id in rng.sample(range(1000), n):
        same = rng.random() < 0.3
        turns[conv_id] = [("user", "hi")] * 12 if same else [(rng.choice("ab"), rng.choice(["", "é", "two words"])) for _ in range(rng.choice([1, 2, 3, 12, 20]))]
    return turns


@pytest.mark.parametrize("shard_turns", [10**6, 60])
def test_nodes_equal_a_trie_built_turn_by_turn(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversations, "SHARD_TURNS", shard_turns)
    turns = made_up(random.Random(4), 80)
    rows = [(c, i, *t, "x") for c, own in turns.items() for i, t in enumerate(own)]
    random.Random(1).shuffle(rows)
    found = conversations.prefix_trie(conversations.turn_lists(spark.createDataFrame(rows, COLUMNS))).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain_trie(turns)


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, 0, "a", "b", "x"), (2, 5, "", "", "x"), (2, 5, "", "", "x"), (None, 1, "a", "b", "x")]
    want = plain_trie({1: [("", ""), ("a", "b")], 2: [("", ""), ("", "")]})
    table = spark.createDataFrame(rows, COLUMNS)
    assert {tuple(r) for r in conversations.prefix_trie(conversations.turn_lists(table)).collect()} == want
    assert conversations.prefix_trie(conversations.turn_lists(table.limit(0))).count() == 0


def test_conversations_without_turns_are_members_of_the_root(spark):
    lists = conversations.turn_lists(spark.createDataFrame([(1, 0, "a", "b", "x"), (4, 0, "a", "b", "x")], COLUMNS))
    none = lists.selectExpr("conv_id + 1 AS conv_id", "slice(turns, 1, 0) AS turns")
    want = {1: [("a", "b")], 4: [("a", "b")], 2: [], 5: []}
    assert {tuple(r) for r in conversations.prefix_trie(lists.union(none)).collect()} == plain_trie(want)
    assert {tuple(r) for r in conversations.prefix_trie(none).collect()} == plain_trie({2: [], 5: []})
