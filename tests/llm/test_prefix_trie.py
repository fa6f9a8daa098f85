"""All figures of the trie against one built node by node from plain dictionaries."""

from __future__ import annotations

import hashlib
import random

import pytest

from gradeflow.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def slow_trie(conversations):
    """Every opening with its members, and its figures from their definitions."""
    members = {}
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((conv, len(turns) == depth))
    least = lambda node: min((c for c, _ in members[node] if c is not None), default=None)
    rows = []
    for node in members:
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in below if n}
        ends = ",".join(map(str, sorted(c for c, last in members[node] if last and c is not None)))
        rows.append((least(node), len(node), least(node[:-1]) if node else None, len(members[node]),
                     sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns,seed", [(250_000, 1), (300, 2), (25, 3), (4, 4)])
def test_figures(spark, monkeypatch, shard_turns, seed):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "LOT_IDS", 5)
    rng = random.Random(seed)
    turns = [("user", "hé"), ("user", ""), ("assistant", "😀 ok"), ("", "x")]
    rows = [(i * 3 % 101, rng.choices(turns, k=rng.choice([0, 1, 2, 2, 3, 6]))) for i in range(80)]
    rows += [(1000 + i, [turns[0]] * 4) for i in range(40)]  # a large group of copies
    rows += [(None, [turns[0]] * 2), (None, [turns[3]] * 9), (7, rows[7][1]), (-5, [("use", "r" + "hé")])]
    got = prefix_trie.build(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert sorted(map(tuple, got), key=str) == slow_trie(rows)


def test_turns_in_order(spark):
    rows = [(1, 2, "user", None), (1, None, None, "first"), (1, 1, "b", "x"), (1, 1, "a", "y"), (2, 0, "user", "hi")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_trie.gather(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [("", "first"), ("a", "y"), ("b", "x"), ("user", "")], 2: [("user", "hi")]}


def test_no_conversations(spark):
    assert prefix_trie.build(spark.createDataFrame([], SCHEMA)).count() == 0
