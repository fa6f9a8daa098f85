"""Targets against repeated resharing, and the mix against a queue served one by one."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from gradeflow.llm import mixing


def slow_targets(sizes: dict, weights: dict, repeats: int = 3) -> dict:
    """Share by weight, stop sources at their limit, and share what is left again."""
    full, total = {}, sum(sizes.values())
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        left = total - sum(full.values())
        share = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: float(repeats * sizes[s]) for s in rest if share[s] > repeats * sizes[s]}
        if not over:
            return full | share
        full |= over


def rows_of(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 20, 200])), rng.choice(["b", "b", "b", "b", "a", "ä", "Z", None]))
            for i in range(n)]
    return rows + [(n, None, "only empty"), (n + 1, "x " * 3000, "c"), (None, "no id", "a"), (7, rows[7][1], rows[7][2])]


def test_targets_and_queue(spark, monkeypatch):
    monkeypatch.setattr(mixing, "QUEUE_BITS", 3)
    rows = rows_of(3)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    got = mixing.allot(docs).collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    names = sorted(sizes, key=lambda s: (s is None, s))
    targets = slow_targets(sizes, {s: 1 + i % 3 for i, s in enumerate(names)})
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.copies <= 3
    # Serve the queue one by one: documents in order of finish until the budget is spent.
    queue = sorted((r.finish + n * r.source_size / r.target, r.size)
                   for r in got if r.size for n in range(3))
    budget, expected = sum(sizes.values()), 0
    for _, size in queue:
        if expected + size > budget:
            break
        expected += size
    assert sum(r.size * r.copies for r in got) == expected
    # At the time of the cut every source has had its share, but for the document under way.
    taken, cut = defaultdict(int), 0.0
    for r in got:
        taken[r.source] += r.size * r.copies
        if r.copies:
            cut = max(cut, r.finish + (r.copies - 1) * r.source_size / r.target)
    for s in sizes:
        longest = max(r.size for r in got if r.source == s)
        assert -longest <= taken[s] - min(targets[s] * cut, 3 * sizes[s]) <= 0.001


def test_reruns_agree_whatever_the_partitions(spark):
    rows = rows_of(9)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, second = (sorted(map(tuple, mixing.allot(docs.repartition(n)).collect()), key=str) for n in (1, 6))
    assert first == second


def test_mixed_corpus_repeats_rows(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 9), "ab"[i % 2], i, "x", "y") for i in range(60)],
                                 "doc_id long, text string, source string, size int, finish string, copies string")
    plan = {r.id: r.copies for r in mixing.allot(docs).collect()}
    counts = defaultdict(int)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns + ["mix_finish", "mix_copy"]
    for r in mixed.collect():
        counts[r.doc_id] += 1
    assert dict(counts) == {i: n for i, n in plan.items() if n}


def test_sources_are_served_evenly_in_order(spark):
    # The small source is repeated; weights 1 and 2 give it a third of the words at any time.
    docs = spark.createDataFrame([(i, "w " * (5 + i % 7), "b" if i % 9 == 0 else "a") for i in range(3000)],
                                 "doc_id long, text string, source string").repartition(7)
    settings = {"weights": (2, 1)}
    rows = mixing.mix(docs, **settings).collect()
    assert [r.mix_finish for r in rows] == sorted(r.mix_finish for r in rows)
    assert {r.mix_copy for r in rows if r.source == "b"} == {0, 1, 2}
    targets = {r.source: r.target for r in mixing.allot(docs, **settings).collect()}
    share = targets["b"] / sum(targets.values())
    for tenth in range(10):
        part = rows[len(rows) * tenth // 10:len(rows) * (tenth + 1) // 10]
        words = sum(len(r.text.split()) for r in part)
        assert sum(len(r.text.split()) for r in part if r.source == "b") / words == pytest.approx(share, abs=0.02)


def test_everything_once(spark):
    docs = spark.createDataFrame([(i, "w " * i, "abc"[i % 3]) for i in range(30)], "doc_id long, text string, source string")
    assert sorted((r.doc_id, r.mix_copy) for r in mixing.mix(docs, max_repeats=1).collect()) == [(i, 0) for i in range(1, 30)]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_nothing_to_take(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert [r.copies for r in mixing.allot(docs).collect()] == [0] * len(rows)
    assert mixing.mix(docs).count() == 0
