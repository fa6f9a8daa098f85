"""Mined rows against a plain search, and the curve's order against its defining property."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradeflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 2), (1, 4), (5, 1)])
def test_neighbours_on_the_curve_touch(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    keys = hn.curve_keys(cells, bits)
    assert len(set(keys)) == len(cells)
    along = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(along, axis=0)).sum(1) == 1).all()


def slow_mine(rows, is_anchor):
    usable = {}
    for i, v, label in rows:
        if v and label is not None and all(x is not None and math.isfinite(x) for x in v) and len(v) == 6:
            row = (str(label), [math.floor(256 * float(np.float32(x))) for x in v])
            usable[i] = min(usable.get(i, row), row)
    out = []
    for a in filter(is_anchor, usable):
        score = lambda i: sum(x * y for x, y in zip(usable[a][1], usable[i][1]))
        ranked = sorted((-score(i), i) for i in usable if i != a)
        for p, i in [r for r in ranked if usable[r[1]][0] == usable[a][0]][:5]:
            near = [(n, j) for n, j in ranked if usable[j][0] != usable[a][0] and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(near[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows,part_anchors", [(2048, 1024), (16, 7)])
def test_results(spark, monkeypatch, block_rows, part_anchors):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hn, "PART_ANCHORS", part_anchors)
    rng = random.Random(block_rows)
    centres = [[rng.gauss(0, 0.4) for _ in range(6)] for _ in range(8)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in rng.choice(centres)], rng.randrange(3)) for i in range(300)]
    rows += [(400 + i, rows[5][1], i % 3) for i in range(60)]  # copies, so scores tie
    rows += [(500, None, 1), (501, rows[0][1], None), (502, [0.1, None] * 3, 1), (503, [math.inf] * 6, 1),
             (504, [math.nan] * 6, 0), (505, [0.1] * 4, 0), (506, [], 0), (510, [0.0] * 6, 7), rows[10], (20, rows[3][1], 2)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("id", F.lit("x")).repartition(5)
    got = hn.mine(vectors, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == slow_mine(rows, lambda i: i % 10 == 0)


@pytest.mark.parametrize("rows", [[], [(0, [0.5], 1)], [(0, None, 1)]])
def test_nothing_to_find(spark, rows):
    assert hn.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") >= 0).count() == 0


def test_bounds_leave_blocks_unread(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 50)
    rng = random.Random(1)
    rows = [(i, ("1", "2")[i % 2], [float(s * 200 + rng.randrange(9)) for s in rng.choice([(1, 1), (1, -1), (-1, 1), (-1, -1)])])
            for i in range(400)]
    rows = spark.createDataFrame(rows, "id long, label string, vector array<double>")
    blocks = hn.write_blocks(rows, 400, 2, str(tmp_path / "blocks")).collect()
    assert sum(len(b.ids) for b in blocks) == 400
    near = sum(len(b.ids) for b in blocks if 200 * b.high[0] + 200 * b.high[1] >= 60_000)
    assert 80 <= near <= 250
