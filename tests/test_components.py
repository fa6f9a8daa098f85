"""Components of made-up graphs against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from gradeflow.operators.components import connected_components


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(60)],
    [(0, i) for i in range(1, 40)] + [(99, i) for i in range(60, 90)],
    [(random.Random(i).randrange(80), random.Random(-i - 1).randrange(80)) for i in range(50)],
    [(3, 3), (None, 1), (2, None)],
    [],
])
def test_components(spark, links):
    expected = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            joined = expected.get(a, {a}) | expected.get(b, {b})
            expected |= {node: joined for node in joined}
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(got) == len(expected)
    assert {r.node: r.component for r in got} == {node: min(group) for node, group in expected.items()}
