"""Marginals against enumeration, held-out accuracy, and offsets on made-up insults."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradeflow.llm import jobs, toxicity


@pytest.mark.parametrize("starts", [[0], [0, 1, 2], [0, 4, 5]])
def test_forward_backward(starts):
    rng = np.random.default_rng(len(starts))
    scores, first = rng.normal(size=9), np.zeros(9, bool)
    first[starts] = True
    transition, start = np.array([[2, 0.5], [0.7, 1.5]]), np.array([0.8, 0.2])
    total, states, pairs = 0.0, np.zeros(9), np.zeros((2, 2))
    for path in itertools.product((0, 1), repeat=9):
        weight = np.exp(scores @ np.array(path))
        for i, state in enumerate(path):
            weight *= start[state] if first[i] else transition[path[i - 1], state]
        total += weight
        states += weight * np.array(path)
        for i in np.flatnonzero(~first):
            pairs[path[i - 1], path[i]] += weight
    marginals, expected = toxicity.forward_backward(scores, first, transition, start)
    assert marginals == pytest.approx(states / total) and expected == pytest.approx(pairs / total)


def test_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scored = jobs.toxic_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    n = {(r.toxic, r.predicted): r.n for r in scored.filter("held_out").groupBy("toxic", "predicted")
         .agg(F.count("*").alias("n")).collect()}
    assert n[1, 1] / (n[1, 1] + n[1, 0]) > 0.85
    assert n.get((0, 1), 0) / n[0, 0] < 0.01


def made_up():
    """Texts of plain words, every fifth with two made-up insults."""
    rng = np.random.default_rng(1)
    plain = ["river", "stone", "under", "the", "bridge", "é", "walks", "slowly", "green", "house"]
    texts = []
    for i in range(200):
        words = list(rng.choice(plain, 40))
        if i % 5 == 0:
            words[10:12] = ["Blorfhead", "snizzler!"]
        texts.append(" ".join(words))
    return texts, np.arange(200) % 5 == 0


def test_spans_and_odd_rows(spark):
    texts, toxic = made_up()
    tagger = toxicity.train(texts, toxic)
    rows = [(1, texts[0], 0.5), (2, None, 0.0), (3, "", 0.0), (4, " ?! ", 0.0), (None, texts[1], 0.0),
            (5, "the river " * 150_000 + "blorfhead snizzler", 0.0), (1, texts[0], 0.5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score double")
    got = toxicity.score_documents(docs, tagger).collect()
    assert len(got) == len(rows)
    for r in got:
        text = next(t for i, t, _ in rows if i == r.doc_id) or ""
        assert [text[s.start:s.end].lower() for s in r.spans] == (["blorfhead snizzler"] if r.doc_id in (1, 5) else [])
        assert (r.score >= 0.7) == (r.doc_id == 1) or r.doc_id == 5


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id int, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id int, toxic int")
    tagger = toxicity.fit(docs, labels)
    assert [tuple(r) for r in toxicity.score_documents(docs, tagger).orderBy("doc_id").collect()] == [(1, 0.0, []), (2, 0.0, [])]


def test_even_limit():
    assert toxicity.even_limit([], 5) == 1
    assert toxicity.even_limit([3, 1, 2], 6) == 3
    assert toxicity.even_limit([100, 1, 4, 50], 25) == 10


def test_very_long_document_does_not_end_training(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_WORDS", 20_000)
    texts, toxic = made_up()
    texts, toxic = ["the river " * 15_000, *texts], [False, *toxic]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id int, toxic int")
    tagger = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, tagger).collect()}
    assert [scores[i] >= 0.5 for i in range(1, len(texts))] == toxic[1:]
