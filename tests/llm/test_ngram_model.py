"""Scores against counting every n-gram of every other document."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from gradeflow.llm import ngram_model


def slow_scores(texts, order=3):
    words = [(t or "").lower().split() for t in texts]
    grams = [Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in words]
    total, size = sum(grams, Counter()), sum(map(len, words))
    scores = []
    for own, w in zip(grams, words):
        count = lambda gram: total[gram] - own[gram]

        def score(gram, rest=max(size - len(w), 1)):
            if len(gram) == 1:
                return max(count(gram), 0.5) / rest
            return count(gram) / count(gram[:-1]) if count(gram) else 0.4 * score(gram[1:], rest)

        scores.append(sum(math.log(score(tuple(w[max(0, i - order + 1):i + 1]))) for i in range(len(w))))
    return scores


@pytest.mark.parametrize("block_words, order", [(10**6, 3), (150, 3), (400, 2), (90, 1)])
def test_scores(spark, monkeypatch, block_words, order):
    monkeypatch.setattr(ngram_model, "BLOCK_WORDS", block_words)
    rng = random.Random(block_words)
    vocabulary = ["the", "of", "and"] * 8 + [f"w{i}" for i in range(30)]
    texts = [None, "", " \n ", "Alone", "the", "The OF", "the of and the of and"] + [
        " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 60))) for _ in range(40)]
    texts += [texts[-1], "the of " * 2000]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, block int")
    got = {r.doc_id: r for r in ngram_model.score_documents(docs.repartition(3), order=order).collect()}
    assert len(got) == len(texts)
    for i, expected in enumerate(slow_scores(texts, order)):
        assert got[i].n_words == len((texts[i] or "").split())
        assert got[i].log_score == pytest.approx(expected)
        assert (got[i].mean_log_score is None) == (got[i].n_words == 0)


def test_no_documents(spark):
    assert ngram_model.score_documents(spark.createDataFrame([], "doc_id int, text string")).count() == 0
