"""Text counts against plain loops, and learned rules on labelled texts and held-out data."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradeflow.llm import quality_rules as q

ODD = [None, "", " \n\t ", "a", "a b c", "a b c a b c", "x x x x x", "| | |\n| | |\n\n \n \n",
       "Ünï cödé   no-break sep <b>", "one two three four\none two three four\r\n" * 3,
       "word " * 5000, "a b a b a b q a b a"]


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered))


@pytest.mark.parametrize("text", ODD)
def test_counts(text):
    assert q.text_counts(text)[:5] == slow_counts(text)


def test_learned_rules_find_bad_texts_and_leave_good_ones(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    trained_on = F.pmod("doc_id", F.lit(2)) == 0
    verdicts = q.judge(docs, labels.filter(trained_on)).join(labels.filter(~trained_on), "doc_id")
    n = {(r.quality, r.kept): r.n for r in verdicts.filter("NOT base_failed").groupBy("quality", "kept")
         .agg(F.count("*").alias("n")).collect()}
    assert n.get((0, False), 0) / (n.get((0, False), 0) + n.get((0, True), 0)) > 0.9
    assert n.get((1, False), 0) / n[1, True] < 0.01


def test_expression_agrees_with_the_rules_as_learned(spark):
    rules = [q.Rule((q.Condition("symbol_share", True, 0.5), q.Condition("line_words", False, 3.0))),
             q.Rule((q.Condition("word_length", True, 4.0),))]
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id int, text string")
    rows = q.with_counts(docs).select("*", *[c.alias(n) for n, c in q.features().items()],
                                      q.rejecting_rule(rules).alias("rule")).toPandas()
    table = {n: rows[n].to_numpy() for n in q.features()}
    first, second = (r.covers(table) for r in rules)
    expected = np.where(first, 1, np.where(second, 2, 0))
    assert rows["rule"].fillna(0).astype(int).tolist() == expected.tolist()


def test_odd_rows_and_missing_labels(spark):
    rows = [(i, t, 0) for i, t in enumerate(ODD)] + [(None, "w " * 60, 1), (99, " ".join(map(str, range(80))), 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_words int")
    none = spark.createDataFrame([], "doc_id int, quality int")
    got = q.judge(docs, none)
    assert got.count() == len(rows)
    assert [r.doc_id for r in q.keep_good(docs, none).collect()] == [99]
    assert q.keep_good(docs, none).columns == docs.columns
    assert q.judge(docs.limit(0), none).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark):
    good = " ".join(map(str, range(80)))
    docs = spark.createDataFrame([(None, good), (None, "short"), (1, good), (1, None)], "doc_id int, text string")
    kept = q.keep_good(docs, spark.createDataFrame([], "doc_id int, quality int"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, good), (None, good)]
