"""Search results against scoring every passage with every item."""

from __future__ import annotations

import random
import re

import pytest

from gradeflow.llm import contamination as c

RNG = random.Random(4)
WORDS = ["the", "of", "and", "to", "in"] * 20 + [f"term{i}" for i in range(400)]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


ITEMS = [(i, prose(RNG.randrange(8, 40)) + ". " + prose(6) + ".") for i in range(60)] + [
    (60, None), (61, ""), (62, "the"), (63, "Ä ö ü, é ñ? Yes! no"), (64, "zebra, crossing"), (65, "dix-neuf ânes"),
    (66, "地球は太陽の周りを回りますか？はい。"), (67, "水的化学式是什么"), (68, "กรุงเทพ เป็นเมืองหลวง"), (69, "日本")]


def shingles_of(text):
    """Five words in a row, or all if there are fewer; characters are words in scripts without spaces."""
    words = re.findall(r"[0-9a-zäöüéñâ]+|[\u0e00-\u0e7f\u3001-\u9fff\uff1f]", (text or "").lower())
    return [tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))]


def holds(text, item):
    """Whether at least 0.8 of the item's shingles are in the text."""
    wanted, own = set(shingles_of(item)), set(shingles_of(text))
    if len(wanted) == 1 and 1 < len(*wanted) < 5:
        words = re.findall(r"[0-9a-zäöüéñâ]+|[\u0e00-\u0e7f\u3001-\u9fff\uff1f]", (text or "").lower())
        size = len(*wanted)
        own = {tuple(words[i:i + size]) for i in range(len(words))}
    return bool(wanted) and len(next(iter(wanted))) > 1 and len(wanted & own) >= 0.8 * len(wanted)


def planted():
    """Documents with and without test items; wrong punctuation and case are made up for the test."""
    rows = []
    for i in range(160):
        text = prose(RNG.choice([0, 3, 50, 400]))
        if i % 4 == 0:
            text += " " + ITEMS[i % 60][1].upper().replace(" ", "\n", 1) + "%%% " + prose(30)
        elif i % 4 == 1:  # half an item only
            words = ITEMS[i % 60][1].split()
            text += " " + " ".join(words[:len(words) // 2]) + " " + prose(30)
        rows.append((i, text, i))
    short = [(800 + i, prose(20) + " " + ITEMS[i][1] + " " + prose(20), 0) for i in range(63, 70)]
    short += [(880, "crossing zebra", 0), (881, "日 的 本", 0), (882, "他说" + ITEMS[67][1] + "呢，日本人。", 0)]
    return rows + short + [(900, None, 0), (901, prose(30_000) + " " + ITEMS[5][1], 0), (None, ITEMS[3][1], 0)]


def test_every_item_and_nothing_else(spark):
    rows = planted()
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id long").repartition(4)
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in c.find_test_items(docs, items).collect()}
    expected = {(doc, i) for doc, text, _ in rows for i, item in ITEMS if holds(text, item)}
    assert got == expected and len(got) >= 50 and {(800 + i, i) for i in range(63, 70)} <= got
    kept = c.without_test_items(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _, _ in rows} - {d for d, _ in expected}


def test_skipping_loses_no_item_above_the_threshold(monkeypatch):
    monkeypatch.setattr(c, "BLOCK_ITEMS", 4)
    items = [c.read_item(*i) for i in ITEMS[:60]]
    index = c.Index(items, c.Terms(items), 0.3)
    for n in range(300):
        passage = set(prose(60).encode().split()) | set(items[n % 60].words[:n % 15])
        scores = [sum(share for word, share in weights.items() if word in passage) for weights in index.weights]
        above = {n for n, score in enumerate(scores) if score >= 0.3}
        assert {n for n, _ in index.retrieve(passage)} == above


@pytest.mark.parametrize("index_items", [25, 40_000])
def test_splitting_the_index_changes_nothing(spark, monkeypatch, index_items):
    docs = spark.createDataFrame([(i, "x " + t) for i, t in ITEMS[:60]], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    whole = sorted(map(tuple, c.find_test_items(docs, items).collect()))
    monkeypatch.setattr(c, "INDEX_ITEMS", index_items)
    drop_passage = lambda rows: [r[:5] for r in rows]
    assert drop_passage(sorted(map(tuple, c.find_test_items(docs, items).collect()))) == drop_passage(whole)
    assert {r[:2] for r in whole} >= {(i, i) for i in range(60)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(i, "x " + t) for i, t in ITEMS[:60]], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert c.without_test_items(docs, items.limit(0)).count() == 60
    assert c.find_test_items(docs.limit(0), items).count() == 0


def test_separate_answers(spark):
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten", "eleven twelve")],
                                  "item_id int, question string, answer string")
    docs = spark.createDataFrame([(1, "one two three four five six seven eight nine ten"),
                                  (2, "a one two three four five six seven eight nine ten eleven twelve b")],
                                 "doc_id int, text string")
    found = c.find_test_items(docs, items, question_col="question", answer_col="answer").collect()
    assert [(r.doc_id, r.question_overlap, r.answer_overlap) for r in found] == [(2, 1.0, 1.0)]


def test_rows_that_share_an_id_go_by_their_own_texts(spark):
    items = spark.createDataFrame(ITEMS[:5], "item_id int, text string")
    docs = spark.createDataFrame([(None, "clean"), (None, ITEMS[0][1]), (1, None), (1, ITEMS[1][1])],
                                 "doc_id int, text string")
    assert sorted(map(tuple, c.without_test_items(docs, items).collect()), key=str) == [(1, None), (None, "clean")]
