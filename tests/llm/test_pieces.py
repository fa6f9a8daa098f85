"""Ids and decoded texts against the library's own, over whole texts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from gradeflow.llm import pieces

TEXTS = [None, "", " ", "  ", "a ", " a", "a  b", "   three   runs   ", "\n a\t\n\n b \r\n", "▁a ▁▁b▁", "\x00 \x00x",
         "</s> <s> <0x41> <unk>", "ñandú 😀😀 çé\n漢字かな 漢字 　 ﬁ é ​", "word " * 30_000, "x" * 3000, "a" + " " * 400 + "b"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))


def test_odd_texts(spark, library):
    rows = list(enumerate(TEXTS)) + [(None, "no id"), (3, TEXTS[3])]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'x' AS ids", "1 AS id")
    got = pieces.encode(docs.repartition(3))
    assert got.columns == ["doc_id", "ids", "decoded"]
    expected = [(i, library.encode(text or ""), library.decode(library.encode(text or ""))) for i, text in rows]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_random_texts(library, monkeypatch):
    rng = random.Random(5)
    texts = ["".join(rng.choices(["a", "the", " ", "  ", "é", "\n", "▁", "ing", "漢", "."], k=rng.randrange(40)))
             for _ in range(3000)]
    monkeypatch.setattr(pieces, "TABLE_BYTES", 500)
    column, got = pa.array(["sliced off"] + texts).slice(1), []
    for start, length in pieces.tables(column):
        ids, decoded = pieces.encode_texts(column.slice(start, length), library)
        got += zip(ids.to_pylist(), decoded.to_pylist())
    expected = library.encode(texts)
    assert got == list(zip(expected, library.decode(expected)))


def test_no_documents(spark):
    assert pieces.encode(spark.createDataFrame([], "doc_id int, text string")).count() == 0
