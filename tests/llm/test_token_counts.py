"""Counts against token texts laid end to end, and totals against whole encodings."""

from __future__ import annotations

import os

from gradeflow.llm import token_counts as tc

TEXTS = [None, "", "\n", "\n\n", "one line", "first line\n  second line\r\n\nlast\n", "ñandú 😀😀 çé\n漢字 and\n\n\nmore",
         "    \n   \n x", "word " * 30_000 + "\nend", "<|endoftext|>\n</s>"]


def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tc.VOCABULARY), "rb") as file:
        return tc.Tokenizer(file.read())


def slow_counts(tool, text, spans):
    """Walk through the tokens' bytes; a token belongs where its first character is."""
    counts, at = [[0, 0] for _ in spans], 0
    raw = text.encode()
    for token in tool.encoding.encode_ordinary(text):
        size = len(tool.encoding.decode_single_token_bytes(token))
        lead = at
        while raw[lead] & 0xC0 == 0x80:
            lead -= 1
        last = at + size - 1
        while raw[last] & 0xC0 == 0x80:
            last -= 1
        first, end = len(raw[:lead].decode()), len(raw[:last].decode()) + 1
        for count, (a, b) in zip(counts, spans):
            if a <= first < b:
                count[0] += 1
                count[1] += end > b
        at += size
    return counts


def test_lines(spark):
    tool = tokenizer()
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(None, "a\nb"), (4, TEXTS[4])], "doc_id int, text string")
    got = {}
    for r in tc.count_tokens(docs.repartition(3)).collect():
        got.setdefault(r.doc_id, []).append((r.part, r.start, r.end, r.tokens, r.crossing))
    assert sorted(got.pop(None))[1][:3] == (1, 2, 3) and len(got[4]) == 2
    got[4] = got[4][:1]
    for i, text in enumerate(TEXTS):
        text, spans, at = text or "", [], 0
        for line in text.split("\n"):
            spans.append((at, min(at + len(line) + 1, len(text))))
            at += len(line) + 1
        spans = [s for s in spans if s[0] < s[1]]
        rows = sorted(got.get(i, []))
        assert [r[1:3] for r in rows] == spans
        assert [list(r[3:]) for r in rows] == slow_counts(tool, text, spans)
        assert sum(r[3] for r in rows) == len(tool.encoding.encode_ordinary(text))


def test_given_parts(spark):
    tool, text = tokenizer(), "The title of it: an unbreakable bodyguard, and notes"
    spans = [(0, 7), (7, 22), (30, 44)]
    docs = spark.createDataFrame([(1, text, spans), (2, text, None), (3, None, [])],
                                 "doc_id int, text string, parts array<struct<start: int, end: int>>")
    got = tc.count_tokens(docs, parts_col="parts").orderBy("part").collect()
    assert [r.doc_id for r in got] == [1, 1, 1]
    assert [[r.tokens, r.crossing] for r in got] == slow_counts(tool, text, spans)


def test_no_documents(spark):
    assert tc.count_tokens(spark.createDataFrame([], "doc_id int, text string")).count() == 0
