"""Event folding and exact round trips; all chat turns here are made up for the test."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gradeflow.llm import chat

EVENTS = "conv_id long, seq long, message string, role string, kind string, text string"


def test_folding(spark):
    log = [(1, 1, "a", "user", "delta", "helo"), (1, 2, "b", "assistant", "delta", "One"),
           (1, 3, "b", "assistant", "delta", " draft"), (1, 4, "b", "assistant", "regenerate", "An"),
           (1, 5, "b", "assistant", "delta", None), (1, 6, "b", "assistant", "delta", " answer"),
           (1, 6, "b", "assistant", "delta", " answer"), (1, 9, "a", "user", "edit", "hello"),
           (2, 1, "a", None, "delta", None)]
    events = spark.createDataFrame(log, EVENTS).repartition(4)
    got = chat.fold_events(events).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.role, r.text) for r in got] == [(1, "user", "hello"), (1, "assistant", "An answer"), (2, "", "")]


MARKS = st.sampled_from(["<|", "|>", "<|turn|>", "<|text|>", "<|end|>\n", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>",
                         "<</SYS>>", "\\", "<", "[", "\n", "é", "😀", "a"])
TEXTS = st.lists(MARKS, max_size=12).map("".join)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|text|>", ""]), TEXTS), min_size=1, max_size=5),
                min_size=1, max_size=30))
def test_round_trip(spark, conversations):
    rows = [(c, i, role, text) for c, turns in enumerate(conversations) for i, (role, text) in enumerate(turns)]
    messages = spark.createDataFrame(rows, "conv_id long, place long, role string, text string")
    rendered = chat.render(messages).checkpoint()
    for r in chat.read_back(rendered).collect():
        turns = conversations[r.conv_id]
        assert [tuple(t) for t in r.turns] == turns
        assert r.learned == [text for role, text in turns if role == "assistant"]
    for r in rendered.collect():
        for m in r.loss:
            start = m.turn_start + m.start
            assert r.formatted[start:start + m.length].replace("\\", "") == conversations[r.conv_id][m.turn][1].replace("\\", "")
        assert r.formatted.count("<|end|>\n") == len(conversations[r.conv_id])
        assert not any(mark in r.formatted for mark in ("</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_empty_log(spark):
    assert chat.digests(chat.format_conversations(spark.createDataFrame([], EVENTS))).count() == 0


def test_long_conversation(spark):
    rows = spark.range(20_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("place"),
                                      F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                      F.concat(F.lit("turn "), "id").alias("text"))
    got = chat.digests(chat.render(rows)).first()
    assert got.n_turns == 20_000 and got.loss_chars == sum(len(f"turn {i}") for i in range(1, 20_000, 2))
