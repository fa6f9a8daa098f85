"""Training texts from chat event logs.

A chat service logs events, not messages: pieces of streamed answers, edits of
whole messages and regenerated answers. Events are folded in order of sequence
into each message's final text, and each conversation's messages are rendered into one
text with marked turns and a loss mask over what the assistant said.

Marks cannot be forged: control strings inside texts get a backslash after their
first character, one more than they already had, and reading takes it away again.
Everything is DataFrame functions. A conversation is one row of the result, so a
single conversation has to fit a row; its events and messages are only brought
together as far as that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
# Strings that this template or common tokenizers give a meaning, after their first character.
CONTROL_REST = r"(\||/?s>|/?INST\]|</?SYS>>)"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL_REST}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL_REST}", "$1$2$3")


# Events ----------------------------------------------------------------------

def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, place, role, text`` of a log.

    Events have ``conv_id, seq, message, role, kind, text``. ``delta`` appends its
    text to the message, ``edit`` replaces the message by its text, and
    ``regenerate`` discards what was there and begins with its text. Messages
    are placed by their first event and have its role. An event logged twice
    counts once; null texts and roles are empty.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    restart = F.when(F.col("kind") != "delta", F.col("seq"))
    valid = F.filter(F.array_sort(F.array_distinct("log")),
                     lambda e: F.col("restart").isNull() | (e["seq"] >= F.col("restart")))
    return (events.groupBy("conv_id", "message")
            .agg(F.min(F.struct("seq", F.coalesce("role", F.lit("")).alias("role"))).alias("first"),
                 F.max(restart).alias("restart"), F.collect_list(event).alias("log"))
            .select("conv_id", F.col("first.seq").alias("place"), F.col("first.role").alias("role"),
                    F.array_join(F.transform(valid, lambda e: e["text"]), "").alias("text")))


# Template --------------------------------------------------------------------

def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss``.

    ``loss`` lists what the model learns to write: ``turn`` (from 0), ``turn_start``,
    the turn's first character in the whole text, and ``start`` and ``length`` of
    the assistant's words within the turn, all in characters.
    """
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    earlier = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    turns = (messages.select("conv_id", "place", "role", head.alias("head"), escape(F.col("text")).alias("body"))
             .withColumn("size", F.length("head") + F.length("body") + len(END))
             .withColumn("turn_start", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
             .withColumn("turn", F.coalesce(F.count("size").over(earlier), F.lit(0)).cast("int")))
    mask = F.when(F.col("role") == LEARNED_ROLE, F.struct(
        "turn", "turn_start", F.length("head").alias("start"), F.length("body").alias("length")))
    return (turns.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("turn", F.concat("head", "body", F.lit(END)).alias("piece"))))
                 .alias("pieces"), F.array_sort(F.collect_list(mask)).alias("loss"))
            .select("conv_id", F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"),
                    "loss"))


def read_back(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns, learned, chars``: turns (``role, text``), texts under the loss mask, length as rendered."""
    pieces = F.split("formatted", r"<\|end\|>\n", -1)
    cut = F.slice("pieces", 1, F.size("pieces") - 1)
    role_end = lambda piece: F.substring_index(piece, TEXT, 1)
    turn = lambda piece: F.struct(
        unescape(F.substring(role_end(piece), F.lit(len(TURN) + 1), F.length(piece))).alias("role"),
        unescape(F.substring(piece, F.length(role_end(piece)) + len(TEXT) + 1, F.length(piece))).alias("text"))
    learned = lambda m: unescape(F.substring(F.get("pieces", m["turn"]), m["start"] + 1, m["length"]))
    return (conversations.withColumn("pieces", pieces)
            .select("conv_id", F.transform(cut, turn).alias("turns"), F.transform("loss", learned).alias("learned"),
                    F.length("formatted").cast("long").alias("chars")))


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold a log's events and render its conversations: ``conv_id, formatted, loss``."""
    return render(fold_events(events))


def digests(conversations: DataFrame) -> DataFrame:
    """Sizes and hashes of rendered conversations as read back from them, to compare with their source."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_back(conversations).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"))
