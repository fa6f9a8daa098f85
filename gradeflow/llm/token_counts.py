"""Token counts of the parts of documents, from one encoding of each whole document.

Counting parts by themselves gives other tokens than the model sees, because
tokens cross the parts' borders. So each text is encoded once, every token's
character span is found from its length in bytes, and spans are joined to the
parts' spans. A token that crosses a border belongs to the part that holds its
first character; how many a part has of those is reported too.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Rows handed on at a time.
OUTPUT_ROWS = 100_000


class Tokenizer:
    """A byte-level BPE whose tokens are exactly the text's bytes, piece by piece."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token, and the one after its last."""
        ids = np.array(self.encoding.encode_ordinary(text), np.int64)
        ends = np.cumsum(self.sizes[ids])
        starts_character = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        character = np.cumsum(starts_character) - 1
        return character[ends - self.sizes[ids]], character[ends - 1] + 1


def attribute(first: np.ndarray, after: np.ndarray, starts: np.ndarray,
              ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per part, and how many of them end beyond it.

    Parts are in order and do not overlap. Tokens that begin in no part count nowhere.
    """
    part = np.searchsorted(starts, first, "right") - 1
    inside = (part >= 0) & (first < ends[part]) if len(starts) else np.zeros(len(first), bool)
    part, crossing = part[inside], (after > ends[part])[inside] if len(starts) else inside[:0]
    return np.bincount(part, minlength=len(starts)), np.bincount(part[crossing], minlength=len(starts))


def lines(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Spans of a text's lines, each with the line feed that ends it."""
    sizes = np.fromiter((len(line) + 1 for line in text.split("\n")), np.int64)
    sizes[-1] -= 1
    ends = np.cumsum(sizes)
    return (ends - sizes)[sizes > 0], ends[sizes > 0]


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts_col: str | None = None,
                 vocabulary: str | None = None) -> DataFrame:
    """One row per part: the document's id, ``part`` (from 0), ``start``, ``end``, ``tokens``, ``crossing``.

    Parts are a text's lines, or the spans in ``parts_col``, an array of structs
    ``start, end`` in characters, in order and without overlap; null stands for
    no parts. Null and empty texts have no lines. Every row is counted, repeated
    ones too. ``vocabulary`` is the path of a rank file, by default the one in
    the folder that ``TOKENIZER_DIR`` names; it is read once, on the driver.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    parts = F.col(parts_col) if parts_col else F.lit(None).cast("array<struct<start: int, end: int>>")
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), parts.alias("parts"))
    names = ["id", "part", "start", "end", "tokens", "crossing"]

    def rows(batch: pa.RecordBatch, tokenizer: Tokenizer) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        spans = batch.column("parts").to_pylist() if parts_col else None
        for row, text in enumerate(batch.column("text").to_pylist()):
            text = text or ""
            if parts_col:
                starts, ends = (np.array([p[side] for p in spans[row] or []], np.int64) for side in ("start", "end"))
            else:
                starts, ends = lines(text)
            tokens, crossing = attribute(*tokenizer.spans(text), starts, ends)
            held.append((np.full(len(starts), row), np.arange(len(starts)), starts, ends, tokens, crossing))
            size += len(starts)
            if size >= OUTPUT_ROWS or row == batch.num_rows - 1:
                owner, *columns = (np.concatenate(c) for c in zip(*held))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(owner)), *[pa.array(c, pa.int64()) for c in columns]], names)
                held, size = [], 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks.value)
        for batch in batches:
            yield from rows(batch, tokenizer)

    kind = picked.schema["id"].dataType.simpleString()
    schema = f"id {kind}, " + ", ".join(f"`{name}` long" for name in names[1:])
    return picked.mapInArrow(count, schema).withColumnRenamed("id", id_col)
