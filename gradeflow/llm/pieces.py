"""SentencePiece encoding and decoding through a table of distinct words.

The vocabulary marks spaces, and no piece holds a mark after another character.
So a text can be cut before every mark that follows something else: no piece
crosses the cut, and a word has the same pieces wherever it stands. Each batch of
texts keeps its distinct words in a table, encodes and decodes every one of them
once, and puts texts together again by looking up their words by position. Texts
never leave their task, so nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
MARK = "▁"
SPACE = 0x20
# Bytes of text whose words share one table; a longer text has a table of its own.
TABLE_BYTES = 16 << 20


def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model, if words can be encoded by themselves: else ValueError."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    crossing = [piece for piece in map(processor.id_to_piece, range(processor.vocab_size()))
                if MARK in piece.lstrip(MARK)]
    if crossing:
        raise ValueError(f"pieces cross the marks of words: {crossing[:5]}")
    if processor.normalize(" ﬁ　 x ") != f"{MARK}{MARK}ﬁ　{MARK}x{MARK}":
        raise ValueError("the model changes texts before it encodes them; only spaces may become marks")
    return processor


def offsets_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text begins, with the end of the last, and all their bytes."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return at - at[0], np.frombuffer(data or b"", np.uint8)[at[0]:at[-1]]


def strings(offsets: np.ndarray, data: np.ndarray | pa.Buffer) -> pa.StringArray:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """All words in a row, and the number of the first one of each text, with the number of all.

    A word is cut off before each space that follows another character, and loses
    that space; further spaces before it stay. An empty text has no words.
    """
    ends, data = offsets_of(texts)
    first = np.zeros(len(data), bool)
    first[ends[:-1][ends[:-1] < ends[1:]]] = True
    cut = data == SPACE
    cut[1:] &= data[:-1] != SPACE
    cut &= ~first
    begins = np.flatnonzero(first | cut)
    removed = np.cumsum(cut[begins])
    offsets = np.append(begins - removed + cut[begins], len(data) - (removed[-1] if len(removed) else 0))
    return strings(offsets, data[~cut]), np.searchsorted(begins, ends)


def encode_texts(texts: pa.Array, processor: sentencepiece.SentencePieceProcessor) -> tuple[pa.Array, pa.Array]:
    """The ids of each text, and the text that they decode to."""
    in_order, bounds = words(pc.replace_substring(texts, MARK, " "))
    table = in_order.dictionary_encode()
    position, distinct = table.indices, table.dictionary.to_pylist()
    # The library puts the word's mark back; a mark alone would be an empty text to it.
    ids = [found or [processor.piece_to_id(MARK)] for found in processor.encode(distinct, num_threads=1)]
    decoded = pa.array([" " + text for text in processor.decode(ids, num_threads=1)] if ids else [], pa.string())
    ids = pa.array(ids, pa.list_(pa.int32()))
    sizes = pc.list_value_length(ids).to_numpy(zero_copy_only=False)[position.to_numpy(zero_copy_only=False)]
    until = np.append(0, np.cumsum(sizes, dtype=np.int64))[bounds]
    whole = pa.ListArray.from_arrays(pa.array(until, pa.int32()), ids.take(position).flatten())
    ends, data = offsets_of(decoded.take(position))
    ends, kept = ends[bounds], np.ones(len(data), bool)
    filled = ends[:-1] < ends[1:]
    kept[ends[:-1][filled]] = False  # the space before a text's first word
    return whole, strings(ends - np.append(0, np.cumsum(filled)), data[kept])


def tables(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts that share a table of words."""
    ends, _ = offsets_of(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + TABLE_BYTES, "right")) - 1)
        yield start, stop - start
        start = stop


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None) -> DataFrame:
    """Each document's id, its piece ``ids`` and the text ``decoded`` from them.

    Ids are those of the whole text in the library, without begin and end. Null
    texts are empty and have none. Every row is encoded, repeated ones and those
    without an id too. ``model`` is the path of a model file, by default the one
    in the folder that ``TOKENIZER_DIR`` names; it is read once, on the driver.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        content = file.read()
    load_model(content)
    shared = docs.sparkSession.sparkContext.broadcast(content)
    picked = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load_model(shared.value)
        for batch in batches:
            texts = batch.column("text").cast(pa.string())
            for start, length in tables(texts):
                ids, decoded = encode_texts(texts.slice(start, length), processor)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(start, length), ids, decoded],
                                                 ["id", "ids", "decoded"])

    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(encode_batches, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)
