"""Fluency of documents under a stupid-backoff n-gram model of the whole corpus.

A word after two others scores the share of the pair's occurrences that it
followed; if the three never occur together elsewhere, 0.4 times its score after
one word, and so on down to its own frequency (Brants et al., "Large Language
Models in Machine Translation", 2007). A document's own words are taken out of
the counts, as it would otherwise vouch for itself.

The model is three joins by hash. Documents lie in blocks of a bounded number of
words. Each block's n-grams, every one once with its count, are exploded to the
count table's partitions by hash; each partition sums them and answers the blocks
that share an n-gram with others; each block joins the answers to its n-grams and
sums per document. An n-gram that every document has costs each block one entry.
A table row carries all n-grams of a block for a partition as packed columns: one
row per n-gram would be several times the corpus in size. Hashes are sorted, so
their differences are short and compress.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.words import utf8_values, word_count

ORDER = 3
BACKOFF = 0.4
BLOCK_WORDS = 500_000
# Bits of a hash that travel, beside those that name its partition.
KEY_BITS = 40


# N-grams of a block ----------------------------------------------------------

def _mix(keys: np.ndarray) -> np.ndarray:
    """Spread differences over all bits (a 64-bit finalizer)."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return keys ^ (keys >> np.uint64(33))


def block_ngrams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each word, orders 1 to ``order`` in rows; which exist; each word's text."""
    hashes: dict[bytes, int] = {}
    words, owner = [], []
    for number, text in enumerate(texts):
        own = text.lower().split()
        for word in set(own).difference(hashes):
            hashes[word] = xxhash.xxh64_intdigest(word)
        words.append(np.fromiter(map(hashes.__getitem__, own), np.uint64, len(own)))
        owner.append(np.full(len(own), number))
    word, owner = np.concatenate(words), np.concatenate(owner)
    grams, exists = np.empty((order, len(word)), np.uint64), np.zeros((order, len(word)), bool)
    grams[0], exists[0] = _mix(word), True
    for n in range(1, order):
        grams[n, n:] = _mix(grams[n - 1, n - 1:-1] * np.uint64(3) + word[n:] + np.uint64(n))
        exists[n, n:] = owner[n:] == owner[:-n] if n < len(owner) else False
    return grams, exists, owner


def _parts(keys: np.ndarray, part_bits: int) -> np.ndarray:
    """First place of each partition among sorted hashes, and the end."""
    return np.searchsorted(keys >> np.uint64(64 - part_bits), np.arange((1 << part_bits) + 1, dtype=np.uint64))


def pack(values: np.ndarray) -> bytes:
    """Whole numbers compressed byte by byte: all lowest bytes, then all second ones, and so on."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, count * 8, codec="zstd"), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(packed: bytes, count: int) -> np.ndarray:
    return np.cumsum(unpack(packed, count), dtype=np.uint64)


def _request(texts: list[bytes], order: int, part_bits: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """For each partition: its number, and how many n-grams of the block it has, which, and how often."""
    grams, exists, _ = block_ngrams(texts, order)
    keys, counts = np.unique(grams[exists], return_counts=True)
    within = (keys << np.uint64(part_bits)) >> np.uint64(64 - KEY_BITS)
    bounds = _parts(keys, part_bits)
    for part in np.flatnonzero(bounds[1:] > bounds[:-1]).tolist():
        a, b = bounds[part], bounds[part + 1]
        yield part, int(b - a), pack_sorted(within[a:b]), pack(counts[a:b])


def _answers(requests: pa.Table) -> pa.Table:
    """For each block, the places of its n-grams that others have too, and their total counts."""
    sizes = requests.column("n").to_pylist()
    keys = np.concatenate([unpack_sorted(k, n) for k, n in zip(requests.column("keys").to_pylist(), sizes)])
    counts = [unpack(c, n) for c, n in zip(requests.column("counts").to_pylist(), sizes)]
    _, which = np.unique(keys, return_inverse=True)
    totals = np.bincount(which, np.concatenate(counts)).astype(np.uint64)[which]
    rows, at = [], 0
    for count in counts:
        total = totals[at:at + len(count)]
        shared = np.flatnonzero(total > count)
        rows.append((len(shared), pack_sorted(shared), pack(total[shared])))
        at += len(count)
    shared, places, sums = zip(*rows)
    return pa.table({"block": requests.column("block"), "part": requests.column("part"),
                     "n": pa.array(shared, pa.int64()), "places": pa.array(places, pa.binary()),
                     "totals": pa.array(sums, pa.binary())})


def block_scores(texts: list[bytes], answers: list[tuple[int, int, bytes, bytes]], order: int, part_bits: int,
                 corpus_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of words, and summed natural logarithms of the words' scores, of each text."""
    grams, exists, owner = block_ngrams(texts, order)
    keys, which, totals = np.unique(grams[exists], return_inverse=True, return_counts=True)
    bounds = _parts(keys, part_bits)
    for part, shared, places, sums in answers:
        totals[bounds[part] + unpack_sorted(places, shared).astype(np.int64)] = unpack(sums, shared)
    own_words = np.bincount(owner, minlength=len(texts))
    # What all other documents have of each n-gram.
    elsewhere = np.zeros(grams.shape)
    _, pair, own = np.unique(which * len(texts) + np.broadcast_to(owner, grams.shape)[exists],
                             return_inverse=True, return_counts=True)
    elsewhere[exists] = totals[which] - own[pair]
    rest = np.maximum(corpus_words - own_words, 1)[owner]
    # A word that no other document has counts as half an occurrence.
    score = np.maximum(elsewhere[0], 0.5) / rest
    for n in range(1, order):
        context = np.concatenate([[0.0], elsewhere[n - 1, :-1]])
        seen = elsewhere[n] > 0
        score = np.where(exists[n], np.where(seen, elsewhere[n] / np.maximum(context, 1), BACKOFF * score), score)
    return own_words, np.bincount(owner, np.log(score), len(texts))


# Corpus ----------------------------------------------------------------------

def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    order: int = ORDER) -> DataFrame:
    """Per document: id, ``n_words``, ``log_score`` (summed natural logarithms), ``mean_log_score``.

    Words are lower-cased (A-Z) and parted by white space; all documents count.
    Null and empty texts have no words, ``log_score`` 0 and a null mean. Every
    row is scored; rows that share an id are separate documents.
    """
    text = F.col(text_col).cast("string")
    corpus_words = docs.agg(F.sum(word_count(text))).first()[0] or 0
    blocks = corpus_words // BLOCK_WORDS + 1
    part_bits = max(1, (blocks - 1).bit_length())
    placed = (docs.select(F.col(id_col).alias("id"), text.alias("text"))
              .withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks))).repartition("block"))

    def request(key: tuple, table: pa.Table) -> pa.Table:
        rows = list(zip(*_request(utf8_values(table.column("text")), order, part_bits))) or [[]] * 4
        return pa.table({"block": pa.array([key[0].as_py()] * len(rows[0]), pa.int64()),
                         "part": pa.array(rows[0], pa.int64()), "n": pa.array(rows[1], pa.int64()),
                         "keys": pa.array(rows[2], pa.binary()), "counts": pa.array(rows[3], pa.binary())})

    def score(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        given = zip(*(answers.column(c).to_pylist() for c in ("part", "n", "places", "totals")))
        words, sums = block_scores(utf8_values(table.column("text")), list(given), order, part_bits, corpus_words)
        return pa.table({"id": table.column("id"), "n_words": pa.array(words, pa.int64()),
                         "log_score": pa.array(sums, pa.float64())})

    packed = "block long, part long, n long, {} binary, {} binary"
    requests = placed.groupBy("block").applyInArrow(request, packed.format("keys", "counts"))
    answers = requests.groupBy("part").applyInArrow(_answers, packed.format("places", "totals"))
    kind = placed.schema["id"].dataType.simpleString()
    scored = (placed.groupBy("block").cogroup(answers.groupBy("block"))
              .applyInArrow(score, f"id {kind}, n_words long, log_score double"))
    return scored.select(F.col("id").alias(id_col), "n_words", "log_score",
                         F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score"))
