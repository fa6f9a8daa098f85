"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Every document gets a 64-bit fingerprint of its word shingles; fingerprints that
differ in few bits belong to near copies. Candidates are found with BK-trees: a
node's children are keyed by their integer Hamming distance to it, and a search
with radius r at distance d from a node follows only the edges d-r .. d+r.

One tree over a whole corpus fits no machine, so the fingerprints are cut into
``max_bits + 2`` blocks of bits. Two fingerprints within ``max_bits`` agree in at
least two blocks, so a tree for each value of each pair of blocks misses no link.
A pair of blocks that very many fingerprints share is cut into slices, and each
slice's tree is searched with every other slice. Trees therefore have a bounded
size and travel to the tasks that search them; no task and no broadcast holds
all fingerprints. Each search returns a spanning set of links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.words import text_mark, utf8_values, without_rows
from gradeflow.operators.components import connected_components

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
SLICE_ROWS = 4096
SHARD_ROWS = 10_000
SEARCH_PAIRS = 2_000_000


# Fingerprints ----------------------------------------------------------------

def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased; 0 for a text without words.

    A bit is set when it is set in over half of the shingles' XXH64 hashes,
    repeated shingles included. A text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    starts, ends = starts[:len(words) - span], ends[span:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        bounds = zip(starts[at:at + HASHES_AT_ONCE].tolist(), ends[at:at + HASHES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in bounds], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 3) -> DataFrame:
    """``id, mark, code``: a hash of each document's text, and its fingerprint as a signed long."""
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                         text_mark(F.col(text_col)).alias("mark"))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in utf8_values(batch.column("text"))],
                             dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("mark"), pa.array(found)],
                                                 ["id", "mark", "code"])

    return picked.mapInArrow(codes, f"id {picked.schema['id'].dataType.simpleString()}, mark long, code long")


# BK-trees --------------------------------------------------------------------

class Forest:
    """BK-trees over the codes of many groups at once, held as sorted arrays.

    Every code is a node. ``keys`` holds parent * 65 + edge of all non-root nodes
    in order, so the children within a range of edges are one slice of it.
    """

    def __init__(self, group: np.ndarray, code: np.ndarray):
        self.code = code
        parent, edge = np.full(len(code), -1), np.zeros(len(code), np.int64)
        rest = np.arange(len(code))
        place = group
        while len(rest):
            order = np.argsort(place, kind="stable")
            rest, place = rest[order], place[order]
            first = np.concatenate(([True], place[1:] != place[:-1]))
            node = rest[first][np.cumsum(first) - 1][~first]
            if len(rest) == len(code):
                self.roots, self.groups = rest[first], place[first]
            rest = rest[~first]
            parent[rest], edge[rest] = node, np.bitwise_count(code[rest] ^ code[node])
            place = parent[rest] * 65 + edge[rest]
        inner = np.flatnonzero(parent >= 0)
        keys = parent[inner] * 65 + edge[inner]
        order = np.argsort(keys)
        self.keys, self.children = keys[order], inner[order]

    def search(self, group: np.ndarray, code: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(probe, node) positions of all codes of the probe's group within the radius."""
        at = np.minimum(np.searchsorted(self.groups, group), len(self.groups) - 1)
        probe = np.flatnonzero(self.groups[at] == group)
        node, found = self.roots[at[probe]], []
        while len(probe):
            distance = np.bitwise_count(code[probe] ^ self.code[node]).astype(np.int64)
            near = distance <= radius
            found.append((probe[near], node[near]))
            low = np.searchsorted(self.keys, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.keys, node * 65 + np.minimum(distance + radius, 64), "right")
            count = high - low
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            probe, node = np.repeat(probe, count), self.children[np.repeat(low, count) + offset]
        pairs = [np.concatenate(side) for side in zip(*found)] if found else [np.empty(0, np.int64)] * 2
        return pairs[0], pairs[1]


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the classes of each a with each b; a class's label is its least member."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while True:
            further = labels[labels]
            if (further == labels).all():
                break
            labels = further


def _link_shard(radius: int):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        code, inverse = np.unique(rows["code"].to_numpy().view(np.uint64), return_inverse=True)
        tree, side = rows["tree"].to_numpy(), rows["side"].to_numpy()
        held, asks = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
        labels = np.arange(len(code))
        if len(held) and len(asks):
            forest = Forest(tree[held], code[inverse[held]])
            asks = asks[np.argsort(tree[asks], kind="stable")]
            names, sizes = np.unique(tree[held], return_counts=True)
            at = np.minimum(np.searchsorted(names, tree[asks]), len(names) - 1)
            # As many searches at a time as keep the pairs under way within bounds.
            turn = np.cumsum(sizes[at]) // SEARCH_PAIRS
            for part in np.split(asks, np.flatnonzero(np.diff(turn)) + 1):
                probe, node = forest.search(tree[part], code[inverse[part]], radius)
                labels = merge(labels, inverse[part[probe]], inverse[held[node]])
        joined = np.flatnonzero(labels != np.arange(len(code)))
        return pd.DataFrame({"a": code[joined].view(np.int64), "b": code[labels[joined]].view(np.int64)})

    return link


# Links and components --------------------------------------------------------

def _shared_blocks(code: Column, max_bits: int) -> Column:
    """The code with all but two of its blocks masked out, for each pair of blocks."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [int(np.uint64(x | y).view(np.int64)) for x, y in combinations(blocks, 2)]
    return F.array(*[F.struct(F.lit(i).alias("pair"), code.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(masks)])


def link_codes(codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` that join the distinct ``code`` values within ``max_bits`` bits of each other.

    Chains of such codes come out connected; which of their links are listed is open.
    """
    spread = (codes.select("code", F.explode(_shared_blocks(F.col("code"), max_bits)).alias("k"))
              .select("code", "k.pair", "k.bits"))
    shared = (spread.groupBy("pair", "bits").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
              .withColumn("slices", F.ceil(F.col("n") / SLICE_ROWS).cast("int")))
    searched = shared.agg(F.sum(F.col("n") * F.col("slices"))).first()[0] or 0
    mine = F.pmod(F.xxhash64("code"), F.col("slices")).cast("int")
    units = (spread.join(shared, ["pair", "bits"])
             .withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .select("code",
                     F.xxhash64("pair", "bits", F.least("mine", "other"), F.greatest("mine", "other"))
                     .alias("tree"),
                     # 0: in the tree and searching it, -1: only in the tree, 1: only searching.
                     F.signum(F.col("mine") - F.col("other")).cast("int").alias("side"))
             .withColumn("shard", F.pmod("tree", F.lit(searched // SHARD_ROWS + 1))))
    return units.groupBy("shard").applyInPandas(_link_shard(max_bits), "a long, b long")


def _classes(docs: DataFrame, id_col: str, text_col: str, shingle_words: int,
             max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Each document's ``id, mark, code``, and for each code the ``first`` document of its group.

    First is the least id, null last, and among equal ids the least mark.
    """
    prints = with_fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    codes = prints.groupBy("code").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "mark")).alias("least"))
    groups = connected_components(link_codes(codes, max_bits), "a", "b").withColumnRenamed("node", "code")
    named = groups.join(codes, "code").groupBy("component").agg(F.min("least").alias("first"))
    linked = groups.join(named, "component").select("code", "first")
    return prints, codes.join(linked, "code", "left").select("code", F.coalesce("first", "least").alias("first"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the least id reachable over links, the document's
    own included. Null texts and texts without words have fingerprint zero and
    are linked like any others. A null id never names a component, unless a
    component has no other. An empty table gives an empty result. Columns other
    than the two named are not read.
    """
    prints, classes = _classes(docs, id_col, text_col, shingle_words, max_bits)
    return prints.join(classes, "code").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"))


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                  max_bits: int = 3) -> DataFrame:
    """One document of each group of near copies, that with the least id, with all its columns.

    Rows that share an id, or have none, are told apart by their texts. Of rows
    equal in id and text one stays.
    """
    prints, classes = _classes(docs, id_col, text_col, shingle_words, max_bits)
    first = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("mark") == F.col("first.mark"))
    kept = without_rows(docs, prints.join(classes, "code").filter(~first), id_col, text_col)
    repeated = prints.groupBy("id", "mark").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Most tables have no repeated rows, and are spared comparing whole texts.
    return kept if repeated.isEmpty() else kept.dropDuplicates([id_col, text_col])
