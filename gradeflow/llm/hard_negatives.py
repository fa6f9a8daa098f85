"""Hard negatives: rows of other labels that score almost as high as an anchor's own kind.

Candidates are stored as Parquet blocks in the order of a Hilbert curve, so a
block's vectors resemble each other, and each block has a zone map: the least and
greatest value of every dimension. From these, interval arithmetic bounds the
scores that an anchor can have within a block. An anchor reads the blocks whose
bounds meet the window of scores in which its negatives lie. All results are exact.

Scores are inner products of fixed-point numbers: a component counts as the whole
number below ``SCALE`` times its value, so equal scores are equal everywhere. They
are exact up to 2^40, far above those of unit vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.plans.storage import fresh_dir

SCALE = 256
# The curve's cells per dimension are 2^CURVE_BITS, over the values from -1 to 1.
CURVE_BITS = 4
BLOCK_ROWS = 2048
# All zone maps together hold at most this many values; more data make larger blocks.
ZONE_VALUES = 1 << 20
# Anchors that are compared with a slice of a block at a time.
PART_ANCHORS = 1024

BLOCKS = ("block int, slice int, ids array<long>, labels array<string>, vectors array<double>, low array<double>, "
          "high array<double>")


def curve_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place on the Hilbert curve of each row's cell, as bytes that sort like it.

    Going from coarse to fine, each half-space a cell lies in turns or mirrors the
    finer coordinates; the resulting bits, one of each dimension at a time, are a
    Gray code of the place.
    """
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] ^= np.where(upper, finer, swap)
            axis ^= swap
    planes = np.array([(axes >> bit) & 1 for bit in range(bits - 1, -1, -1)], np.uint8)
    gray = planes.reshape(-1, axes.shape[1]).T
    return [row.tobytes() for row in np.packbits(np.bitwise_xor.accumulate(gray, axis=1), axis=1)]


def matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors of a column, one below the other; its rows may hold one or many."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def usable_rows(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector`` in fixed point, of the rows that can be compared at all."""
    vector = F.col(vector_col).cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & whole & (F.size(vector) > 0))
            .groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label_col).cast("string").alias("label"),
                                F.transform(vector, lambda x: F.floor(x * SCALE).cast("double")).alias("vector"))).alias("row"))
            .select("id", "row.*"))


def write_blocks(rows: DataFrame, count: int, dims: int, folder: str) -> DataFrame:
    """Store the rows as blocks along the curve; a block is one partition, in slices that fit a task.

    The zone map is in the row of a block's last slice.
    """
    block_rows = max(BLOCK_ROWS, -(-count * dims // ZONE_VALUES))

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (matrix(batch.column("vector"), dims) + SCALE) * ((1 << CURVE_BITS) / (2 * SCALE))
            keys = curve_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1).astype(np.int64), CURVE_BITS)
            yield batch.append_column("place", pa.array(keys, pa.binary()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high, held, number = None, None, None, 0

        def row(last: bool) -> pa.RecordBatch:
            block, ids, labels, vectors = held
            values = [[block], [number], [ids], [labels], [vectors], [low if last else None], [high if last else None]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.string()), *[pa.list_(pa.float64())] * 3]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)],
                                              [field.split()[0] for field in BLOCKS.split(", ")])

        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                if held:
                    yield row(last=False)
                    number += 1
                vectors = matrix(part.column("vector"), dims)
                low = np.minimum(vectors.min(0), low if held else np.inf)
                high = np.maximum(vectors.max(0), high if held else -np.inf)
                held = (part.column("block")[0].as_py(), part.column("id").to_numpy(), part.column("label").to_pylist(),
                        vectors.ravel())
        if held:
            yield row(last=True)

    placed = rows.mapInArrow(add_keys, "id long, label string, vector array<double>, place binary")
    (placed.repartitionByRange(count // block_rows + 1, "place", "id").sortWithinPartitions("place", "id")
     .withColumn("block", F.spark_partition_id()).mapInArrow(pack, BLOCKS).write.parquet(folder))
    return rows.sparkSession.read.parquet(folder)


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the k highest allowed scores in each row; of equal ones, the leftmost columns'."""
    width = scores.shape[1]
    order = np.where(allowed, scores * width + np.arange(width, 0, -1), -np.inf)
    top = np.argpartition(order, max(width - k, 0), axis=1)[:, -k:] if width > k else np.tile(np.arange(width), (len(order), 1))
    row, at = np.nonzero(np.take_along_axis(order, top, 1) > -np.inf)
    return row, top[row, at]


def search(anchors: DataFrame, blocks: DataFrame, dims: int, k: int, other_labels: bool) -> DataFrame:
    """The k best rows in each of the anchors' windows: ``anchor, window, id, score``.

    ``anchors`` has ``id, label, vector, part`` and ``windows``, an array of structs
    ``name, least, most``. Partners have the anchor's label, or only other ones.
    """
    zones = blocks.filter("low IS NOT NULL").select("block", "slice", "low", "high").collect()
    low, high = (np.array([z[side] for z in zones]).reshape(-1, dims) for side in ("low", "high"))
    slices = [(z["block"], s) for z in zones for s in range(z["slice"] + 1)]
    zone_of = np.repeat(np.arange(len(zones)), [z["slice"] + 1 for z in zones])
    shared = blocks.sparkSession.sparkContext.broadcast((low, high, np.array(slices, np.int32).reshape(-1, 2), zone_of))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high, slices, zone_of = shared.value
        for batch in batches:
            vectors = matrix(batch.column("vector"), dims)
            up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
            most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
            windows = batch.column("windows").to_pylist()
            lowest, highest = (np.array([[pick(w[side] for w in ws)] for ws in windows])
                               for side, pick in (("least", min), ("most", max)))
            meets = (most >= lowest) & (least <= highest)
            row, at = np.nonzero(meets[:, zone_of])
            for start in range(0, len(row), 10_000):
                some = row[start:start + 10_000]
                block, number = slices[at[start:start + 10_000]].T
                out = batch.take(pa.array(some))
                yield out.append_column("block", pa.array(block)).append_column("slice", pa.array(number))

    def compare(anchors: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and block.num_rows:
            ids = block["ids"].combine_chunks().flatten().to_numpy()
            by_id = np.argsort(ids)
            ids, labels = ids[by_id], np.array(block["labels"].combine_chunks().flatten().to_pylist(), object)[by_id]
            scores = matrix(anchors["vector"], dims) @ matrix(block["vectors"], dims)[by_id].T
            own, anchor = np.array(anchors["label"].to_pylist(), object), anchors["id"].to_numpy()
            partner = (own[:, None] == labels) != other_labels
            partner &= anchor[:, None] != ids
            windows = anchors["windows"].to_pylist()
            for n in range(max(map(len, windows))):
                name = np.array([w[n]["name"] if n < len(w) else 0 for w in windows], np.int64)
                least, most = (np.array([w[n][c] if n < len(w) else np.nan for w in windows]) for c in ("least", "most"))
                row, at = best(scores, partner & (scores >= least[:, None]) & (scores <= most[:, None]), k)
                found.append((anchor[row], name[row], ids[at], scores[row, at]))
        columns = [np.concatenate(c) for c in zip(*found)] or [[]] * 4
        return pa.table([pa.array(np.asarray(c).astype(np.int64)) for c in columns], ["anchor", "window", "id", "score"])

    key = ["block", "slice", "part"]
    wanted = anchors.mapInArrow(choose, "id long, label string, vector array<double>, part int, "
                                        "windows array<struct<name: long, least: double, most: double>>, block int, slice int")
    needed = wanted.select(*[F.col(c).alias(c) for c in key]).distinct()
    read = blocks.select("block", "slice", "ids", "labels", "vectors").join(needed, key[:2])
    hits = (wanted.groupBy(*key).cogroup(read.groupBy(*key))
            .applyInArrow(compare, "anchor long, window long, id long, score long"))
    ranked = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
         label_col: str = "label", positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` tells which rows, by ``id``, are anchors. An anchor's positives are
    its best rows of the same label. For each of them, its negatives are the best
    rows of other labels whose score is within ``window``, in per cent of the
    positive's. Higher scores come first, equal ones by id. Fewer rows are given
    where fewer exist. Rows without an id, a label or a vector, and those with a
    component that is null or not finite, take no part, nor do vectors of another
    length than most. Of rows with the same id, the one with the least label and
    vector counts.
    """
    rows = usable_rows(vectors, id_col, vector_col, label_col).checkpoint()
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.mode(F.size("vector"), deterministic=True).alias("dims")).first()
    dims = size["dims"] or 1
    rows = rows.filter(F.size("vector") == dims)
    blocks = write_blocks(rows, size["n"], dims, fresh_dir(vectors.sparkSession, "vector-blocks"))

    chosen = rows.filter(anchors)
    parts = chosen.count() // PART_ANCHORS + 1
    chosen = chosen.withColumn("part", F.pmod(F.hash("id"), F.lit(parts)))
    limits = lambda name, least, most: F.struct(name.cast("long").alias("name"), least.cast("double").alias("least"),
                                                most.cast("double").alias("most"))
    anything = F.array(limits(F.lit(0), F.lit("-Infinity"), F.lit("Infinity")))
    own = search(chosen.withColumn("windows", anything), blocks, dims, positives, other_labels=False).checkpoint()
    near = (own.groupBy(F.col("anchor").alias("id"))
            .agg(F.collect_list(limits(F.col("id"), F.ceil(F.col("score") * window[0] / 100),
                                       F.floor(F.col("score") * window[1] / 100))).alias("windows")))
    others = search(chosen.join(near, "id").select("id", "label", "vector", "part", "windows"), blocks, dims, negatives,
                    other_labels=True)
    return (others.withColumnsRenamed({"anchor": "anchor_id", "window": "positive_id", "id": "negative_id", "score": "negative_score"})
            .join(own.select(F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"),
                             F.col("score").alias("positive_score")), ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
