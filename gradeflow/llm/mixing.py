"""Mix the sources of a corpus to target weights by weighted fair queueing.

Each source's documents queue in a shuffled order. A document's virtual finish
time is the number of its source's words up to its end, divided by the source's
target; taking documents in order of that time serves every source in proportion
to its target at any moment. The mix is the queue's head, up to a total budget.

Running sums over a whole source, and the order over the whole corpus, are both
taken in two steps: sums per small range first, then exact order within a range.
No source, however large, has to pass through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gradeflow.llm.words import word_count

MAX_REPEATS = 3
# A source's queue is summed in 2^14 ranges of its shuffled order.
QUEUE_BITS = 14
# Finish times are summed in ranges 1/8192 of an octave wide: the words between
# two times are in proportion to the time between them, so a range is small.
RANGES_PER_OCTAVE = 8192


def cycled_weights(sources: DataFrame, source_col: str = "source",
                   weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Give each row of ``sources`` a ``weight``: the given ones in turn, by source name, null last."""
    place = F.row_number().over(Window.orderBy(F.col(source_col).asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: each source's share by weight of the summed ``source_size``.

    No target exceeds ``max_repeats`` times its source; what is cut off is shared
    among the others by weight until none is above. In order of size per weight,
    the sources before some point are full and the rest get one common amount per
    weight. That amount is the largest of the amounts found by taking each point
    in turn. One row per source is read, in one task.
    """
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (sources.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
            .drop("most", "total", "level"))


def _finish(copy: int | Column) -> Column:
    """Virtual finish time of a document's n-th copy, counted from 0."""
    return (F.lit(copy) * F.col("source_size") + F.col("position")) / F.col("target")


def allot(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights: Sequence[float] = (1, 2, 3), max_repeats: int = MAX_REPEATS,
          seed: int = 0) -> DataFrame:
    """Per document: ``id, source, mark, size, source_size, target, copies`` and ``finish``.

    ``size`` counts words; ``copies`` is how often the mix takes the document, 0
    to ``max_repeats``; ``finish`` is its first copy's virtual finish time and
    ``mark`` a hash of its text. The budget is the corpus's own number of words.
    Null and empty texts have size 0 and are never taken. Null is a source like
    any other. Rows equal in id, source and text are separate documents. The
    order depends on id, text and ``seed`` alone, so reruns agree.
    """
    text = F.col(text_col).cast("string")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                        F.xxhash64(text).alias("mark"), word_count(text).alias("size"))
    order = F.xxhash64(F.lit(seed), "id", "mark")
    queued = sized.withColumn("order", order).withColumn("lot", F.shiftright("order", 64 - QUEUE_BITS))
    queued = queued.checkpoint()

    lots = queued.groupBy("source", "lot").agg(F.sum("size").alias("lot_size"))
    sources = lots.groupBy("source").agg(F.sum("lot_size").alias("source_size"))
    targets = source_targets(cycled_weights(sources, weights=weights), max_repeats)
    earlier = Window.partitionBy("source").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (lots.withColumn("ahead", F.coalesce(F.sum("lot_size").over(earlier), F.lit(0))).alias("l")
             .join(targets.alias("t"), F.col("l.source").eqNullSafe(F.col("t.source")))
             .select("l.source", "l.lot", "ahead", "source_size", "target"))
    within = (Window.partitionBy("source", "lot").orderBy("order", "id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (queued.withColumn("running", F.sum("size").over(within)).alias("q")
              .join(ahead.alias("a"), F.col("q.source").eqNullSafe(F.col("a.source"))
                    & (F.col("q.lot") == F.col("a.lot")))
              .select("id", "q.source", "mark", "size", "order", "source_size", "target",
                      (F.col("ahead") + F.col("running")).alias("position"))
              .checkpoint())

    stop = _first_beyond_budget(placed, max_repeats)
    if stop is None:
        copies = F.lit(max_repeats)
    else:
        end = F.struct(F.lit(stop["finish"]), F.lit(stop["order"]).cast("long"), F.lit(stop["copy"]))
        taken = [F.when(F.struct(_finish(n), F.col("order"), F.lit(n)) < end, 1).otherwise(0)
                 for n in range(max_repeats)]
        copies = sum(taken[1:], taken[0])
    copies = F.when(F.col("size") > 0, copies).otherwise(0)
    return placed.select("id", "source", "mark", "size", "source_size", "target", copies.alias("copies"),
                         F.when(F.col("size") > 0, _finish(0)).alias("finish"))


def _first_beyond_budget(placed: DataFrame, max_repeats: int) -> Row | None:
    """The first (finish, order, copy) in the common queue that the budget no longer covers, if there is one."""
    budget = placed.agg(F.sum("size")).first()[0]
    copies = (placed.filter("size > 0")
              .withColumn("copy", F.explode(F.array(*[F.lit(n) for n in range(max_repeats)])))
              .select("size", F.struct(_finish(F.col("copy")).alias("finish"), "order", "copy").alias("at"))
              .withColumn("range", F.floor(F.log2("at.finish") * RANGES_PER_OCTAVE)))
    ranges = copies.groupBy("range").agg(F.sum("size").alias("words"))
    cut = (ranges.withColumn("until", F.sum("words").over(Window.orderBy("range")))
           .filter(F.col("until") > F.lit(budget)).orderBy("range").first())
    if cut is None:
        return None
    left = budget - (cut["until"] - cut["words"])
    return (copies.filter(F.col("range") == cut["range"])
            .withColumn("running", F.sum("size").over(Window.orderBy("at")))
            .filter(F.col("running") > left).agg(F.min("at")).first()[0])


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        **settings) -> DataFrame:
    """The mixed corpus in its order: each document's row as often as the mix takes it.

    Adds ``mix_finish``, each copy's own virtual finish time, and ``mix_copy`` (0
    for the first). The result is sorted by them over all partitions, so whoever
    reads it in order is served by all sources in proportion to their targets at
    any moment. Rows equal in id, source and text are taken equally often.
    Settings are those of :func:`allot`.
    """
    plan = (allot(docs, id_col, text_col, source_col, **settings).filter("copies > 0")
            .groupBy("id", "source", "mark")
            .agg(F.max("copies").alias("copies"), F.min("finish").alias("finish"),
                 F.max(F.col("source_size") / F.col("target")).alias("round")))
    same = (F.col(f"d.{id_col}").eqNullSafe(F.col("p.id"))
            & F.col(f"d.{source_col}").cast("string").eqNullSafe(F.col("p.source"))
            & (F.xxhash64(F.col(f"d.{text_col}").cast("string")) == F.col("p.mark")))
    copies = F.explode(F.sequence(F.lit(0), F.col("p.copies") - 1)).alias("mix_copy")
    return (docs.alias("d").join(plan.alias("p"), same)
            .select("d.*", F.col("p.finish").alias("_first"), F.col("p.round").alias("_round"), copies)
            .withColumn("mix_finish", F.col("_first") + F.col("mix_copy") * F.col("_round"))
            .select(*[F.col(f"`{c}`") for c in docs.columns], "mix_finish", "mix_copy")
            .orderBy("mix_finish", "mix_copy", F.col(f"`{id_col}`")))
