"""Quality filtering by a learned decision list over text statistics.

Each text is reduced to a few counts. Sequential covering then learns, from
labelled documents, rules such as ``symbol_share > 0.08 AND line_words <= 6``:
a rule is grown condition by condition on one part of the labels and pruned on
the other, the documents it covers are set aside, and the next rule is learned
from the rest. The list is small, readable, and applied as one ordered Spark
CASE expression, so scoring the corpus needs no Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.words import text_mark, without_rows

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
UPPER_CASE = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STOPS = b".!?"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_upper", "n_stops", "n_distinct_words")

# Labelled documents the rules are learned from, about.
TRAINING_ROWS = 20_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


# Statistics ------------------------------------------------------------------

def repeated_words(ids: np.ndarray) -> int:
    """Words that lie in a window of three words found twice or more, the first one included."""
    if len(ids) < 4:
        return 0
    _, pairs = np.unique(ids[:-1] * (ids.max() + 1) + ids[1:], return_inverse=True)
    _, triples, times = np.unique(pairs[:-1] * (ids.max() + 1) + ids[2:], return_inverse=True,
                                  return_counts=True)
    repeated = times[triples] > 1
    covered = np.zeros(len(ids), bool)
    for offset in range(3):
        covered[offset:offset + len(repeated)] |= repeated
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; all zero for null and for texts without words, symbols aside."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    return (len(words), len(text) - without(WHITE_SPACE), without(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(ids), len(lines), without(UPPER_CASE), without(STOPS), len(known))


def with_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``mark`` (a hash of the text) and the ``COUNTS`` (long) of every document's whole text."""
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                         text_mark(F.col(text_col)).alias("mark"))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_counts(t) for t in batch.column("text").to_pylist()], np.int64)
            columns = [pa.array(c) for c in rows.reshape(-1, len(COUNTS)).T]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("mark"), *columns],
                                                 ["id", "mark", *COUNTS])

    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(counts, f"id {kind}, mark long, " + ", ".join(f"{c} long" for c in COUNTS))


def features() -> dict[str, Column]:
    """What rules may test: shares and averages, so that rules fit texts of any length."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "word_length": per("word_chars", "n_words"),
        "symbol_share": per("n_symbols", "n_words"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
        "repeat_share": per("n_repeat_words", "n_words"),
        "line_words": per("n_words", "n_lines"),
        "upper_share": per("n_upper", "word_chars"),
        "stop_share": per("n_stops", "n_words"),
        "distinct_share": per("n_distinct_words", "n_words"),
    }


# Rules -----------------------------------------------------------------------

@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = features()[self.feature]
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """Rejects documents for which all conditions hold."""

    conditions: tuple[Condition, ...]

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return np.logical_and.reduce([c.holds(table) for c in self.conditions])

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def _best_condition(table: dict[str, np.ndarray], bad: np.ndarray, inside: np.ndarray,
                    steps: int) -> tuple[float, Condition | None]:
    """The condition that adds most information about bad documents among those inside (FOIL's gain)."""
    base = np.log2((bad[inside].sum() + 1e-9) / inside.sum())
    best: tuple[float, Condition | None] = (1e-6, None)
    for feature, values in table.items():
        own = values[inside]
        for threshold in np.unique(np.quantile(own, np.linspace(0, 1, steps))):
            for above in (True, False):
                kept = own > threshold if above else own <= threshold
                hits = bad[inside][kept].sum()
                if hits:
                    gain = hits * (np.log2(hits / kept.sum()) - base)
                    if gain > best[0]:
                        best = (gain, Condition(feature, above, float(threshold)))
    return best


def _precision(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray) -> tuple[float, int]:
    covered = rule.covers(table) & among
    hits = int((covered & bad).sum())
    return (hits + 1) / (covered.sum() + 2), hits  # Laplace's estimate, so that few hits count little


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9,
                max_conditions: int = 4, steps: int = 65, seed: int = 0) -> list[Rule]:
    """Sequential covering with growing and pruning on separate parts of the labels.

    A rule enters the list only if at least ``min_precision`` of the documents
    it covers are bad, also in the part it was not grown on, so clean documents
    stay. Without bad or without good documents the list is empty.
    """
    grow = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left = np.ones(len(bad), bool)
    rules: list[Rule] = []
    while (left & grow & bad).any() and (left & ~bad).any():
        inside, conditions = left & grow, []
        while len(conditions) < max_conditions and (inside & ~bad).any():
            _, condition = _best_condition(table, bad, inside, steps)
            if condition is None:
                break
            conditions.append(condition)
            inside = inside & condition.holds(table)
        if not conditions:
            break
        shorter = [Rule(tuple(conditions[:n])) for n in range(1, len(conditions) + 1)]
        rule = max(shorter, key=lambda r: _precision(r, table, bad, left & ~grow)[0])
        precision, hits = _precision(rule, table, bad, left & ~grow)
        if precision < min_precision or not hits:
            break
        rules.append(rule)
        left = left & ~rule.covers(table)
    return rules


def rejecting_rule(rules: list[Rule]) -> Column:
    """Number of the first rule that covers a document, from 1; null if none does."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule.conditions:
            holds = holds & condition.column()
        verdict = F.when(holds, F.lit(number)).otherwise(verdict)
    return verdict


# Filter ----------------------------------------------------------------------

def fit_rules(counts: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
              training_rows: int = TRAINING_ROWS, **settings) -> list[Rule]:
    """Learn rules from about ``training_rows`` labelled documents, or all if fewer, drawn by a hash of their id."""
    known = labels.filter(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) == 0).alias("bad"))
    share = training_rows / max(known.count(), 1)
    drawn = (counts.join(known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)), "id")
             .select("bad", *[c.alias(n) for n, c in features().items()]).toPandas())
    table = {n: drawn[n].to_numpy(np.float64) for n in features()}
    return learn_rules(table, drawn["bad"].to_numpy(bool), **settings)


def _verdicts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, min_words: int = MIN_WORDS,
              max_repeat_percent: int = MAX_REPEAT_PERCENT, **settings) -> DataFrame:
    """What :func:`judge` returns, with ``id`` and ``mark`` to tell the rows apart."""
    counts = with_counts(docs, id_col, text_col).checkpoint()
    rules = fit_rules(counts, labels, id_col, **settings)
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return (counts.withColumn("base_failed", failed).withColumn("rule", rejecting_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT, **settings) -> DataFrame:
    """One row per document: id, its ``COUNTS``, ``base_failed``, ``rule`` and ``kept``.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_percent`` percent of their words in repeated three-word windows;
    null and empty texts are among them. ``rule`` is the learned rule, if any,
    that rejects the document. Without labels of both kinds only the base check
    rejects. Every row keeps its own verdict, also repeated rows and null ids.
    """
    return (_verdicts(docs, labels, id_col, text_col, min_words, max_repeat_percent, **settings)
            .drop("mark").withColumnRenamed("id", id_col))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              **settings) -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns.

    Rows that share an id, or have none, stay or go by their own texts.
    """
    rejected = _verdicts(docs, labels, id_col, text_col, **settings).filter(~F.col("kept"))
    return without_rows(docs, rejected, id_col, text_col)
