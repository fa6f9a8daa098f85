"""Toxic spans by a linear-chain conditional random field, and scores of whole documents.

The field has two states per word. A word's features are the word, its first and
last letters; neighbouring words are tied by transitions. It is trained on
labelled words: those of toxic documents that share a feature which is much more
frequent among toxic documents than among others. Forward-backward marginals then
give each word of a text its probability, runs of likely words are spans, and a
small logistic model turns the marginals of a document into its score.

Many texts run as one chain: the matrix of a text's first word forgets the state
before it. The chain is cut into blocks whose matrix products are taken side by
side, so a long text costs no more per word than a short one.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
# The same for Spark's SQL functions.
SQL_WORD = r"(?U)\w+"
AFFIX_LENGTHS = (4, 5, 6, 7)
# Documents the model is trained on, at most about half of them toxic.
TRAINING_DOCUMENTS = 1_200
# Words of training texts that the driver holds, at most.
TRAINING_WORDS = 600_000
SPAN_PROBABILITY = 0.5
CHAIN_WORDS = 200_000
KNOWN_WORDS = 500_000


def word_features(word: str) -> set[str]:
    """The lower-case word in full, and its beginnings and endings."""
    word = word.lower()
    return {f"={word}", *(f"^{word[:n]}" for n in AFFIX_LENGTHS if n <= len(word)),
            *(f"{word[-n:]}$" for n in AFFIX_LENGTHS[:2] if n <= len(word))}


# Chain -----------------------------------------------------------------------

def _prefix_shares(matrices: np.ndarray) -> np.ndarray:
    """Row vector (1, 1) times the first 1, 2, ... matrices, each scaled to sum 1.

    Matrices and vectors lie along the last axis, their entries along the first.
    """
    count = matrices.shape[1]
    length = max(1, math.isqrt(count))
    blocks = -(-count // length)
    padded = np.ones((4, blocks * length))
    padded[:, :count] = matrices
    steps = np.ascontiguousarray(padded.reshape(4, blocks, length).transpose(2, 0, 1))
    now = np.repeat([[1.0], [0.0], [0.0], [1.0]], blocks, axis=1)
    for place, (a, b, c, d) in enumerate(steps):
        now = np.stack([now[0] * a + now[1] * c, now[0] * b + now[1] * d,
                        now[2] * a + now[3] * c, now[2] * b + now[3] * d])
        now /= now.sum(0)
        steps[place] = now
    starts, x, y = np.empty((2, blocks)), 0.5, 0.5
    for block, (a, b, c, d) in enumerate(now.T.tolist()):
        starts[:, block] = x, y
        x, y = x * a + y * c, x * b + y * d
        x, y = x / (x + y), y / (x + y)
    rows = np.stack([starts[0] * steps[:, 0] + starts[1] * steps[:, 2],
                     starts[0] * steps[:, 1] + starts[1] * steps[:, 3]])
    rows = rows.transpose(0, 2, 1).reshape(2, -1)[:, :count]
    return rows / rows.sum(0)


def forward_backward(scores: np.ndarray, first: np.ndarray, transition: np.ndarray,
                     start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of state 1 for each word, and the expected transitions summed over the chain.

    ``scores`` are log odds of the words alone, ``first`` marks each text's first
    word, ``transition`` and ``start`` are positive weights.
    """
    if not len(scores):
        return np.empty(0), np.zeros((2, 2))
    odds = np.exp(scores.clip(-30, 30))
    entry = np.where(first, np.tile(start, 2)[:, None], transition.reshape(4, 1))
    entry[1::2] *= odds
    ahead = _prefix_shares(entry)
    behind = np.full((2, len(scores)), 0.5)
    behind[:, :-1] = _prefix_shares(entry[[0, 2, 1, 3], :0:-1])[:, ::-1]
    both = ahead * behind
    inner = np.flatnonzero(~first[1:]) + 1
    pairs = np.repeat(ahead[:, inner - 1], 2, axis=0) * entry[:, inner] * np.tile(behind[:, inner], (2, 1))
    return both[1] / both.sum(0), (pairs / pairs.sum(0)).sum(1).reshape(2, 2)


# Model -----------------------------------------------------------------------

@dataclass
class Tagger:
    """Weights of the field and of the document score."""

    weights: dict[str, float]
    bias: float
    transition: np.ndarray
    start: np.ndarray
    document: np.ndarray
    known: dict[str, float] = field(default_factory=dict)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log odds of words by themselves; those met before are looked up."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        weight = self.weights.get
        for word in set(words).difference(self.known):
            self.known[word] = self.bias + sum([weight(f, 0.0) for f in word_features(word)])
        return np.fromiter(map(self.known.__getitem__, words), np.float64, len(words))

    def tag(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The probability of each word of each text."""
        if not texts:
            return []
        ends = np.cumsum([len(words) for words in texts])
        scores = self.word_scores([word for words in texts for word in words])
        first = np.zeros(len(scores) + 1, bool)
        first[[0, *ends]] = True
        marginals, _ = forward_backward(scores, first[:-1], self.transition, self.start)
        return np.split(marginals, ends[:-1])

    def score(self, marginals: np.ndarray) -> float:
        """Probability that a document with these marginals is toxic."""
        return float(1 / (1 + np.exp(-np.clip(document_features(marginals) @ self.document, -30, 30))))


def document_features(marginals: np.ndarray) -> np.ndarray:
    """Constant, expected number of toxic words, and their share, both on a log scale."""
    expected = marginals.sum()
    return np.array([1.0, math.log(expected + 0.05), math.log((expected + 0.05) / (len(marginals) + 20))])


def copy_key(words: list[str]) -> int:
    """The least hash of a text's five-word windows; near copies mostly share it, other texts do not."""
    return min((zlib.crc32(" ".join(words[i:i + 5]).encode()) for i in range(max(1, len(words) - 4))))


def toxic_marks(documents: list[Counter], toxic: np.ndarray, min_ratio: float = 4.0) -> set[str]:
    """Features that mark a toxic document's word as toxic, from the word counts of each document.

    They occur at least ``min_ratio`` times as often in toxic documents as in
    others, even if chance has added 2.2 standard deviations to the number of
    toxic documents that have them. A document counts up to five times.
    """
    def spread(bad: bool, among: Collection[str] | None = None) -> tuple[Counter, Counter]:
        holders, times = Counter(), Counter()
        for words, own in zip(documents, toxic):
            if own == bad:
                features: Counter = Counter()
                for word, n in words.items():
                    for f in word_features(word):
                        if among is None or f in among:
                            features[f] += n
                holders.update(features.keys())
                times.update({f: min(n, 5) for f, n in features.items()})
        return holders, times

    bad, good = toxic.sum(), (~toxic).sum()
    holders, inside = spread(True)
    common = {f: n for f, n in holders.items() if n >= max(3, 0.015 * bad)}
    outside = spread(False, common)[1]
    return {f for f, n in common.items()
            if inside[f] * (1 - 2.2 / n ** 0.5) / bad >= min_ratio * (outside[f] + 0.5) / good}


def train(texts: Iterable[str], toxic: np.ndarray, frequency: float | None = None, steps: int = 40,
          rate: float = 0.3, penalty: float = 1e-5) -> Tagger | None:
    """Fit the field and the document score; None unless both kinds of documents are given.

    Of near copies with the same label one is used, as the words of a text that
    is repeated often would otherwise pass for toxic. ``frequency`` is the share
    of toxic documents at large, if the sample's differs.
    """
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        return None
    types: dict[str, int] = {}
    distinct: dict[tuple[bool, int], np.ndarray] = {}
    for text, bad in zip(texts, toxic):
        words = WORD.findall(text)
        if (key := (bool(bad), copy_key(words))) not in distinct:
            distinct[key] = np.array([types.setdefault(w, len(types)) for w in words], np.int32)
    documents, toxic = list(distinct.values()), np.array([bad for bad, _ in distinct])
    names = list(types)
    marks = toxic_marks([Counter({names[t]: int(n) for t, n in zip(*np.unique(own, return_counts=True))})
                         for own in documents], toxic)
    tokens, sizes = np.concatenate(documents), np.array([len(own) for own in documents])
    first = np.zeros(len(tokens), bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    marked = np.fromiter((not marks.isdisjoint(word_features(w)) for w in names), bool, len(names))
    labels = marked[tokens] & np.repeat(toxic, sizes)

    # Features that several kinds of words share, marks, and words that recur.
    spread = Counter(f for w in names for f in word_features(w) if f[0] != "=")
    spread.update({f"={w.lower()}": int(n) for w, n in zip(names, np.bincount(tokens, minlength=len(names)))})
    number = {f: i for i, f in enumerate(f for f, n in spread.items() if n > 2 or f in marks)}
    del spread
    owner, feature = array("i"), array("i")
    for t, word in enumerate(names):
        own = [number[f] for f in word_features(word) if f in number]
        owner.extend([t] * len(own))
        feature.extend(own)
    owner, feature = np.frombuffer(owner, np.int32), np.frombuffer(feature, np.int32)
    # Weights: the features', the bias, and the logarithms of the transitions.
    count = len(number)
    values, squares = np.zeros(count + 5), np.full(count + 5, 1e-8)
    values[count] = -4.0
    seen = np.zeros((2, 2))
    inner = np.flatnonzero(~first[1:]) + 1
    np.add.at(seen, (labels[inner - 1].astype(int), labels[inner].astype(int)), 1)
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = np.array([1 - share, share])

    def expect() -> tuple[np.ndarray, np.ndarray]:
        scores = np.bincount(owner, values[feature], len(names)) + values[count]
        return forward_backward(scores[tokens], first, np.exp(values[-4:].reshape(2, 2)), start)

    for _ in range(steps):
        marginals, expected = expect()
        by_type = np.bincount(tokens, labels - marginals, len(names))
        slope = np.concatenate([np.bincount(feature, by_type[owner], count), [by_type.sum()],
                                (seen - expected).ravel()]) / len(documents)
        slope[:count] -= penalty * values[:count]
        squares += slope ** 2
        values += rate * slope / np.sqrt(squares)
    kept = {f: float(values[i]) for f, i in number.items() if abs(values[i]) > 0.01}
    rows = np.array([document_features(m) for m in np.split(expect()[0], np.cumsum(sizes)[:-1])])
    frequency = frequency or toxic.mean()
    weight = np.where(toxic, frequency / toxic.mean(), (1 - frequency) / (1 - toxic.mean()))
    return Tagger(kept, float(values[count]), np.exp(values[-4:].reshape(2, 2)), start,
                  _logistic(rows, toxic, weight))


def _logistic(rows: np.ndarray, target: np.ndarray, weight: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weighted logistic regression by Newton's method, with a small ridge."""
    values = np.zeros(rows.shape[1])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(rows @ values, -30, 30)))
        slope = rows.T @ (weight * (target - guess)) - ridge * values
        curve = (rows * (weight * guess * (1 - guess))[:, None]).T @ rows + ridge * np.eye(len(values))
        values += np.clip(np.linalg.solve(curve, slope), -3, 3)
    return values


# Spark -----------------------------------------------------------------------

def even_limit(sizes: list[int], total: int) -> int:
    """The largest size, at least 1, to which all can be cut so that they add up to ``total`` at most."""
    ordered = np.sort(np.array(sizes, np.int64))
    if ordered.sum() <= total:
        return max(1, int(ordered.max(initial=0)))
    # What each size and all larger ones may have if the smaller ones stay whole.
    level = (total - (np.cumsum(ordered) - ordered)) // np.arange(len(ordered), 0, -1)
    return max(1, int(level[level < ordered][0]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", training_documents: int = TRAINING_DOCUMENTS) -> Tagger | None:
    """Train on a bounded number of labelled documents, drawn by a hash of their id.

    Both kinds get half the room, and are weighed back to their true shares. If
    the drawn texts together exceed ``TRAINING_WORDS``, the longest are each
    represented by a window of their words, placed by a hash; none is left out.
    """
    known = labels.filter(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic"))
    counts = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return None
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    room = F.when(F.col("toxic"), training_documents / 2 / counts[True]).otherwise(
        training_documents / 2 / counts[False])
    drawn = F.broadcast(known.filter(draw < room))  # about training_documents rows
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = (docs.select(F.col(id_col).alias("id"), text.alias("text")).join(drawn, "id")
            .select("text", "toxic", F.regexp_count("text", F.lit(SQL_WORD)).alias("size")).checkpoint())
    most = even_limit([r["size"] for r in rows.select("size").collect()], TRAINING_WORDS)
    start = F.pmod(F.xxhash64("text"), F.col("size") - most + 1).cast("int") + 1
    window = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(SQL_WORD), F.lit(0)), start, most), " ")
    texts, toxic = [], []
    for text, bad in rows.select(F.when(F.col("size") > most, window).otherwise(F.col("text")), "toxic").toLocalIterator():
        texts.append(text)
        toxic.append(bad)
    return train(texts, np.array(toxic, bool), counts[True] / (counts[True] + counts[False]))


def _spans(text: str, marginals: np.ndarray) -> list[dict]:
    """Runs of likely toxic words as character offsets, with the run's largest probability."""
    spans: list[dict] = []
    last = -2
    for place, match in enumerate(WORD.finditer(text)):
        if marginals[place] >= SPAN_PROBABILITY:
            if last == place - 1:
                spans[-1]["end"] = match.end()
                spans[-1]["probability"] = max(spans[-1]["probability"], float(marginals[place]))
            else:
                spans.append({"start": match.start(), "end": match.end(), "probability": float(marginals[place])})
            last = place
    return spans


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of together a bounded size, or a single longer one."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > 6 * CHAIN_WORDS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def score_documents(docs: DataFrame, tagger: Tagger | None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per document: id, ``score`` from 0 to 1, and ``spans`` (start, end, probability) in characters.

    Null and empty texts have no spans and the score of a text without toxic
    words. Without a trained tagger every score is 0. Every row is scored.
    """
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    span_type = "array<struct<start: int, end: int, probability: double>>"
    if tagger is None:
        return picked.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"),
                             F.array().cast(span_type).alias("spans"))
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    arrow = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores, spans = [], []
            for texts in _groups([text or "" for text in batch.column("text").to_pylist()]):
                for text, marginals in zip(texts, model.tag([WORD.findall(text) for text in texts])):
                    scores.append(model.score(marginals))
                    likely = len(marginals) and marginals.max() >= SPAN_PROBABILITY
                    spans.append(_spans(text, marginals) if likely else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(scores, pa.float64()), pa.array(spans, arrow)], ["id", "score", "spans"])

    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(score, f"id {kind}, score double, spans {span_type}").withColumnRenamed("id", id_col)
