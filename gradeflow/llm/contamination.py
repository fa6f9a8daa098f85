"""Find test items of benchmarks inside training documents.

The test items form a BM25 index; every passage of every training document is a
query against it. An item's term weights are divided by its score for its own
text, so a passage's score is the part of the item it accounts for, and one
threshold serves items of any length. Terms are weighed over the whole benchmark.

The index is searched with block-max WAND. As the threshold never moves, an
item's most common terms can be set aside beforehand: together they add at most a
known part of it, and the others must add the rest. These others have lists of
items with the largest weight of each list, and of each block of items within it.
Cursors go through a passage's lists; the pivot is the first item at which the
largest weights so far suffice, and if its block's do not, all of them skip ahead.
Nothing above the threshold is missed. Retrieved items are then checked word by
word: the passage must hold the item's five-word shingles, of its question and of
its answer, or the whole item if it is shorter.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gradeflow.llm.words import text_mark, without_rows

K1, B = 1.2, 0.75
BLOCK_ITEMS = 8
# Part of the threshold left to terms that are not pivots.
COMMON_PART = 0.7
# Items per index, about 5 KB each in a task. A larger benchmark takes another pass over the documents.
INDEX_ITEMS = 40_000
SHINGLE_WORDS = 5
# A single word cannot be told from ordinary prose.
LEAST_WORDS = 2
MIN_SCORE = 0.5
MIN_OVERLAP = 0.8

_SEPARATORS = bytes(32 if not (chr(c).isalnum() or c >= 128) else c for c in range(256))
# Scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3001-\u30ff\u3400-\u9fff\uf900-\ufaff"
                       "\uff01-\uff9f\U00020000-\U0003ffff])")
_SENTENCE_END = re.compile(r"[.?!:](?=\s+\S)|[。？！：](?=\s*\S)")


def normalised_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text; ASCII punctuation only separates them.

    In scripts without spaces between words, every character is a word.
    """
    text = (text or "").lower()
    if not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \1 ", text)
    return text.encode().translate(_SEPARATORS).split()


def _shingles(words: list[bytes], size: int = SHINGLE_WORDS) -> set[bytes]:
    return {b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)}


@dataclass(frozen=True)
class Item:
    """A test item's words; the answer starts at word ``answer_at``."""

    key: object
    words: list[bytes]
    answer_at: int

    @property
    def shingle_words(self) -> int:
        return min(SHINGLE_WORDS, len(self.words))

    def overlaps(self, passage: set[bytes]) -> tuple[float, float, float]:
        """Parts of the item's, its question's and its answer's distinct shingles found in a passage."""
        size = self.shingle_words
        cut = min(max(self.answer_at, size), len(self.words) - 1)
        whole = _shingles(self.words, size)
        parts = (_shingles(self.words[:cut], size), _shingles(self.words[cut - size + 1:], size)) if len(self.words) > size else (whole, whole)
        return tuple(len(part & passage) / len(part) for part in (whole, *parts))


def read_item(key: object, question: str | None, answer: str | None = None) -> Item:
    """An item from its texts. Without a separate answer, the last sentence serves as one."""
    words = normalised_words(question)
    if answer is not None:
        return Item(key, words + normalised_words(answer), len(words))
    ends = [end.end() for end in _SENTENCE_END.finditer(question or "")]
    return Item(key, words, len(words) - len(normalised_words(question[ends[-1]:])) if ends else 0)


class Terms:
    """How the terms of a whole benchmark are spread over its items."""

    def __init__(self, items: Iterator[Item]):
        self.items, self.words, self.spread = 0, 0, Counter()
        for item in items:
            self.items += 1
            self.words += len(item.words)
            self.spread.update(set(item.words))

    def weights(self, item: Item) -> dict[bytes, float]:
        """BM25 weights of an item's terms, as parts of their sum."""
        length = 1 - B + B * len(item.words) * self.items / self.words
        weight = {word: math.log(1 + (self.items - self.spread[word] + 0.5) / (self.spread[word] + 0.5))
                  * times * (K1 + 1) / (times + K1 * length) for word, times in Counter(item.words).items()}
        whole = sum(weight.values())
        return {word: value / whole for word, value in weight.items()}


class Postings:
    """The items that hold a term, in order, with its largest weight overall and in each block of items."""

    def __init__(self):
        self.items: list[int] = []
        self.most, self.blocks = 0.0, {}

    def add(self, item: int, weight: float) -> None:
        self.items.append(item)
        self.most = max(self.most, weight)
        block = item // BLOCK_ITEMS
        self.blocks[block] = max(self.blocks.get(block, 0.0), weight)


class Index:
    """A bounded number of a benchmark's items, searched with block-max WAND."""

    def __init__(self, items: list[Item], terms: Terms, min_score: float):
        self.items, self.min_score = items, min_score - 1e-9
        # What the terms in the lists have to add.
        self.needed = self.min_score - min_score * COMMON_PART
        self.span = max(len(item.words) for item in items)
        self.weights = [terms.weights(item) for item in items]
        self.postings: dict[bytes, Postings] = {}
        for number, weights in enumerate(self.weights):
            common = 0.0
            # Common words first: terms in many items, then short ones.
            for word in sorted(weights, key=lambda w: (-terms.spread[w], len(w), w)):
                if common + weights[word] < min_score * COMMON_PART:
                    common += weights[word]
                else:
                    self.postings.setdefault(word, Postings()).add(number, weights[word])

    def retrieve(self, words: set[bytes]) -> list[tuple[int, float]]:
        """Numbers and scores of all items that score at least the threshold."""
        lists = [self.postings[word] for word in words & self.postings.keys()]
        if sum(terms.most for terms in lists) < self.needed:
            return []
        # Each cursor: the item it is at, that item's place in the list, a number to tell cursors apart, the list.
        cursors, found = sorted((terms.items[0], 0, n, terms) for n, terms in enumerate(lists)), []
        while cursors:
            bound, after = 0.0, 0
            while after < len(cursors) and bound < self.needed:
                bound += cursors[after][3].most
                after += 1
            if bound < self.needed:
                break
            pivot = cursors[after - 1][0]
            while after < len(cursors) and cursors[after][0] == pivot:
                after += 1
            block = pivot // BLOCK_ITEMS
            if sum(terms.blocks.get(block, 0.0) for *_, terms in cursors[:after]) >= self.needed:
                weights, target = self.weights[pivot], pivot + 1
                score = sum(weights[word] for word in weights.keys() & words)
                if score >= self.min_score:
                    found.append((pivot, score))
            else:
                target = min([(block + 1) * BLOCK_ITEMS, *(cursor[0] for cursor in cursors[after:after + 1])])
            moved = []
            for _, place, n, terms in cursors[:after]:
                place = bisect_left(terms.items, target, place)
                if place < len(terms.items):
                    moved.append((terms.items[place], place, n, terms))
            cursors = sorted(moved + cursors[after:])
        return found

    def search(self, text: str | None, min_overlap: float) -> dict[int, tuple[float, float, float, int]]:
        """Each item found: best score, question and answer overlap, and the passage's first word.

        Passages are two spans long and start every span, a span being the
        longest item's length, so every copy of an item lies whole in one.
        """
        words = normalised_words(text)
        found: dict[int, tuple[float, float, float, int]] = {}
        for start in range(0, max(len(words) - self.span, 1), self.span):
            passage = words[start:start + 2 * self.span]
            shingles: dict[int, set[bytes]] = {}
            for number, score in self.retrieve(set(passage)):
                size = self.items[number].shingle_words
                if size not in shingles:
                    shingles[size] = _shingles(passage, size)
                whole, question, answer = self.items[number].overlaps(shingles[size])
                if whole >= min_overlap and question and answer and (number not in found or score > found[number][0]):
                    found[number] = (min(score, 1.0), question, answer, start)
        return found


def _indexes(items: DataFrame, key_col: str, question_col: str, answer_col: str | None,
             min_score: float) -> Iterator[Index]:
    columns = [F.col(key_col), *[F.col(c).cast("string") for c in (question_col, answer_col) if c]]

    def searched() -> Iterator[Item]:
        for row in items.select(*columns).toLocalIterator():
            item = read_item(*row)
            if len(item.words) >= LEAST_WORDS:
                yield item

    terms, remaining = Terms(searched()), searched()
    while batch := list(islice(remaining, INDEX_ITEMS)):
        yield Index(batch, terms, min_score)


def find_test_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    key_col: str = "item_id", question_col: str = "text", answer_col: str | None = None,
                    min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """One row per document and test item found in it.

    Columns: the document's id, ``item_id``, ``score`` (the part of the item's BM25
    weight in the best passage), ``question_overlap``, ``answer_overlap`` and
    ``passage_word``, where that passage starts. An item counts as found when at
    least ``min_overlap`` of its five-word shingles are in one passage, some of
    the question and some of the answer among them; one of fewer than five words
    must be there as a whole. Characters count as words in scripts without spaces.
    Items of a single word, null and empty ones cannot be told from ordinary prose
    and are not searched for. Repeated rows on either side each give their rows.
    """
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = picked.schema["id"].dataType.simpleString()
    key_type = items.schema[key_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, item_id {key_type}, score double, question_overlap double, "
              "answer_overlap double, passage_word long")
    kind = to_arrow_type(items.schema[key_col].dataType)
    context, results = docs.sparkSession.sparkContext, []
    for index in _indexes(items, key_col, question_col, answer_col, min_score):
        results.append(picked.mapInArrow(_searcher(context.broadcast(index), kind, min_overlap), schema))
    if not results:
        return docs.sparkSession.createDataFrame([], schema)
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _searcher(shared: Broadcast, key_type: pa.DataType, min_overlap: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            rows, hits = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for number, hit in index.search(text, min_overlap).items():
                    rows.append(row)
                    hits.append((index.items[number].key, *hit))
            if rows:
                keys, *measures = zip(*hits)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)), pa.array(keys, key_type),
                     *map(pa.array, measures)],
                    ["id", "item_id", "score", "question_overlap", "answer_overlap", "passage_word"])

    return search


def without_test_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       **settings) -> DataFrame:
    """The documents in which no test item is found, with all their columns.

    Rows that share an id, or have none, stay or go by their own texts.
    """
    row = F.struct(F.col(id_col).alias("id"), text_mark(F.col(text_col)).alias("mark"))
    leaked = find_test_items(docs.select(row.alias("row"), F.col(text_col).alias("text")), items, "row", **settings)
    return without_rows(docs, leaked.select("row.id", "row.mark"), id_col, text_col)
