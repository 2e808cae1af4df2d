"""Finding benchmark items inside training documents.

The test items form a BM25 inverted index: each term lists the blocks of items that hold it, with its
weight in each item and the most of them. Every passage of every document queries it as in block-max
WAND. The commonest terms of an item lie before its pivot: they cannot lift it over the threshold, so
only the lists of the others are walked, and a block whose bounds stay below the threshold is skipped.
The items retrieved are then held against the document word by word: both the question and the answer
have to be there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import stored
from rivulet.session import delete_folder, work_dir

_WORD = re.compile(r"\w+")
#: What separates an item's answer from its question: the last of these that has words behind it.
_ANSWER = re.compile(r"[\n?]|[.!:]\s")
_BLOCK_ITEMS = 4
#: Bounds of passages and blocks that are summed at once.
_BOUNDS = 1 << 16
_SHINGLE = 5


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _question_answer(text: str) -> tuple[list[str], list[str]]:
    """The words before and after the last break between words; without one, all are question."""
    for match in reversed(list(_ANSWER.finditer(text))):
        question, answer = _words(text[:match.end()]), _words(text[match.end():])
        if question and answer:
            return question, answer
    return _words(text), []


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Collection(NamedTuple):
    """What scores depend on besides the item: number of items, their mean and greatest number of
    words, and how many of them hold each term."""

    items: int
    mean: float
    longest: int
    spread: Mapping[str, int]


class ItemIndex:
    """A BM25 index of test items; scores are shares of what an item scores against itself.

    Items without words are never found. ``threshold`` is the share a passage must reach,
    ``overlap`` the part of the question's word 5-grams and of the answer's words that the
    passage must hold. If the items are part of a larger ``collection``, its figures are used, so
    that an item scores the same in any part.
    """

    def __init__(self, items: list[tuple[int, str]], threshold: float = 0.5, overlap: float = 0.8,
                 k1: float = 1.2, b: float = 0.75, collection: Collection | None = None):
        self.threshold, self.overlap = threshold, overlap
        known = [(number, text) for number, text in items if _words(text)]
        self.numbers = [number for number, _ in known]
        counts = [Counter(_words(text)) for _, text in known]
        lengths = np.array([count.total() for count in counts], float)
        total, mean, longest, spread = collection or Collection(
            len(known), lengths.mean() if known else 0.0, int(max(lengths, default=0)),
            Counter(term for count in counts for term in count))
        self.stride = max(64, longest)
        self.terms = {term: i for i, term in enumerate(dict.fromkeys(term for count in counts for term in count))}
        self.parts = [tuple(np.array([self.terms[word] for word in part], np.int32) for part in _question_answer(text))
                      for _, text in known]
        self.blocks = -(-len(known) // _BLOCK_ITEMS)
        # By item: its terms from the commonest on, and their shares of its score.
        term, share, rest = [], [], np.zeros(self.blocks * _BLOCK_ITEMS)
        walked = []
        for item, count in enumerate(counts):
            norm = k1 * (1 - b + b * lengths[item] / mean)
            own = sorted(count, key=spread.get, reverse=True)
            tf, held = np.array([count[one] for one in own]), np.array([spread[one] for one in own])
            score = np.log1p((total - held + 0.5) / (held + 0.5)) * tf * (k1 + 1) / (tf + norm)
            term.append(np.array([self.terms[one] for one in own]))
            share.append(score / score.sum())
            before = np.cumsum(share[-1])
            pivot = int(np.searchsorted(before, threshold / 2))
            walked.append(np.arange(len(own)) >= pivot)
            rest[item] = before[pivot - 1] if pivot else 0
        self.rest = rest.reshape(self.blocks, _BLOCK_ITEMS).max(axis=1)
        if not known:
            return
        item = np.repeat(np.arange(len(known)), [len(own) for own in term])
        places = np.concatenate(term) * self.blocks + item // _BLOCK_ITEMS
        share, walked = np.concatenate(share), np.concatenate(walked)
        # Postings: by term and block, the weight in each item of the block.
        self.places, entry = np.unique(places, return_inverse=True)
        self.weights = np.zeros((len(self.places), _BLOCK_ITEMS), np.float32)
        self.weights[entry, item % _BLOCK_ITEMS] = share
        # Lists to walk: by term, the blocks where it lies behind a pivot, and its greatest weight there.
        lists, entry = np.unique(places[walked], return_inverse=True)
        self.most = np.zeros(len(lists), np.float32)
        np.maximum.at(self.most, entry, share[walked].astype(np.float32))
        self.block = (lists % self.blocks).astype(np.int32)
        self.lists = np.searchsorted(lists, np.arange(len(self.terms) + 1) * self.blocks)

    def search(self, text: str | None) -> list[tuple[int, float, float, float]]:
        """Items in the text: number, best score, question overlap and answer overlap."""
        words = _words(text)
        terms = np.fromiter(map(self.terms.get, words, [-1] * len(words)), np.int64, len(words))
        at = np.flatnonzero(terms >= 0)
        if not len(at):
            return []
        # A passage is two strides long and starts every stride, so it holds any item whole.
        size, last = len(self.terms), max(0, (len(words) - 1) // self.stride - 1)
        pairs = np.unique(at // self.stride * size + terms[at])
        passage, term = pairs // size, pairs % size
        pairs = np.unique(np.concatenate([np.minimum(passage, last) * size + term,
                                          np.maximum(passage - 1, 0) * size + term]))
        passage, term = pairs // size, pairs % size
        starts, found = np.flatnonzero(np.diff(passage, prepend=-1)), {}
        ends = np.append(starts[1:], len(pairs))
        step = max(1, _BOUNDS // self.blocks)
        for first in range(0, len(starts), step):
            begins, sizes = starts[first:first + step], (ends - starts)[first:first + step]
            for i, item, score in self._retrieve(term, begins, sizes):
                at_word = int(passage[begins[i]]) * self.stride
                overlaps = self._overlaps(terms[at_word:at_word + 2 * self.stride].tolist(), item)
                if min(overlaps) >= self.overlap:
                    hit = (score, *overlaps)
                    found[item] = max(hit, found.get(item, hit))
        return [(self.numbers[item], *hit) for item, hit in sorted(found.items())]

    def _retrieve(self, term: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Passage, item and score wherever the threshold is reached; a passage is a range of ``term``."""
        own = term[begins[0]:begins[-1] + sizes[-1]]
        lengths = self.lists[own + 1] - self.lists[own]
        walked = _ranges(self.lists[own], lengths)
        cells = np.repeat(np.repeat(np.arange(len(begins)) * self.blocks, sizes), lengths) + self.block[walked]
        bounds = np.bincount(cells, self.most[walked], len(begins) * self.blocks).reshape(-1, self.blocks)
        passages, blocks = np.nonzero((bounds > 0) & (bounds + self.rest >= self.threshold - 1e-5))
        for some in range(0, len(passages), 4096):
            i, block = passages[some:some + 4096], blocks[some:some + 4096]
            places = term[_ranges(begins[i], sizes[i])] * self.blocks + np.repeat(block, sizes[i])
            entry = np.minimum(np.searchsorted(self.places, places), len(self.places) - 1)
            there = np.flatnonzero(self.places[entry] == places)
            row = np.repeat(np.arange(len(i)), sizes[i])[there]
            scores = np.stack([np.bincount(row, weights, len(i)) for weights in self.weights[entry[there]].T], axis=1)
            for one, item in np.argwhere(scores >= self.threshold).tolist():
                yield int(i[one]), int(block[one]) * _BLOCK_ITEMS + item, float(scores[one, item])

    def _overlaps(self, passage: list[int], item: int) -> tuple[float, float]:
        question, answer = (part.tolist() for part in self.parts[item])
        size = min(_SHINGLE, len(question))
        wanted, there = (set(zip(*(words[i:] for i in range(size)))) for words in (question, passage))
        return (len(wanted & there) / len(wanted),
                len(set(answer).intersection(passage)) / len(set(answer)) if answer else 1.0)


def item_indexes(items: DataFrame, slice_bytes: int = 4 << 20, **settings) -> Iterator[ItemIndex]:
    """Indexes of ``items`` (``item_id``, ``text``), each over at most about ``slice_bytes`` of text.

    Each index is built when it is asked for, from its own slice, so that what the driver holds does
    not grow with the number of items. All slices score by the figures of the whole table. An empty
    table gives one index that finds nothing.
    """
    items = items.where("text is not null").select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = int(total // slice_bytes) + 1
    if slices == 1:
        yield ItemIndex(sorted(map(tuple, items.collect()), key=str), **settings)
        return

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(_words)

    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(slices))
    split = stored(items.select("item_id", "text", part.alias("part"), words("text").alias("words"))
                   .where(F.size("words") > 0), "benchmark-words")
    count, mean, longest = split.agg(F.count("*"), F.avg(F.size("words")), F.max(F.size("words"))).first()
    held = split.select("part", F.explode(F.array_distinct("words")).alias("term")).groupBy("part", "term").count()
    spread = stored(held.join(held.groupBy("term").agg(F.sum("count").alias("items")), "term")
                    .select("part", "term", "items"), "benchmark-terms")
    for i in range(slices):
        rows = map(tuple, split.where(F.col("part") == i).select("item_id", "text").collect())
        terms = dict(map(tuple, spread.where(F.col("part") == i).select("term", "items").collect()))
        yield ItemIndex(sorted(rows, key=str), collection=Collection(count, mean or 0.0, longest or 0, terms), **settings)


def leaks(text: Column, index: ItemIndex) -> Column:
    """The test items of one index found in a text: an array of ``item_id, score, question, answer``.

    Empty if there are none, and for null and empty texts. Words are compared in lower case and
    without punctuation. An item that occurs more than once is listed with its best passage.
    """
    shared = SparkSession.active().sparkContext.broadcast(index)

    @F.pandas_udf("array<struct<item_id: bigint, score: double, question: double, answer: double>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("item_id", "score", "question", "answer")
        for texts in batches:
            yield pd.Series([[dict(zip(names, hit)) for hit in shared.value.search(text)] for text in texts],
                            dtype=object)

    return found(text)


def find_leaks(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """A row ``doc_id, item_id, score, question, answer`` for each test item in each document.

    The documents are read once for each slice of the items, so that a worker holds one index.
    """
    path = work_dir(docs.sparkSession, "leaks")
    for index in item_indexes(items, **settings):
        found = (docs.select("doc_id", F.explode(leaks(F.col("text"), index)).alias("leak"))
                 .select("doc_id", "leak.*"))
        found.write.mode("append").parquet(path)
    return docs.sparkSession.read.schema(found.schema).parquet(path)


def drop_leaks(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds none of the test items, with all their columns.

    Null and empty texts stay, and so does each of several equal rows. Between two slices of the items
    the rows left are stored, so that a worker holds one index.
    """
    spark, before = docs.sparkSession, None
    for number, index in enumerate(item_indexes(items, **settings)):
        if number:
            path = work_dir(spark, "clean-documents")
            docs.write.parquet(path)
            docs = spark.read.schema(docs.schema).parquet(path)
            if before:
                delete_folder(spark, before)
            before = path
        docs = docs.where(F.size(leaks(F.col("text"), index)) == 0)
    return docs
