"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary holds text typical of toxic documents, the other text typical of ordinary ones.
Each word of a document, taken as a window of its own, is compressed with both. A window that the
toxic dictionary makes shorter by enough bytes is a toxic sign. The share of such windows, held
against a threshold found on labelled documents, gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LETTERS = re.compile(r"[^\W\d_]+")
#: Follows every window and ends both dictionaries. The compressor looks for no match in a
#: block's last 8 bytes, so a bare short word would never match.
_TAIL = b"=0123456789=ABC"
#: Remembered gains in a Python worker; words beyond are scored anew.
_MEMO_WORDS = 400_000


def _words(text: str | None) -> list[str]:
    return _LETTERS.findall((text or "").lower())


def _count_contexts(texts: list[str]) -> Counter:
    """How many different pairs of neighbours each word has: copies of a passage count once."""
    counts: Counter = Counter()
    seen = set()
    for text in texts:
        words = _words(text)
        for context in zip(["", *words], words, [*words[1:], ""]):
            key = hash(context)
            if key not in seen:
                seen.add(key)
                counts[context[1]] += 1
    return counts


def _train_dictionary(own: Counter, other: Counter, least: int, times: float, size: int) -> bytes:
    """The words used at least ``times`` as much as in the other class, commonest last."""
    own_all, other_all = max(1, own.total()), max(1, other.total())
    typical = sorted((n, word) for word, n in own.items() if n >= least and len(word) > 2
                     and n / own_all > times * (other[word] + 0.5) / other_all)
    return "".join(f" {word} " for _, word in typical).encode()[-size:] + _TAIL


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, window_log=16, min_match=4, strategy=zstandard.STRATEGY_LAZY2,
        write_content_size=False, write_checksum=False, write_dict_id=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    data.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)


@dataclass
class ToxicityModel:
    """Two dictionaries, the bytes a window must gain to count, and the deciding density."""

    toxic: bytes
    ordinary: bytes
    gain: int = 3
    density: float = 0.2

    def scorer(self):
        """A function from a text to its density of toxic windows, with its own word memory."""
        toxic, ordinary, memo = _compressor(self.toxic), _compressor(self.ordinary), {}

        def gain(word: str) -> int:
            found = memo.get(word)
            if found is None:
                window = f" {word} ".encode("utf-8", "replace") + _TAIL
                found = len(ordinary.compress(window)) - len(toxic.compress(window))
                if len(memo) < _MEMO_WORDS:
                    memo[word] = found
            return found

        def density(text: str | None) -> float:
            words = _words(text)
            return sum(gain(word) >= self.gain for word in words) / (20 + len(words)) ** 0.5

        return density

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with a column ``score`` from 0 to 1 (0.5 and up: toxic); an old one is replaced.

        Null, empty and letterless texts score 0.
        """
        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            density = self.scorer()
            for texts in batches:
                found = texts.map(density, na_action=None).astype(float)
                yield found / (found + self.density)

        return docs.withColumn("score", score("text"))


def _sample(docs: DataFrame, labels: DataFrame, toxic: int, rows: int) -> list[str]:
    chosen = (labels.where(F.col("toxic") == toxic).select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    return [row.text for row in found.select("text").distinct().toLocalIterator()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 1500,
                 dictionary_bytes: int = 8192) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) on texts of ``docs``.

    The fit is bounded: at most ``sample_rows`` labelled documents of each class, taken in hash
    order of their ids. Two thirds fill the dictionaries, the others set the thresholds. Labels
    that are null or name no document are passed over. Without toxic examples the model finds
    nothing toxic.
    """
    samples = [_sample(docs, labels, toxic, sample_rows) for toxic in (0, 1)]
    train = [texts[: len(texts) * 2 // 3] for texts in samples]
    ordinary, toxic = (_count_contexts(texts) for texts in train)
    model = ToxicityModel(
        _train_dictionary(toxic, ordinary, max(3, len(train[1]) // 100), 8, dictionary_bytes),
        _train_dictionary(ordinary, toxic, 2, 0, dictionary_bytes))
    tests = [(text, label) for label, texts in enumerate(samples) for text in texts[len(texts) * 2 // 3:]]
    truth = np.array([label for _, label in tests], dtype=bool)
    if truth.all() or not truth.any():
        return model
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    weight = np.where(truth, share / truth.mean(), (1 - share) / (1 - truth.mean()))
    best = -1.0
    for gain in (2, 3, 4):
        density = ToxicityModel(model.toxic, model.ordinary, gain).scorer()
        found = np.array([density(text) for text, _ in tests])
        values = np.unique(found)
        for cut in (values[1:] + values[:-1]) / 2:
            right = float((weight * ((found >= cut) == truth)).sum())
            if right > best:
                best, model.gain, model.density = right, gain, float(cut)
    return model
