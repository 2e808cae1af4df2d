"""Byte-pair encoding with forced boundaries, and decoding.

Two neighbouring bytes that occur side by side in no token can never end up in one token.
Every word is cut at such pairs, the fragments are encoded on their own and the results laid end to
end. Fragments are short and recur far more than words, so most are looked up, not merged.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

#: Entries of each memory in a Python worker; what comes later is encoded anew.
_MEMO = 150_000
_ROWS = 200  # documents encoded between two batches of results
#: The tokenizer of this process, by vocabulary file.
_OPEN: dict[str, BpeTokenizer] = {}
_SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to str.split, but not to the patterns of vocabularies


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class BpeTokenizer:
    """Encodes as the vocabulary file says: a BPE model over byte letters with a word-end mark.

    ``definition`` is the parsed JSON of a tokenizer file that normalises to NFC and lower case,
    splits by one pattern and adds no prefix. Other kinds are refused.
    """

    def __init__(self, definition: dict):
        model, splitter = definition["model"], definition["pre_tokenizer"]["pretokenizers"][0]
        steps = [step["type"] for step in definition["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("not a lower-casing BPE vocabulary with word ends")
        self.end = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {token["content"]: token["id"] for token in definition["added_tokens"]}
        self.tokens = {number: token for token, number in {**self.ids, **self.special}.items()}
        self.inside = {pair for token in self.ids for pair in pairwise(token.removesuffix(self.end))}
        self.words = regex.compile(splitter["pattern"]["Regex"])
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = _byte_letters()
        self.by_fragment: dict[tuple[str, bool], list[int]] = {}
        self.by_word: dict[str, list[int]] = {}

    def encode(self, text: str | None) -> np.ndarray:
        found: list[int] = []
        for part in self.marks.split(text or "") if self.special else [text or ""]:
            if part in self.special:
                found.append(self.special[part])
                continue
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            spaced = regex.split(r"\s+", part) if any(c in part for c in _SEPARATORS) else part.split()
            for word in spaced:
                ids = self.by_word.get(word)
                if ids is None:
                    ids = [number for piece in self.words.findall(word) for number in self._encode_piece(piece)]
                    if len(self.by_word) < _MEMO:
                        self.by_word[word] = ids
                found += ids
        return np.array(found, dtype=np.int32)

    def _encode_piece(self, piece: str) -> list[int]:
        letters = "".join([self.letters[byte] for byte in piece.encode("utf-8", "replace")])
        cuts = [i for i, pair in enumerate(pairwise(letters), 1) if pair not in self.inside]
        found: list[int] = []
        for start, end in pairwise([0, *cuts, len(letters)]):
            key = letters[start:end], end == len(letters)
            ids = self.by_fragment.get(key)
            if ids is None:
                ids = self._merge(*key)
                if len(self.by_fragment) < _MEMO:
                    self.by_fragment[key] = ids
            found += ids
        return found

    def _merge(self, fragment: str, ends_word: bool) -> list[int]:
        """Join the lowest-ranked neighbours, leftmost first, until no pair has a rank."""
        parts: list[str | None] = list(fragment)
        if ends_word:
            parts[-1] += self.end
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue = [(rank, i, *pair) for i, pair in enumerate(pairwise(parts)) if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue  # one of the two has been joined to something else meanwhile
            parts[i], parts[j], after[i] = left + right, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (rank := self.ranks.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(queue, (rank, a, parts[a], parts[b]))
        return [self.ids[part] for part in parts if part is not None]

    def decode(self, ids) -> str:
        """The tokens of the ids with a space between them; ids without a token are passed over."""
        return " ".join([self.tokens[number] for number in ids if number in self.tokens])


class BpeColumns:
    """Column functions for one vocabulary, which is read once on the driver and broadcast."""

    def __init__(self, spark: SparkSession, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            definition = json.load(file)
        BpeTokenizer(definition)  # refuses an unsuitable file here, not in a task
        shared = spark.sparkContext.broadcast(definition)

        def tokenizer() -> BpeTokenizer:
            # one for all functions of a worker; its tables fill up as texts come
            known = _OPEN.get(vocabulary)
            if known is None:
                _OPEN.clear()
                known = _OPEN[vocabulary] = BpeTokenizer(shared.value)
            return known

        @F.pandas_udf("array<int>")
        def encode(texts: pd.Series) -> pd.Series:
            return pd.Series([tokenizer().encode(text) for text in texts], dtype=object)

        @F.pandas_udf("string")
        def decode(rows: pd.Series) -> pd.Series:
            return pd.Series([None if ids is None else tokenizer().decode(ids.tolist()) for ids in rows], dtype=object)

        self._encode, self._decode, self._tokenizer = encode, decode, tokenizer

    def encode(self, text: Column) -> Column:
        """Token ids of a text; none for a null or empty one. Special tokens' names count as such."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of token ids, byte letters and word ends as they stand in the vocabulary."""
        return self._decode(ids)

    def encode_and_decode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with the token ids, ``ids``, and what they stand for, ``decoded``, in place of ``text``.

        One Python worker does both, a few rows at a time, so that neither all texts of a batch nor their
        tokens are held more than once.
        """
        tokenizer, others = self._tokenizer, [name for name in docs.columns if name not in (text, "ids", "decoded")]

        def there_and_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _ROWS):
                    some = batch.slice(start, _ROWS)
                    ids = [tokenizer().encode(own.as_py()) for own in some.column(text)]
                    decoded = [tokenizer().decode(own.tolist()) for own in ids]
                    yield pa.RecordBatch.from_arrays(
                        [*(some.column(name) for name in others), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                        [*others, "ids", "decoded"])

        schema = docs.select(*others).schema.add("ids", ArrayType(IntegerType())).add("decoded", "string")
        return docs.select(*others, text).mapInArrow(there_and_back, schema)
