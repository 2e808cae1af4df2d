"""Draw documents that resemble a target text, by importance resampling.

Runs of one to three words are hashed into a fixed number of buckets. A document's weight is the sum
of how much likelier its buckets are in the target than in all documents. Random noise on the weight
makes the highest scores a weighted draw without replacement, and a radix sort finds them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import stored

BUCKETS = 10_000
#: Every byte that is no letter, digit or part of a character beyond ASCII, as a space; A-Z in lower case.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Words hashed at a time, which bounds the memory that a very long text takes.
_PIECE = 100_000


def feature_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of all runs of one to three words of a text, piece by piece; none without words."""
    words = (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()
    for start in range(0, len(words), _PIECE):
        piece = words[start:start + _PIECE + 2]  # the last two only continue runs
        following = [b" " + word for word in piece[1:]]
        ones = list(map(crc32, piece[:_PIECE]))
        twos = list(map(crc32, following, ones))
        threes = list(map(crc32, following[1:], twos))
        yield np.array(ones + twos + threes, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all rows of the column ``text`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for buckets in feature_buckets(text.as_py()):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's shares in target and corpus, one added to each count."""
    corpus_size, target_size = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * corpus_size / ((s + 1) * target_size)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(doc_id: str, seed: int) -> int:
    """Thousandths of a Gumbel variate that depends on the id and seed alone."""
    drawn = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = 42) -> DataFrame:
    """``doc_id, n_features, weight, score, n_words`` of every row; a text without words weighs 0."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.pandas_udf("n_features long, weight long, score long, n_words long")
    def score(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for doc_id, text in zip(ids, texts):
            features = weight = 0
            for buckets in feature_buckets(text):
                features += len(buckets)
                weight += int(shared.value[buckets].sum())
            # n words make 3n - 3 runs, but one word makes one
            words = (features + 3) // 3 if features > 1 else features
            rows.append((features, weight, weight + _noise(doc_id, seed), words))
        return pd.DataFrame(rows, columns=["n_features", "weight", "score", "n_words"], dtype="int64")

    found = score(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.col("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def radix_ranks(rows: DataFrame, keys: list[str], block_rows: int = 100_000, digit_bits: int = 12) -> DataFrame:
    """``rows`` with ``place``: 0, 1, 2... in ascending order of the non-negative long columns ``keys``.

    From the last key's lowest digit to the first key's highest, each pass is a stable counting sort:
    blocks of at most ``block_rows`` neighbouring places number their rows within each digit, and the
    number of rows with lower digits, or with the same digit in earlier blocks, is added. So
    no task sorts more than one block, however many rows are equal. Equal rows take places of their own.
    """
    columns = rows.columns
    top = rows.agg(F.count("*"), *[F.max(key) for key in keys]).first()
    blocks = top[0] // block_rows + 1
    # Where the rows start from doesn't matter, but it must be the same if a task is run again.
    start = F.pmod(F.xxhash64(*columns), F.lit(blocks))
    placed, order = rows.withColumn("_block", start), [F.col(key) for key in keys]
    for key, largest in reversed(list(zip(keys, top[1:]))):
        for shift in range(0, max((largest or 0).bit_length(), 1), digit_bits):
            digit = F.shiftright(key, shift).bitwiseAND((1 << digit_bits) - 1)
            dealt = placed.withColumn("_digit", digit)
            counts = dealt.groupBy("_block", "_digit").agg(F.count("*").alias("n"))
            lower = counts.groupBy("_digit").agg(F.sum("n").alias("n")).select(
                "_digit", (F.sum("n").over(Window.orderBy("_digit")) - F.col("n")).alias("lower"))
            earlier = F.sum("n").over(Window.partitionBy("_digit").orderBy("_block")) - F.col("n")
            offsets = counts.withColumn("earlier", earlier).join(lower, "_digit").select(
                "_block", "_digit", (F.col("lower") + F.col("earlier")).alias("offset"))
            within = F.row_number().over(Window.partitionBy("_block", "_digit").orderBy(*order)) - 1
            moved = dealt.withColumn("_within", within).join(offsets, ["_block", "_digit"]).select(
                *columns, (F.col("offset") + F.col("_within")).alias("place"))
            placed = stored(moved, "radix-pass").withColumn("_block", F.floor(F.col("place") / block_rows))
            order = [F.col("place")]
    return placed.select(*columns, "place")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs`` (``doc_id, text``).

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn; ``rank``
    counts them from the highest score down, ties by id, and is null for all others. ``target`` is
    a table with a column ``text``. Null and empty texts have no features and weigh 0, repeated rows
    count and compete one by one, a null id is drawn as the least, and an empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(score_documents(docs, gains, seed), "document-weights")
    columns, enough = ["doc_id", "n_features", "weight", "score"], F.col("n_words") >= least_words
    count, highest, first = scored.where(enough).agg(F.count("*"), F.max("score"), F.min("doc_id")).first()
    unranked = F.lit(None).cast("long").alias("rank")
    if not count:
        return scored.select(*columns, unranked)
    keyed = scored.where(enough).select(
        *columns, (F.lit(highest) - F.col("score")).alias("_down"),
        F.coalesce(F.col("doc_id") - F.lit(first) + 1, F.lit(0)).cast("long").alias("_up"))
    drawn = F.col("place") < percent * count // 100
    ranked = radix_ranks(keyed, ["_down", "_up"]).select(*columns, F.when(drawn, F.col("place") + 1).alias("rank"))
    return ranked.union(scored.where(~enough).select(*columns, unranked))
