"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists the most frequent n-grams (one to three letters, words padded by a space)
of its example texts by rank. A document is ranked the same way, and the language whose
profile it is out of place with by the least wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PROFILE_SIZE = 400


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _ngrams(text: str | None) -> np.ndarray:
    """Codes of all n-grams of a text: 21 bits a character, a space as 0."""
    raw = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = np.where(_is_letter()[raw], raw, 0).astype(np.uint64)
    padded = np.concatenate([[0], letters, [0]]).astype(np.uint64)
    padded = padded[np.concatenate([[True], (padded[1:] | padded[:-1]) > 0])]
    pairs = padded[:-1] << np.uint64(21) | padded[1:]
    triples = pairs[:-1] << np.uint64(21) | padded[2:]
    return np.concatenate([padded[padded > 0], pairs, triples]) if len(padded) > 1 else padded[:0]


def _ranked(text: str | None, size: int) -> np.ndarray:
    """The text's most frequent n-grams, commonest first, ties by code."""
    codes, counts = np.unique(_ngrams(text), return_counts=True)
    return codes[np.lexsort((codes, -counts))[:size]]


def fit_profiles(docs: DataFrame, sample_rows: int = 1000, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Profiles of the languages in ``docs`` (``text``, ``lang``), by language.

    The fit is bounded: about ``sample_rows`` random rows of each language take part. Rows with a
    null text or language are passed over; languages whose texts have no letters get no profile.
    """
    docs = docs.where("lang is not null and text is not null").select("lang", "text")
    shares = {row.lang: min(1.0, sample_rows / row["count"]) for row in docs.groupBy("lang").count().collect()}
    if not shares:
        return {}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                codes, counts = np.unique(np.concatenate([_ngrams(text) for text in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "code": codes.astype(np.int64), "n": counts})

    totals = (docs.sampleBy("lang", shares, seed=0).mapInPandas(count, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = totals.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= size).toPandas()
    return {lang: rows.sort_values("rank")["code"].to_numpy().astype(np.uint64)
            for lang, rows in top.groupby("lang")}


def identify(text: Column, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> Column:
    """A struct ``lang_pred, score``: the nearest language and how clearly it leads (0 to 1).

    ``und`` with score 0 if the text is null or has no letters, or if there are no profiles.
    Equal distances go to the language first in alphabetical order.
    """
    names = sorted(profiles)
    orders = [np.argsort(profiles[name]) for name in names]
    sorted_codes = [profiles[name][order] for name, order in zip(names, orders)]

    def distance(ranked: np.ndarray, codes: np.ndarray, ranks: np.ndarray) -> float:
        at = np.minimum(np.searchsorted(codes, ranked), len(codes) - 1)
        away = np.where(codes[at] == ranked, np.abs(ranks[at] - np.arange(len(ranked))), size)
        return away.sum() / (size * len(ranked))

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            ranked = _ranked(text, size)
            if not len(ranked) or not names:
                found.append((UNDETERMINED, 0.0))
                continue
            away = [distance(ranked, codes, ranks) for codes, ranks in zip(sorted_codes, orders)]
            best = int(np.argmin(away))
            second = min((d for i, d in enumerate(away) if i != best), default=1.0)
            found.append((names[best], 1 - away[best] / second if second else 0.0))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return nearest(text)
