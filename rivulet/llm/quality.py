"""Quality scores by kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel over a dozen statistics of a text. Each
partition sums its part of the normal equations; the sums are solved once, and isotonic regression
on documents set aside turns the raw fit into probabilities.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

_UPPER, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_ENDS = b".,;:'\"?!-()"


def describe(text: str | None) -> list[float]:
    """The statistics of one text; all are 0 if it is null or has no words."""
    words = (text or "").split()
    if not words:
        return [0.0] * 14
    raw, n = text.encode("utf-8", "replace"), len(words)
    share = lambda chars: 1 - len(raw.translate(None, chars)) / len(raw)
    lines = [line for line in text.split("\n") if line]
    return [
        np.log1p(n), min(len(text) / n, 50.0), min(max(map(len, words)), 100) / 10,
        len(set(words)) / n, Counter(words).most_common(1)[0][1] / n, sum(map(eq, words, words[1:])) / n,
        len(zlib.compress(raw, 1)) / len(raw), share(_UPPER), share(_DIGITS), share(_MARKS),
        share(_MARKS) - share(_ENDS), len(set(lines)) / len(lines), np.log1p(n / len(lines)),
        min(raw.count(b".") / n, 1.0)]


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return texts.map(describe, na_action=None)


def _isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: the non-decreasing step values nearest to the labels."""
    blocks: list[list[float]] = []  # sum of scores, sum of labels, rows
    for score, label in zip(scores[(order := np.argsort(scores, kind="stable"))], labels[order]):
        blocks.append([score, label, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    table = np.array(blocks)
    return table[:, 0] / table[:, 2], (table[:, 1] + 0.5 * 1e-3) / (table[:, 2] + 1e-3)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    knots: tuple[np.ndarray, np.ndarray] = field(default=(np.zeros(1), np.full(1, 0.5)))

    def expand(self, rows: pd.Series) -> np.ndarray:
        """Random Fourier features of statistics, and a constant."""
        x = np.clip((np.stack(rows.to_list()) - self.mean) / self.scale, -8, 8)
        z = np.cos(x @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([z, np.ones((len(z), 1))])

    def score(self, statistics: Column) -> Column:
        """The probability of good quality, from the column of :func:`text_statistics`."""
        @F.pandas_udf("double")
        def score(rows: pd.Series) -> pd.Series:
            if self.weights is None or not len(rows):
                return pd.Series(np.full(len(rows), 0.5))
            return pd.Series(np.interp(self.expand(rows) @ self.weights, *self.knots))

        return score(statistics)


def fit_quality(examples: DataFrame, features: int = 300, width: float = 3.0, ridge: float = 1e-2,
                sample_rows: int = 200_000, seed: int = 0) -> QualityModel:
    """Learn from ``examples`` (``doc_id``, ``statistics``, ``quality`` 0 or 1).

    The fit is bounded: about ``sample_rows`` examples, chosen by a hash of the id, take part.
    Of these a fifth only calibrates. Null labels are passed over. With no examples, or only
    examples of one kind, every text scores 0.5.
    """
    examples = examples.where("quality is not null and statistics is not null")
    mix = lambda salt: F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_000)) / 1_000_000
    share = min(1.0, sample_rows / max(1, examples.count()))
    examples = examples.where(mix(1) < share).withColumn("calibrates", mix(2) < 0.2)
    size = len(describe(None))
    moments = examples.agg(*[f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)],
                           F.countDistinct("quality")).first()
    random = np.random.default_rng(seed)
    waves, phases = random.normal(0, 1 / width, (size, features)), random.uniform(0, 2 * np.pi, features)
    if moments[-1] < 2:
        return QualityModel(np.zeros(size), np.ones(size), waves, phases)
    mean, deviation = np.array(moments[:size]), np.array(moments[size:-1])
    model = QualityModel(mean, np.where(deviation > 1e-9, deviation, 1.0), waves, phases)

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            if len(batch):
                z = model.expand(batch["statistics"])
                total += z.T @ np.column_stack([z, batch["quality"]])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = examples.where("not calibrates").select("statistics", "quality").coalesce(32)
    sums = sum(np.frombuffer(row.sums) for row in parts.mapInPandas(partial_sums, "sums binary").collect())
    sums = sums.reshape(features + 1, features + 2)
    model.weights = np.linalg.solve(sums[:, :-1] + ridge * np.eye(features + 1), sums[:, -1])
    kept = examples.where("calibrates").select("statistics", "quality").toPandas()
    if len(kept):
        model.knots = _isotonic(model.expand(kept["statistics"]) @ model.weights, kept["quality"].to_numpy(float))
    return model
