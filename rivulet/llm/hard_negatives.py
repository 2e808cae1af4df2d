"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Queries are the anchors' vectors, taken in panels of bounded size. Within a panel, near vectors form
clusters. For each cluster, a batch of candidates is sorted once by the highest inner product that any
vector within the cluster's angle can have with it. Every member walks this one list and stops
where that bound falls below what it has found already, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import stored

_STEP = 512  # candidates that a cluster's members look at together
_MEMBERS = 512  # members that walk a list together
_NOTHING = np.iinfo(np.int64).min
#: Lowest bits of a ranking key, which hold the place by id within a batch; the score is above them.
_PLACE_BITS = 16


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down, as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def usable(vector: Column, label: Column) -> Column:
    """Whether a row has a label and a vector without null or non-finite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return label.isNotNull() & F.coalesce(fine, F.lit(False))


@dataclass
class Queries:
    """Vectors (one a row), labels and own ids, and the lowest and highest score that each may find."""

    vectors: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def clusters(self, size: int = 64, rounds: int = 5) -> list[tuple[np.ndarray, np.ndarray, float]]:
        """Members, unit centre and widest angle of groups of queries that point the same way."""
        lengths = np.linalg.norm(self.vectors, axis=1)
        units = self.vectors / np.where(lengths, lengths, 1)[:, None]
        centres = units[np.random.default_rng(0).permutation(len(units))[:len(units) // size + 1]]
        for _ in range(rounds):
            nearest = np.argmax(units @ centres.T, axis=1)
            centres = np.array([units[nearest == i].sum(axis=0) for i in np.unique(nearest)])
            centres /= np.maximum(np.linalg.norm(centres, axis=1), 1e-12)[:, None]
        cosines = units @ centres.T
        nearest = np.argmax(cosines, axis=1)
        angles = np.arccos(np.clip(cosines.max(axis=1), -1, 1))
        order = np.lexsort((angles, nearest))
        ends = [0, *np.flatnonzero(np.diff(nearest[order])) + 1, len(order)]
        groups = [order[i:min(i + _MEMBERS, end)] for start, end in pairwise(ends) for i in range(start, end, _MEMBERS)]
        return [(group, centres[nearest[group[0]]], angles[group].max()) for group in groups]


def _walk(queries: Queries, clusters, best: np.ndarray, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray,
          same_label: bool) -> np.ndarray:
    """Ranking keys of the best candidates in one batch for each query, as many as ``best`` has columns.

    ``best`` holds the scores found in earlier batches; lower ones are left out. Candidates come in ascending order of id.
    """
    found = np.full(best.shape, _NOTHING)
    lengths, places = np.linalg.norm(vectors, axis=1), np.arange(len(ids))[::-1]
    own_lengths, least = np.linalg.norm(queries.vectors, axis=1), np.maximum(queries.low, best.min(axis=1))
    for members, centre, width in clusters:
        angles = np.arccos(np.clip(vectors @ centre / np.where(lengths, lengths, 1), -1, 1))
        bounds = lengths * np.cos(np.maximum(angles - width, 0))
        order = np.argsort(-bounds)
        for start in range(0, len(order), _STEP):
            needed = np.maximum(least[members], found[members].min(axis=1) >> _PLACE_BITS)
            reach = own_lengths[members] * bounds[order[start]]
            stays = reach + 1e-6 * (1 + np.abs(reach)) >= needed  # a little is added for rounding
            members, needed = members[stays], needed[stays]
            if not len(members):
                break
            seen = order[start:start + _STEP]
            scores = queries.vectors[members] @ vectors[seen].T
            # once a member has found enough, few scores can still count, and only those are looked at further
            can_count = (scores >= needed[:, None]) & (scores <= queries.high[members, None])
            row, column = np.divmod(np.flatnonzero(can_count), len(seen))
            member, candidate = members[row], seen[column]
            fits = ((labels[candidate] == queries.labels[member]) == same_label) & (ids[candidate] != queries.ids[member])
            row, column, candidate = row[fits], column[fits], candidate[fits]
            if not len(row):
                continue
            turn = np.arange(len(row)) - np.searchsorted(row, row)  # 0, 1, ... within each row
            keys = np.full((len(members), turn.max() + 1), _NOTHING)
            keys[row, turn] = (scores[row, column].astype(np.int64) << _PLACE_BITS) + places[candidate]
            both = np.concatenate([found[members], keys], axis=1)
            found[members] = np.partition(both, -best.shape[1], axis=1)[:, -best.shape[1]:]
    return found


def search(candidates: DataFrame, queries: Queries, k: int, same_label: bool) -> DataFrame:
    """``query, rank, vec_id, score``: for each query, by its number, the first ``k`` candidates that fit.

    ``candidates`` has ``vec_id``, ``vector`` (whole numbers) and ``label``. Higher scores come first, then
    smaller ids. Each task keeps ``k`` rows a query, so little is shuffled.
    """
    shared = candidates.sparkSession.sparkContext.broadcast((queries, queries.clusters()))

    def best_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, clusters = shared.value
        scores, owners = np.full((len(asked.ids), k), -np.inf), np.zeros((len(asked.ids), k), np.int64)
        width = asked.vectors.shape[1]
        for whole in batches:
            for start in range(0, len(whole), 1 << _PLACE_BITS):
                batch = whole.slice(start, 1 << _PLACE_BITS)
                ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
                order = np.argsort(ids, kind="stable")
                vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                found = _walk(asked, clusters, scores, vectors[order], batch.column("label").to_numpy(
                    zero_copy_only=False)[order], ids[order], same_label)
                new = np.where(found == _NOTHING, -np.inf, found >> _PLACE_BITS)
                new_ids = ids[order][len(ids) - 1 - np.where(found == _NOTHING, 0, found & ((1 << _PLACE_BITS) - 1))]
                scores, owners = np.concatenate([scores, new], axis=1), np.concatenate([owners, new_ids], axis=1)
                first = np.lexsort((owners, -scores))[:, :k]
                scores, owners = np.take_along_axis(scores, first, 1), np.take_along_axis(owners, first, 1)
        query, place = np.nonzero(scores > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(owners[query, place]), pa.array(scores[query, place].astype(np.int64))],
            ["query", "vec_id", "score"])

    found = candidates.select("vec_id", "vector", "label").mapInArrow(best_in_task, "query long, vec_id long, score long")
    first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90),
         panel: int = 8192) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor.

    ``rows`` has ``vec_id``, ``vector`` and ``label``; scores are inner products of the vectors' whole numbers.
    An anchor's positives are its best ``positives`` other rows of the same label. For each, the best
    ``negatives`` rows of another label count whose score is between the two percentages ``band`` of
    the positive's score. Anchors are taken ``panel`` at a time, each panel in two passes over the rows.

    Rows without an id, a label or a finite vector take no part, nor do those whose vectors are not as long
    as the longest. Repeated rows are rows of their own, but an anchor's id is taken once. An anchor without
    positives, or a positive without rows in its band, gives no rows; neither does an empty table.
    """
    spark = rows.sparkSession
    clean = rows.where(usable(F.col("vector"), F.col("label")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), whole_numbers(F.col("vector")).alias("vector"), F.col("label").cast("long"))
    clean = stored(clean, "whole-vectors")
    width = clean.agg(F.max(F.size("vector"))).first()[0] or 0
    clean = clean.where(F.size("vector") == width)
    anchors = clean.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = stored(anchors.select("vec_id", "row.*"), "anchors")
    panels = anchors.count() // panel + 1
    results = [spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")]
    for number in range(panels if width else 0):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(panels)) == number).toPandas()
        if own.empty:
            continue
        asked = Queries(np.stack(own["vector"]), own["label"].to_numpy(), own["vec_id"].to_numpy(),
                        np.full(len(own), -np.inf), np.full(len(own), np.inf))
        best = search(clean, asked, positives, True).orderBy("query", "rank").toPandas()
        best = best[best["score"] >= 0]  # below zero, the band is empty
        if best.empty:
            continue
        at, score = best["query"].to_numpy(), best["score"].to_numpy()
        near = Queries(asked.vectors[at], asked.labels[at], asked.ids[at],
                       np.ceil(band[0] * score / 100), np.floor(band[1] * score / 100))
        pairs = spark.createDataFrame(pd.DataFrame({
            "query": np.arange(len(best)), "anchor_id": asked.ids[at], "positive_id": best["vec_id"], "positive_score": score}))
        results.append(stored(search(clean, near, negatives, False).join(pairs, "query").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "hard-negatives"))
    mined = results[0]
    for part in results[1:]:
        mined = mined.union(part)
    return mined
