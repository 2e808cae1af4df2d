"""Resampling, hard negatives and line labels against plain versions of the same rules."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import hard_negatives, line_labels, queries, resampling
from tests.llm.builders import odd_documents, prose

SCHEMA = "doc_id long, text string"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def plain_resampling(docs, target):
    """``doc_id, n_features, weight, score, rank`` by plain loops and one sort."""
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10_000
    corpus, wanted = (Counter(bucket(f) for _, text in rows for f in features(text)[0]) for rows in (docs, target))
    gain = lambda b: math.floor(1000 * math.log(
        (wanted[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (wanted.total() + 10_000))))
    rows = []
    for doc_id, text in docs:
        found, words = features(text)
        weight = sum(gain(bucket(f)) for f in found)
        drawn = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, weight + noise, words))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], -math.inf if r[0] is None else r[0]))
    ranks = {id(r): i for i, r in enumerate(able[:5 * len(able) // 100], 1)}
    return [(*r[:4], ranks.get(id(r))) for r in rows]


def test_resampling_equals_plain_loops(spark, monkeypatch):
    docs = odd_documents() + [(1000 + i, prose(i % 40, 15 + i % 30)) for i in range(300)] + [(-5, "Ünïcode " * 25)]
    target = [(i, prose(i % 7, 40)) for i in range(20)] + [(None, None)]
    frame = spark.createDataFrame([(*row, "x") for row in docs], SCHEMA + ", rank string")
    found = resampling.resample(frame, spark.createDataFrame(target, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_resampling(docs, target), key=repr)
    assert resampling.resample(frame.limit(0), frame).count() == 0
    assert resampling.resample(frame, frame.limit(0)).count() == len(docs)


def test_long_texts_are_hashed_in_pieces_without_losing_runs():
    text = prose(5, 250_007)
    whole = Counter(zlib.crc32(f.encode()) % 10_000 for f in features(text)[0])
    assert Counter(np.concatenate(list(resampling.feature_buckets(text))).tolist()) == whole


@pytest.mark.parametrize("block_rows,digit_bits", [(7, 3), (50, 5), (10_000, 12)])
def test_radix_ranks_sort_by_all_keys(spark, block_rows, digit_bits):
    rng = random.Random(block_rows)
    rows = [(rng.choice([0, 5, 5, 5, 900]), rng.randrange(70), i) for i in range(400)]
    ranked = resampling.radix_ranks(spark.createDataFrame(rows, "a long, b long, c long"), ["a", "b", "c"], block_rows, digit_bits)
    assert [tuple(r)[:3] for r in sorted(ranked.collect(), key=lambda r: r.place)] == sorted(rows)


def plain_negatives(rows, anchors):
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` by scoring all rows."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, vector, label in sorted({r[0]: r for r in rows if anchors(r[0])}.values()):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            band = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            found += [(anchor, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(band, 1)]
    return found


@pytest.mark.parametrize("panel", [8192, 10])
def test_hard_negatives_equal_scoring_all_rows(spark, panel):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] * rng.choice([0.1, 1, 3]) + 0.4 * rng.normal(size=8)).astype(np.float32).tolist(),
             int(rng.integers(3))) for i in range(900)]
    same = rows[5][1]
    rows += [(i, same, i % 3) for i in range(900, 1300)]  # many equal vectors, so many ties
    odd = [(2000, None, 1), (2010, [None] + same[1:], 1), (2020, [math.nan] + same[1:], 1), (2030, same, None),
           (2040, [math.inf] + same[1:], 1), (2050, [0.0] * 8, 1), (None, same, 1)]
    frame = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, vector array<float>, label int, rank int")
    found = hard_negatives.mine(frame.repartition(5), F.col("vec_id") % 10 == 0, panel=panel)
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows + odd, lambda i: i % 10 == 0))


def test_only_candidates_that_can_still_count_are_kept():
    vectors, labels, ids = np.array([[3.0], [9.0], [5.0], [5.0], [7.0]]), np.array([1, 2, 1, 1, 1]), np.arange(5)
    asked = hard_negatives.Queries(np.ones((2, 1)), np.array([1, 1]), np.array([4, 8]), np.full(2, -np.inf), np.array([9, 6]))
    earlier = np.array([[8.0, 5.0], [-np.inf, -np.inf]])
    found = hard_negatives._walk(asked, asked.clusters(), earlier, vectors, labels, ids, True)
    scores = np.where(found == hard_negatives._NOTHING, -1, found >> hard_negatives._PLACE_BITS)
    assert np.sort(scores).tolist() == [[5, 5], [5, 5]]
    earlier[0, 1] = 6
    found = hard_negatives._walk(asked, asked.clusters(), earlier, vectors, labels, ids, True)
    assert (found[0] == hard_negatives._NOTHING).all() and (found[1] != hard_negatives._NOTHING).all()


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([(1, None, 1)], "vec_id long, vector array<float>, label int")
    assert hard_negatives.mine(empty, F.lit(True)).count() == hard_negatives.mine(empty.limit(0), F.lit(True)).count() == 0


def plain_counts(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), (text or "").split("\n")
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    again = sum(bool(line.strip(" \t\r\x0b\f")) and line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(inside), failed


def test_line_counts_equal_plain_ones(spark):
    odd = ["a\n\na\n a\na", "x y z x y z", "𝒳 é é | #\x1c#", "one\r\ntwo\r\none\r\n", "<b>\n" * 70 + prose(1, 80)]
    docs = odd_documents() + list(enumerate(odd, 900))
    frame = spark.createDataFrame([(i, *row, "x") for i, row in enumerate(docs)], "row long, " + SCHEMA + ", kept string")
    judged = frame.select("row", line_labels.judge_lines(spark, F.col("text")).alias("f")).select("row", "f.*").collect()
    assert len(judged) == len(docs)
    for r in judged:
        counts = plain_counts(docs[r.row][1])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts
        assert not (r.kept and r.base_failed)


def test_viterbi_finds_the_likeliest_labels():
    rng = np.random.default_rng(1)
    for n in (1, 2, 7):
        tagger = line_labels.LineTagger(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)) * 2)
        traits = rng.normal(size=(n, 3))
        emit = traits @ tagger.weights
        worth = lambda labels: sum(emit[i, x] for i, x in enumerate(labels)) + sum(tagger.moves[a, b] for a, b in zip(labels, labels[1:]))
        every = [[number >> i & 1 for i in range(n)] for number in range(2 ** n)]
        assert tagger.decode(traits).astype(int).tolist() == max(every, key=worth)
        single, _ = tagger._marginals(traits)
        chance = np.exp([worth(labels) for labels in every])
        assert np.allclose(single[:, 1], chance @ np.array(every) / chance.sum())


def test_verdicts_agree_with_labelled_quality(spark, sf_mid):
    """No label was used to learn the rule, so all labelled documents are held out."""
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    judged = queries.content_verdicts(spark, sf_mid).where("not base_failed").join(labels, "doc_id").select("kept", "quality").collect()
    good, bad = ([r.kept for r in judged if r.quality == label] for label in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.15 * len(bad)


def test_resampling_prefers_documents_like_the_benchmark(spark, sf_mid):
    found = queries.target_like_documents(spark, sf_mid).toPandas()
    able = found[found["rank"].notna()]
    assert sorted(able["rank"]) == list(range(1, len(able) + 1))
    assert able.sort_values("rank")["score"].is_monotonic_decreasing
