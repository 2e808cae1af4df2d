"""Exact copies, repeated passages, near-copies and components against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from rivulet.llm import exact_dedup, near_copies, passages
from rivulet.llm.components import components
from rivulet.llm.words import hash_windows, hash_words, mix
from tests.llm.builders import odd_documents, prose

LAST = 2**63 - 1
SCHEMA = "doc_id long, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_text(rows):
    return sorted(rows, key=str)


def index(spark, scratch):
    return exact_dedup.DigestIndex(spark, scratch + "/index", buckets=3)


def test_exact_copies_match_brute_force(spark, scratch):
    rows = odd_documents()
    found = exact_dedup.deduplicate(spark.createDataFrame(rows, SCHEMA), index(spark, scratch), "one").collect()
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(LAST if doc is None else doc)
    expected = [(None if doc == LAST else doc, None if min(ids) == LAST else min(ids), len(ids),
                 hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for doc in ids]
    assert by_text((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == by_text(expected)
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_index_drops_what_earlier_batches_had_and_repeats_a_batch(spark, scratch):
    seen = index(spark, scratch)
    first = spark.createDataFrame([(5, "a  b"), (6, "c")], SCHEMA)
    later = spark.createDataFrame([(1, "a b"), (2, "d"), (3, "d")], SCHEMA)
    exact_dedup.deduplicate(first, seen, "one").collect()
    for _ in range(2):
        found = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(later, seen, "two").collect()}
        assert found == {1: (5, False), 2: (2, True), 3: (2, False)}
    assert seen.entries().count() == 3


def test_batches_in_turn_give_what_one_batch_gives(spark, scratch):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    seen = index(spark, scratch + "/turns")
    found = exact_dedup.deduplicate_in_turn(exact_dedup.batches_by_id(docs), seen)
    whole = exact_dedup.deduplicate(docs, index(spark, scratch + "/whole"), "one")
    assert by_text(map(tuple, found.collect())) == by_text(map(tuple, whole.collect()))
    assert {r.batch for r in seen.entries().collect()} == {"early", "late"}
    assert exact_dedup.deduplicate_in_turn(exact_dedup.batches_by_id(docs.limit(0)), seen).count() == 0


def test_keep_first_keeps_columns_and_one_of_repeated_rows(spark, scratch):
    rows = [(1, "x", "p"), (1, "x", "p"), (2, "x ", "q"), (2, "x", "r"), (None, "z", None), (None, "z", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    kept = exact_dedup.keep_first(docs, index(spark, scratch), "one").collect()
    assert by_text(map(tuple, kept)) == by_text([(1, "x", "p"), (2, "x ", "q"), (None, "z", None)])
    assert exact_dedup.keep_first(docs.limit(0), index(spark, scratch), "none").count() == 0


def removed_by_brute_force(rows, window):
    order = sorted({(LAST if d is None else d, zlib.crc32((t or "").encode()), t or "") for d, t in rows})
    seen, result = {}, {}
    for doc, key, text in order:
        words = WORD.findall(text)
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            place = (doc, key, i)
            if seen.setdefault(tuple(words[i:i + window]), place) != place:
                gone[i:i + window] = [True] * window
        result[doc, text] = len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)
    return by_text((d, *result[LAST if d is None else d, t or ""]) for d, t in rows)


@pytest.mark.parametrize("small", [False, True])
def test_repeated_passages_match_brute_force(spark, monkeypatch, small):
    if small:  # many chunks, buckets and settlings
        for name, size in (("_CHUNK_BYTES", 900), ("_BUCKET_BYTES", 4000), ("_PACKED_BYTES", 700)):
            monkeypatch.setattr(passages, name, size)
    rng = random.Random(5)
    rows = odd_documents() + [(100 + i, " ".join(rng.choice("ab") for _ in range(60))) for i in range(5)]
    docs = spark.createDataFrame([(*row, "kept") for row in rows], SCHEMA + ", doc string")
    for window in (20, 7):
        found = passages.remove_repeats(docs, window).collect()
        got = by_text((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found)
        assert got == removed_by_brute_force(rows, window)
        assert all(r.doc == "kept" for r in found)
    assert passages.remove_repeats(docs.limit(0)).count() == 0


def test_a_common_phrase_amid_different_words_is_spread(spark, monkeypatch):
    monkeypatch.setattr(passages, "_BUCKET_BYTES", 4000)
    triples = [f"a{i} b{i} c{i}" for i in range(3000)]
    phrase = min(triples, key=lambda triple: hash_windows(hash_words(triple.encode() + b" ")[2], 3)[0])
    rows = [(i, f"{prose(i, 19)} {phrase} {prose(1000 + i, 19)}") for i in range(400)]
    rows += [(500 + i, f"{prose(2000 + i, 9)} {rows[i][1]}") for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sent, sizes = passages._sent_windows(docs.selectExpr("doc_id doc", "0L key", "text"), 20), {}
    for row in sent.where("runs is not null").collect():
        texts = passages.Runs.unpack([row.runs]).text
        sizes[row.bucket] = sizes.get(row.bucket, 0) + sum(len(text.split()) - 19 for text in texts)
    assert len(sizes) > 10 and max(sizes.values()) < 0.2 * sum(sizes.values())
    found = passages.remove_repeats(docs).collect()
    assert by_text((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found) == removed_by_brute_force(rows, 20)


def classes_by_brute_force(rows):
    sets = []
    for _, text in rows:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    ids = [LAST if doc is None else doc for doc, _ in rows]
    least = {}
    for i, doc in enumerate(ids):
        least[find(i)] = min(least.get(find(i), LAST), doc)
    return by_text((doc, len(sets[i]), None if least[find(i)] == LAST else least[find(i)])
                   for i, (doc, _) in enumerate(rows))


@pytest.mark.parametrize("chunk_bytes", [2000, 2 << 20])
def test_near_copy_classes_match_brute_force(spark, chunk_bytes):
    rng, rows = random.Random(7), odd_documents()
    base = prose(50, 150).split()
    for i in range(60):  # a large class whose members differ in one to four words
        words = list(base)
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(999)}"
        rows.append((1000 + i, " ".join(words)))
    found = near_copies.near_copy_classes(spark.createDataFrame(rows, SCHEMA), chunk_bytes=chunk_bytes).collect()
    assert by_text((r.doc_id, r.n_shingles, r.component_id) for r in found) == classes_by_brute_force(rows)


def test_outlines_refuse_no_similar_pair():
    rng, refused = np.random.default_rng(1), 0
    for n in [1, 2, 5, 30, 62, 63, 64, 65, 250, 900, 5000] * 20:
        one = np.unique(mix(rng.integers(0, 2 ** 63, n, np.uint64)))
        share = rng.choice([0.0, 0.7, 0.85, 0.9, 0.95, 1.0])
        other = np.unique(np.concatenate([one[rng.random(len(one)) < share], mix(rng.integers(0, 2 ** 63, rng.integers(0, n // 8 + 2), np.uint64))]))
        similar = 100 * len(np.intersect1d(one, other)) >= 80 * len(np.union1d(one, other))
        may = near_copies._may_be_similar(near_copies._outline(one), near_copies._outline(other), len(one) + len(other), 80)
        assert may or not similar
        refused += not may
    assert refused > 40


def test_keep_one_of_each_class(spark):
    rows = [(*row, "x") for row in odd_documents()]
    docs = spark.createDataFrame(rows, SCHEMA + ", key string")
    kept = near_copies.keep_one_of_each(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert ids.count(30) == 1 and not {31, 32, 33, 34} & set(ids) and {0, 53, 60, 61, 62} <= set(ids)
    assert near_copies.keep_one_of_each(docs.limit(0)).count() == 0


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    least = {node: node for edge in edges for node in edge if edge[0] != edge[1]}
    for _ in range(len(least)):
        for a, b in edges:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == least and len(found) == len(least)
