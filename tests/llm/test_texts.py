"""Sharding, scoring, extraction, tokens, leaks and the whole pipeline on small made-up rows."""

from __future__ import annotations

import json
import math
import os
import pickle
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.llm import bpe, decontaminate, html_text, language, quality, queries, sharding, toxicity
from tests.llm.builders import odd_documents, prose

SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("shards", [1, 4, 100])
def test_shards_hold_every_row_once_in_equal_numbers(spark, scratch, shards):
    rows = [(i, *row, "old") for i, row in enumerate(odd_documents())]
    docs = spark.createDataFrame(rows, "row long, doc_id long, text string, shard string")
    sharding.write_shards(docs, scratch + "/shards", shards, [F.col("row")], bucket_bytes=5000)
    found = sharding.read_shards(spark, scratch + "/shards", docs).collect()
    assert sorted((r.row, r.doc_id, r.text) for r in found) == [row[:3] for row in rows]
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    sizes = [len(slots.get(i, [])) for i in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    order = [r.row for r in sorted(found, key=lambda r: (r.shard, r.slot))]
    assert order != sorted(order)


def test_shard_manifest_measures_the_text_and_takes_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "né"), (2, None)], SCHEMA)
    found = {r.doc_id: r for r in sharding.shard_manifest(docs, 2, [F.col("doc_id")]).collect()}
    assert (found[1]["size"], found[1].text_crc32) == (4, zlib.crc32("né".encode()))
    assert (found[2]["size"], found[2].text_crc32) == (1, 0)
    assert sharding.shard_manifest(docs.limit(0), 2, [F.col("doc_id")]).count() == 0


def test_toxicity_finds_insults_in_held_out_texts(spark):
    rng = random.Random(1)  # the insults are made-up words
    rows = []
    for i in range(400):
        words = prose(i, 80).split()
        for _ in range(4 * (i % 4 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "flarpface", "zutwit"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 300"))
    held = model.score(docs.where("doc_id >= 300")).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in held) >= 95
    odd = model.score(spark.createDataFrame([(1, None), (2, ""), (None, "12 !")], SCHEMA)).collect()
    assert [r.score for r in odd] == [0, 0, 0]
    assert toxicity.fit_toxicity(docs, docs.limit(0)).score(docs).where("score >= 0.5").count() == 0


def test_quality_tells_prose_from_junk(spark):
    rows = [(i, f"{prose(i, 5)} {f'w{i} ' * 40}" if i % 3 == 0 else prose(i, 60), int(i % 3 > 0)) for i in range(600)]
    rows += [(None, None, 1), (1000, "", None)]
    docs = spark.createDataFrame(rows, SCHEMA + ", quality int").withColumn(
        "statistics", quality.text_statistics("text"))
    model = quality.fit_quality(docs.where("doc_id < 400"))
    held = docs.where("doc_id >= 400 and doc_id < 600").select("quality", model.score(F.col("statistics")).alias("s"))
    assert sum((r.s >= 0.5) == r.quality for r in held.collect()) >= 195
    scores = [r.s for r in docs.select(model.score(F.col("statistics")).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores) and len(scores) == len(rows)
    none = quality.fit_quality(docs.limit(0))
    assert docs.select(none.score(F.col("statistics")).alias("s")).distinct().collect() == [(0.5,)]


def test_languages(spark):
    texts = {"en": "the weather was good and they walked through the old town this morning",
             "de": "das Wetter war schön und sie gingen heute Morgen durch die alte Stadt"}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(texts[lang].split(), k=25)), lang) for i in range(60) for lang in texts]
    docs = spark.createDataFrame(rows + [(99, None, "en"), (98, "x", None)], SCHEMA + ", lang string")
    profiles = language.fit_profiles(docs.where("doc_id < 40"))
    found = docs.where("lang is not null").select("lang", "text", language.identify(F.col("text"), profiles).alias("f"))
    assert all(r.f.lang_pred == (r.lang if r.text else "und") and 0 <= r.f.score <= 1 for r in found.collect())
    odd = spark.createDataFrame([("",), ("12 + 3",), ("Ж",)], "text string")
    assert [r[0].lang_pred for r in odd.select(language.identify(F.col("text"), profiles)).collect()][:2] == ["und"] * 2
    assert language.fit_profiles(docs.limit(0)) == {}
    assert docs.select(language.identify(F.col("text"), {}).alias("f")).where("f.lang_pred != 'und'").count() == 0


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("<p>", ""), ("a < b &amp; c", "a < b & c"),
    ("<article><h1>Title</h1><p>One<br>two  <b>th</b>ree<p>End.</article>", "Title\nOne two three\nEnd."),
    ("<body class='with-sidebar'><header>Site</header><nav><a href=/>Home</a></nav><main><p>Text &eacute;</p>"
     "<aside>More</aside><div class=\"share-buttons\">Share</div></main><footer>(c)</footer>", "Text é"),
    ("<article><p>Body</p><ol class=comment-list><li><article>Nice post</article></li></ol>"
     "<form><label>Mail</label></form><div class='cookieNotice'>We use cookies</div></article>", "Body"),
    ("<script>var a = '<p>no</p>'</script><style>p{}</style><!-- <p>no</p> --><div>" + "word " * 30 + "</div>",
     " ".join(["word"] * 30)),
    ("<article><p>Seen</p><script>never closed <p>no", "Seen"),
    ("<ul><li><a href=a>One</a></li><li><a href=b>Two</a></li></ul><p>" + "long text " * 20, " ".join(["long text"] * 20)),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


LONG = "<p>" + "long text " * 40 + "</p>"
LONG_TEXT = " ".join(["long text"] * 40)


@pytest.mark.parametrize(("page", "text"), [
    (f"<div class='content-sidebar-wrap'><main><h1>Title</h1>{LONG}<p>Short end.</p></main></div>",
     f"Title\n{LONG_TEXT}\nShort end."),
    (f"<div class='elementor-widget'><h1>Title</h1>{LONG}<p>Short one.</p>{LONG}</div>",
     f"Title\n{LONG_TEXT}\nShort one.\n{LONG_TEXT}"),
    (f"<main><div class='widget'>{LONG}<p>Short one.</p>{LONG}</div></main>", f"{LONG_TEXT}\nShort one.\n{LONG_TEXT}"),
    (f"<div>Our shop is closed on Monday.</div><article><h1>Title</h1>{LONG}</article><div>Buy two lamps, pay one!</div>",
     f"Title\n{LONG_TEXT}"),
    (f"<div>Our shop is closed on Monday.</div><h1>A title of no more than eight words</h1>{LONG}",
     f"A title of no more than eight words\n{LONG_TEXT}"),
    (f"<article>{LONG}</article><div class='comments'><article>{LONG}</article></div>", LONG_TEXT),
    (f"<article>{LONG}<div class='promo-box'>Read our letter</div>{LONG}</article>", f"{LONG_TEXT}\n{LONG_TEXT}"),
])
def test_main_text_goes_by_length_and_neighbours_not_by_names_alone(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize(("page", "text"), [
    ("<div id=content><h1>Opening hours</h1><p>We open at nine.</p><p>We close at five.</p></div>",
     "Opening hours\nWe open at nine.\nWe close at five."),
    (f"<body>{LONG}<p>Yes.</p><p>No.</p><p>Why not?</p>{LONG}</body>", f"{LONG_TEXT}\nYes.\nNo.\nWhy not?\n{LONG_TEXT}"),
    ("<main><section id='search-algorithms'><h2>Searching</h2><p>Halve the list.</p></section></main>",
     "Searching\nHalve the list."),
    (f"<div>{'We use cookies to make this site better for you and ask you to agree to this before you go on.'}</div>"
     f"<main><h1>Title</h1>{LONG}</main>", f"Title\n{LONG_TEXT}"),
    (f"<nav><a href=/>Home</a></nav><p>Short.</p><p><a href=a>Read more of this</a></p>{LONG}", f"Short.\n{LONG_TEXT}"),
])
def test_short_blocks_go_with_the_text_around_them(page, text):
    assert html_text.main_text(page) == text


def test_extract_text_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, "<main>x</main>", "old"), (2, None, None)], "page_id long, html string, text string")
    assert [(r.page_id, r.text) for r in html_text.extract_text(pages).collect()] == [(1, "x"), (2, "")]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(queries.default_vocabulary())
    texts = [text for _, text in odd_documents()] + [
        "Don't, I'LL 'S", "x<|endoftext|>y", "ΟΔΟΣ Σ é ﬁ İ", "a\x1cb\x85c　d", "=" * 5000, "abc" * 3000, "日本 😀👩‍👧 ½٣"]
    rng = random.Random(4)
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x370)])) for _ in range(40))
              for _ in range(200)]
    columns = bpe.BpeColumns(spark, queries.default_vocabulary())
    rows = spark.createDataFrame([(text,) for text in texts], "text string").withColumn("ids", columns.encode(F.col("text")))
    for row in rows.withColumn("back", columns.decode(F.col("ids"))).collect():
        expected = known.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected, row.text
        assert row.back == known.decode(expected, skip_special_tokens=False)
    both = columns.encode_and_decode(rows.select("text", F.col("text").alias("own"), F.lit(1).alias("decoded"))).collect()
    assert [(r.ids, r.decoded) for r in both] == [(r.ids, r.back) for r in rows.select(
        "ids", columns.decode(F.col("ids")).alias("back")).collect()]
    assert [r.own for r in both] == texts and columns.encode_and_decode(rows.select("text").limit(0)).count() == 0


def test_unsuitable_vocabularies_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = json.load(file)
    with pytest.raises((ValueError, KeyError, TypeError)):
        bpe.BpeTokenizer(definition)


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    items = [(i, f"{prose(900 + i, 20 + i, 300)}?\n{prose(950 + i, 3, 300)}") for i in range(30)]
    items += [(90, None), (91, ""), (92, "!?")]
    texts = [(i, prose(i, 200 + 40 * i, 300)) for i in range(30)]
    leaked = [(100 + i, f"{prose(i, 150)} {items[i][1].upper()}! {prose(i + 60, 90)}") for i in range(30)]
    docs = spark.createDataFrame([*texts, *leaked, (None, items[3][1]), (7, None), (8, "")], SCHEMA)
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = {(100 + i, i) for i in range(30)} | {(None, 3)}
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench).collect()} == expected
    assert len(list(decontaminate.item_indexes(bench, slice_bytes=1000))) > 1
    found = decontaminate.find_leaks(docs, bench, slice_bytes=1000)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert decontaminate.find_leaks(docs, bench.limit(0)).count() == 0


def test_leaks_do_not_depend_on_how_the_items_are_sliced(spark):
    items = [(i, f"{prose(900 + i, 20 + i, 300)}?\n{prose(950 + i, 3, 300)}") for i in range(30)]
    texts = []
    for i, text in items:
        words = text.split()
        words[::4] = ["changed"] * len(words[::4])
        texts.append((i, f"{prose(i, 90)} {' '.join(words)} {prose(i + 60, 90)}"))
    docs, bench = spark.createDataFrame(texts, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = []
    for size in (1000, 1 << 20):
        hits = decontaminate.find_leaks(docs, bench, slice_bytes=size, overlap=0.0).collect()
        found.append({(r.doc_id, r.item_id): pytest.approx(r.score, abs=1e-5) for r in hits})
    assert len(found[0]) >= 20
    assert found[0].keys() == found[1].keys()
    assert all(found[0][pair] == found[1][pair].expected for pair in found[0])


@pytest.mark.parametrize("slice_bytes", [1000, 1 << 20])
def test_dropping_leaks_keeps_all_other_rows_whole(spark, slice_bytes):
    items = [(i, f"{prose(900 + i, 25, 300)}?\n{prose(950 + i, 3, 300)}") for i in range(20)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    clean = [(1, prose(1, 90), "a"), (1, prose(1, 90), "a"), (None, prose(2, 500), None), (3, None, "b"), (4, "", "c")]
    leaked = [(9 + i, f"{prose(i, 70)} {text}", "d") for i, text in items]
    docs = spark.createDataFrame(clean + leaked, "doc_id long, text string, item_id string")
    left = decontaminate.drop_leaks(docs, bench, slice_bytes=slice_bytes)
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, clean))
    assert decontaminate.drop_leaks(docs.limit(0), bench, slice_bytes=slice_bytes).count() == 0
    assert decontaminate.drop_leaks(docs, bench.limit(0)).count() == docs.count()


def test_leaks_equal_scoring_every_item_in_every_passage():
    items = [(i, f"{prose(900 + i, 12 + 3 * i, 60)}? {prose(950 + i, 1 + i % 4, 60)}") for i in range(25)]
    split = {i: [part.split() for part in text.split("? ")] for i, text in items}
    spread = Counter(word for question, answer in split.values() for word in {*question, *answer})
    mean = sum(len(q) + len(a) for q, a in split.values()) / len(items)
    stride = max(64, *(len(q) + len(a) for q, a in split.values()))

    def weights(words):
        norm = 1.2 * (0.25 + 0.75 * len(words) / mean)
        own = {word: math.log1p((len(items) - spread[word] + 0.5) / (spread[word] + 0.5)) * tf * 2.2 / (tf + norm)
               for word, tf in Counter(words).items()}
        return {word: weight / sum(own.values()) for word, weight in own.items()}

    def grams(words):
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    index, hits, misses = decontaminate.ItemIndex(items), 0, 0
    for seed in range(150):
        rng = random.Random(seed)
        words = [word for word in items[seed % 25][1].replace("?", "").split() if rng.random() > seed % 6 / 30]
        text = prose(seed, rng.randrange(400), 60).split() + words + prose(seed + 500, rng.randrange(200), 60).split()
        expected = {}
        for start in range(0, max(1, len(text) - stride), stride):
            passage = text[start:start + 2 * stride]
            for i, (question, answer) in split.items():
                score = sum(weight for word, weight in weights(question + answer).items() if word in passage)
                overlaps = (len(grams(question) & grams(passage)) / len(grams(question)),
                            len({*answer} & {*passage}) / len({*answer}))
                if score >= 0.5 and min(overlaps) >= 0.8:
                    expected[i] = max(expected.get(i, ()), (score, *overlaps))
        assert [(hit[0], pytest.approx(hit[1:], abs=1e-5)) for hit in index.search(" ".join(text))] == sorted(expected.items())
        hits, misses = hits + bool(expected), misses + (not expected)
    assert hits > 20 and misses > 20


def test_the_leak_index_follows_the_text_of_the_items():
    items = [(i, " ".join(f"w{i}x{j}" for j in range(20))) for i in range(1000)]
    index = decontaminate.ItemIndex(items)
    assert len(pickle.dumps(index)) < 20 * sum(len(text) for _, text in items)
    assert [hit[0] for hit in index.search(f"{prose(1, 90)} {items[700][1]} {prose(2, 90)}")] == [700]


def test_pipeline_keeps_one_clean_document_of_each_kind(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    tokens = corpus_pipeline.run(spark, sf_small)
    left = docs.join(tokens, "doc_id", "left_semi")
    assert 0 < tokens.count() == left.count() < docs.count()
    assert left.select("text").distinct().count() == left.count()
    assert decontaminate.find_leaks(left, spark.read.parquet(f"{sf_small}/benchmark.parquet")).count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, sf_small, name, stage):
    rows = [(doc_id, None if i % 3 else "en", "", text, i) for i, (doc_id, text) in enumerate(odd_documents())]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, score int")
    item = spark.read.parquet(f"{sf_small}/benchmark.parquet").where("text is not null").first().text
    leaked = (900, "en", "made", f"{prose(5, 80)} {item} {prose(6, 80)}", -1)
    docs = docs.unionByName(spark.createDataFrame([leaked], docs.schema))
    rows.append(leaked)
    columns = ("doc_id", "lang", "source") if name == "tokens" else ("doc_id", "lang", "source", "text")
    found = [tuple(row[column] for column in columns) for row in stage(spark, docs, sf_small).collect()]
    given = Counter(row[:len(columns)] for row in rows)
    assert not Counter(found) - given
    texts = Counter(re.sub(r"[\x20\x09-\x0D]+", " ", row[-1] or "") for row in found)
    if name == "exact copies":
        assert texts == Counter({re.sub(r"[\x20\x09-\x0D]+", " ", row[3] or "") for row in rows})
    elif name == "near copies":
        assert max(count for text, count in texts.items() if text.strip()) == 1
    elif name == "benchmark leaks":
        assert given - Counter(found) == Counter([leaked[:4]])
    elif name == "tokens":
        assert Counter(found) == given
    assert stage(spark, docs.limit(0), sf_small).count() == 0
