"""The text operators over the stored tables, each a function of ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (
    bpe,
    decontaminate,
    exact_dedup,
    hard_negatives,
    html_text,
    language,
    line_labels,
    near_copies,
    passages,
    quality,
    resampling,
    sharding,
    toxicity,
)
from rivulet.llm.common import held_out, stored
from rivulet.session import ship_package, work_dir
from rivulet.sources.tables import read_table

SHARDS = 16


def default_vocabulary() -> str:
    """The word vocabulary in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its words counted, those in repeated 20-word windows removed."""
    ship_package(spark)
    kept = passages.remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from labels outside the held-out fifth."""
    ship_package(spark)
    docs, fold = read_table(spark, base_dir, "documents"), held_out(F.col("doc_id"), 5, 0)
    model = toxicity.fit_toxicity(docs, read_table(spark, base_dir, "labels").where(~fold))
    return model.score(docs).select("doc_id", fold.alias("held_out"), "score",
                                    (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_ids(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as token counts and digests.

    ``vocabulary`` is a tokenizer file, by default :func:`default_vocabulary`.
    """
    ship_package(spark)
    columns = bpe.BpeColumns(spark, vocabulary or default_vocabulary())
    found = columns.encode_and_decode(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its score and overlaps."""
    ship_package(spark)
    return decontaminate.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    ship_package(spark)
    found = html_text.extract_text(read_table(spark, base_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, learnt from the languages outside the held-out quarter."""
    ship_package(spark)
    docs, fold = read_table(spark, base_dir, "documents"), held_out(F.col("doc_id"), 4, 2)
    profiles = language.fit_profiles(docs.where(~fold))
    return (docs.select("doc_id", fold.alias("held_out"), language.identify(F.col("text"), profiles).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def near_copy_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the class of near-copies it belongs to."""
    ship_package(spark)
    return near_copies.near_copy_classes(read_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality, learnt from labels outside the held-out third."""
    ship_package(spark)
    fold = held_out(F.col("doc_id"), 3, 1)
    labels = read_table(spark, base_dir, "labels").where(~fold).select("doc_id", "quality")
    docs = read_table(spark, base_dir, "documents")
    described = stored(docs.select("doc_id", quality.text_statistics("text").alias("statistics")), "statistics")
    model = quality.fit_quality(described.join(labels, "doc_id"))
    return (described.select("doc_id", fold.alias("held_out"), model.score(F.col("statistics")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts; a first batch fills the digest index for a second."""
    docs = read_table(spark, base_dir, "documents")
    index = exact_dedup.DigestIndex(spark, work_dir(spark, "digest-index"), exact_dedup.bucket_count(docs))
    return exact_dedup.deduplicate_in_turn(exact_dedup.batches_by_id(docs), index)


def shuffled_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in random order in 16 shards of equal row counts, as written."""
    docs = read_table(spark, base_dir, "documents")
    row_key = [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
    return sharding.shard_manifest(docs, SHARDS, row_key)


def target_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts; the twentieth drawn by it has ranks."""
    ship_package(spark)
    return resampling.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def hard_negative_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for each positive of every hundredth vector.

    Every seventh row first takes the next label, so that some near vectors have another label.
    """
    ship_package(spark)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"), label.alias("label"))
    return hard_negatives.mine(rows, F.col("vec_id") % 100 == 0)


def content_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's counts for plain rules, its share of content lines, and whether it stays."""
    ship_package(spark)
    found = line_labels.judge_lines(spark, F.col("text")).alias("found")
    return read_table(spark, base_dir, "documents").select("doc_id", found).select("doc_id", "found.*")
