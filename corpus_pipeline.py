"""From raw documents to a tokenized training corpus.

``STAGES`` names the steps in order. Each takes ``(spark, docs, base_dir)`` and returns the
documents it keeps, which are written and read again before the next step. The last returns tokens.

Null texts count as empty, and ids may be null or repeat. An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import bpe, decontaminate, exact_dedup, near_copies, quality, queries
from rivulet.llm.common import held_out, stored
from rivulet.session import ship_package, work_dir
from rivulet.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents more likely good than not, by a model learnt from two thirds of the labels."""
    ship_package(spark)
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id"), 3, 1))
    described = docs.select("doc_id", quality.text_statistics("text").alias("statistics"))
    examples = stored(described, "statistics").join(labels.select("doc_id", "quality"), "doc_id")
    model = quality.fit_quality(examples)
    return docs.where(model.score(quality.text_statistics("text")) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text."""
    index = exact_dedup.DigestIndex(spark, work_dir(spark, "digest-index"), exact_dedup.bucket_count(docs))
    early, late = (exact_dedup.keep_first(part, index, name) for name, part in exact_dedup.batches_by_id(docs).items())
    return early.unionByName(late)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each class of near-copies."""
    ship_package(spark)
    return near_copies.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    ship_package(spark)
    return decontaminate.drop_leaks(docs, read_table(spark, base_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document's token ids, their number, and the text they decode to."""
    ship_package(spark)
    columns = bpe.BpeColumns(spark, queries.default_vocabulary())
    found = columns.encode_and_decode(docs.select("doc_id", "lang", "source", "text"))
    return found.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), "corpus-" + name.replace(" ", "-"))
    return docs
