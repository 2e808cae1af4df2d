"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, with one row for each distinct text
ever seen. A batch of documents is reduced to one row per digest, anti-joined with the index by
sort-merge (the index side needs no shuffle), and what is new is appended. Cost per batch follows
the batch plus one scan of 40 bytes per known text, however long the texts were.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import one_space, stored


def bucket_count(docs: DataFrame, rows_each: int = 2_000_000, least: int = 16) -> int:
    """Buckets for an index that starts with ``docs``: one for so many rows, so that tasks stay small."""
    return max(least, docs.count() // rows_each + 1)


def text_digest(text: Column) -> Column:
    """SHA-256, as 32 bytes, of the text with each run of white space as one space."""
    return F.unhex(F.sha2(one_space(text).cast("binary"), 256))


class DigestIndex:
    """The digests below ``path``, with the document that first had each.

    ``buckets`` is fixed when an index is first made; open it with the same number later.
    :func:`bucket_count` gives one that suits a table.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, batch STRING)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
            LOCATION '{path}'""")

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def append_unseen(self, first: DataFrame, batch: str) -> None:
        """Add the rows ``(digest, keep_id)`` whose digest the index lacks."""
        unseen = first.hint("merge").join(self.entries(), "digest", "left_anti")
        (unseen.select("digest", "keep_id", F.lit(batch).alias("batch"))
         .repartition(self.buckets, "digest").write.insertInto(self.table))


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Decide for every row of ``docs`` (``doc_id``, ``text``) whether it stays; grow the index.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row. Texts are
    equal when they are identical with each run of white space as one space. Of equal texts in a
    batch the smallest ``doc_id`` stays, unless an earlier batch had the text: then none stays
    and ``keep_id`` names that earlier document. ``group_size`` counts the batch's equal rows.

    A null text counts as empty, and empty texts equal each other. A null ``doc_id`` comes after
    all others. Of rows that repeat both id and text, exactly one stays. An empty table gives an
    empty result. Other columns are ignored. Running a batch again under its name gives the same
    answer, so a job that broke off after the append can simply be repeated.
    """
    rows = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
                  .withColumn("row", F.monotonically_increasing_id()), "digests")
    groups = rows.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"),
        F.count("*").alias("group_size"))
    groups = stored(groups.select("digest", F.col("first.doc_id").alias("keep_id"),
                                  F.col("first.row").alias("first_row"), "group_size"), "digest-groups")
    index.append_unseen(groups.select("digest", "keep_id"), batch)
    known = stored(groups.drop("keep_id").hint("merge").join(index.entries(), "digest"), "digest-known")
    return rows.join(known, "digest").select(
        "doc_id", "keep_id", "group_size",
        ((F.col("batch") == batch) & (F.col("row") == F.col("first_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def batches_by_id(docs: DataFrame) -> dict[str, DataFrame]:
    """``docs`` in two batches, smaller ids first and null ids last, for an index to take in turn."""
    middle = docs.agg(F.min("doc_id").cast("double") / 2 + F.max("doc_id").cast("double") / 2).first()[0]
    early = F.coalesce(F.col("doc_id").cast("double") <= F.lit(middle).cast("double"), F.lit(False))
    return {"early": docs.where(early), "late": docs.where(~early)}


def deduplicate_in_turn(batches: dict[str, DataFrame], index: DigestIndex) -> DataFrame:
    """:func:`deduplicate` for one batch after the other; ``group_size`` counts equal rows of all."""
    parts = [deduplicate(docs, index, name).withColumn("batch", F.lit(name)) for name, docs in batches.items()]
    found = stored(reduce(DataFrame.unionByName, parts), "digest-batches")
    sizes = (found.groupBy("text_sha256", "batch").agg(F.max("group_size").alias("size"))
             .groupBy("text_sha256").agg(F.sum("size").alias("group_size")))
    return found.drop("group_size", "batch").join(sizes, "text_sha256").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def keep_first(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """The rows of ``docs`` that :func:`deduplicate` keeps, with all their columns.

    Rows repeating id and text may differ in other columns; one of them is taken.
    """
    def row_key(digest: Column) -> list[Column]:
        return [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_dedup_id"),
                digest.alias("_dedup_digest")]

    winners = deduplicate(docs, index, batch).where("kept").select(*row_key(F.unhex("text_sha256")))
    return (docs.select("*", *row_key(text_digest(F.col("text"))))
            .join(winners, ["_dedup_id", "_dedup_digest"], "left_semi")
            .dropDuplicates(["_dedup_id", "_dedup_digest"]).drop("_dedup_id", "_dedup_digest"))
