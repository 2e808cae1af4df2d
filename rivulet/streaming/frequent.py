"""Frequent words of an endless stream in memory of fixed size.

The state is a table of at most ``1 / error`` words with counts. Each micro-batch is counted exactly, added, and
cut back to that size: the count of the first word that has no room is taken off all others, and words left without
a count go. An estimate is then never too high, and too low by at most ``error`` times the number of words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import words
from rivulet.streaming.sinks import merge_batch, read_part, run_for_each_batch

COUNTS_SCHEMA = "word string, cnt bigint"
TOTAL_SCHEMA = "words bigint"


def _cut_back(counts: DataFrame, room: int) -> DataFrame:
    beyond = counts.orderBy(F.desc("cnt")).offset(room).limit(1).first()
    if beyond is None:
        return counts
    return counts.select("word", (F.col("cnt") - beyond["cnt"]).alias("cnt")).where("cnt > 0")


def track_frequent_words(spark: SparkSession, lines: DataFrame, table_dir: str, checkpoint_dir: str,
                         error: float = 0.0001, timeout_s: float | None = None) -> None:
    """Bring the word counts in ``table_dir`` up to date with all lines that have arrived."""
    room = round(1 / error)

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = words.count_words(words.tokenize_whitespace(batch))
        found.persist()
        try:
            def merge(current):
                added = found.agg(F.coalesce(F.sum("cnt"), F.lit(0)).alias("words"))
                both = current["counts"].union(found).groupBy("word").agg(F.sum("cnt").alias("cnt"))
                return {"counts": _cut_back(both, room),
                        "total": current["total"].union(added).agg(F.sum("words").alias("words"))}

            merge_batch(spark, table_dir, {"counts": COUNTS_SCHEMA, "total": TOTAL_SCHEMA}, batch_id, merge)
        finally:
            found.unpersist()

    run_for_each_batch(lines, handle, checkpoint_dir, timeout_s)


def frequent_words(spark: SparkSession, table_dir: str, share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """``word, cnt_est``: every word that makes up more than ``share`` of the stream so far.

    None that makes up less than ``share - error`` is among them.
    """
    total = read_part(spark, table_dir, "total", TOTAL_SCHEMA).agg(F.sum("words")).first()[0] or 0
    counts = read_part(spark, table_dir, "counts", COUNTS_SCHEMA)
    return counts.where(F.col("cnt") >= (share - error) * total).select("word", F.col("cnt").alias("cnt_est"))
