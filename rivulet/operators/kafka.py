"""Decoding Kafka records: redelivery removal, UTF-8 text, and sensor-line parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators import readings as reading_ops
from rivulet.operators import words

RECORD_KEY = ("topic", "kpartition", "koffset")


def decoded_text(payload: str = "payload"):
    """UTF-8 text of a binary payload; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(F.col(payload).cast("string"))


def distinct_records(records: DataFrame, redelivery_delay: str | None = None,
                     columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``(topic, kpartition, koffset)``.

    A redelivered record is an exact copy of the first delivery, so in batch a ``distinct``
    over the key and the needed ``columns`` (all columns when None) removes it; unlike keeping the first payload per key, it plans as a hash
    aggregate. On a stream, state is bounded by a watermark on ``broker_ts``: a copy
    redelivered within ``redelivery_delay`` is dropped by key.
    """
    if records.isStreaming:
        return (records.withWatermark("broker_ts", redelivery_delay or "10 minutes")
                .dropDuplicatesWithinWatermark(list(RECORD_KEY)))
    if columns is not None:
        records = records.select(*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY])
    return records.distinct()


def topic_values(records: DataFrame, topic: str, label: str,
                 redelivery_delay: str | None = None) -> DataFrame:
    """``label, kpartition, koffset, value`` for each distinct record of ``topic``."""
    rec = distinct_records(records.filter(F.col("topic") == topic), redelivery_delay,
                           ("payload",))
    return rec.select(F.lit(label).alias("label"), "kpartition", "koffset",
                      decoded_text().alias("value"))


def parse_sensor_records(records: DataFrame, topic: str = "sensors",
                         redelivery_delay: str | None = None) -> DataFrame:
    """Distinct records of ``topic`` parsed as sensor lines:
    ``kpartition, koffset, id, timestamp, temperature, reason`` (reason null when good)."""
    rec = distinct_records(records.filter(F.col("topic") == topic), redelivery_delay,
                           ("payload",))
    texts = rec.select("kpartition", "koffset", decoded_text().alias("value"))
    parsed = reading_ops.parse_lines(texts)
    reason = F.when(F.col("value").isNull(), F.lit("null payload")).otherwise(F.col("reason"))
    return parsed.select("kpartition", "koffset", "id", "timestamp", "temperature",
                         reason.alias("reason"))


def sensor_readings(records: DataFrame, topic: str = "sensors") -> DataFrame:
    parsed = parse_sensor_records(records, topic)
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def sensor_rejects(records: DataFrame, topic: str = "sensors") -> DataFrame:
    """Bad records with partition, offset and reason."""
    parsed = parse_sensor_records(records, topic)
    return parsed.filter(F.col("reason").isNotNull()).select("kpartition", "koffset", "reason")


def windowed_word_counts(records: DataFrame, topic: str = "words", window: str = "5 seconds",
                         redelivery_delay: str | None = None) -> DataFrame:
    """Whitespace-token counts per word and tumbling window of ``broker_ts``:
    ``window_start, window_end, word, cnt``.

    On a stream, the watermark set for redelivery removal (``redelivery_delay`` behind the
    latest broker time) also closes windows: each window is emitted once, in append mode,
    when the watermark passes its end.
    """
    rec = distinct_records(records.filter(F.col("topic") == topic), redelivery_delay,
                           ("payload", "broker_ts"))
    tokens = rec.select("broker_ts", F.explode(words.whitespace_tokens_col(decoded_text()))
                        .alias("word"))
    return words.windowed_word_count(tokens, "broker_ts", window)
