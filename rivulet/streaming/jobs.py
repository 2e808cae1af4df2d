"""Stream jobs: each takes a streaming DataFrame of raw input and a sink, runs every
available micro-batch, and leaves exactly-once output behind.

They also accept batch DataFrames where noted, since the stateless parts are the same
functions as in batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.time import utc_date
from rivulet.operators import readings as reading_ops
from rivulet.operators import routing, sensors, words
from rivulet.streaming import keyed_state
from rivulet.streaming.sinks import (
    fan_out_batches, merge_batch, read_part, run_for_each_batch, run_to_files,
)

READING_TABLE_COLUMNS = ("seq", "id", "timestamp", "temperature", "arrival_date")
WORD_TOTALS_SCHEMA = "word string, cnt bigint"
MERGED_FILES_SCHEMA = "file_path string"
LATEST_READING_SCHEMA = "id string, seq bigint, timestamp bigint, temperature double"


def running_word_counts(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Streaming running word count: ``line_id, pos, word, cnt`` for every token."""
    tokens = words.tokenize_space(lines, id_col)
    return keyed_state.running_count(tokens, "word", (id_col, "pos"))


def running_max_readings(lines: DataFrame, keep_first_time: bool = True) -> DataFrame:
    """Streaming running maximum temperature per sensor, one row per well-formed line."""
    return keyed_state.running_max(reading_ops.readings(lines), "id", "seq", keep_first_time)


def running_levels(deltas: DataFrame, registry: DataFrame) -> DataFrame:
    """Streaming levels: registered base plus the sensor's deltas so far. The registry is a
    static table joined to the stream before the stateful step."""
    bases = registry.select(F.col("sensor_id").alias("_rk"), "base_temp")
    joined = deltas.join(bases, deltas["sensor_id"] == bases["_rk"], "left").drop("_rk")
    return keyed_state.running_level(joined, "sensor_id", "seq")


def status_records(lines: DataFrame) -> DataFrame:
    """Per reading: id with temperature and 'high temperature', or id and 'low temperature'."""
    return routing.status_feed(reading_ops.readings(lines))


def load_reading_table(lines: DataFrame, table_dir: str, quarantine_dir: str,
                       checkpoint_dir: str, timeout_s: float | None = None) -> None:
    """Parse streamed sensor lines into a readings table partitioned by ``arrival_date``
    (UTC date of ``arrived_at``), and malformed lines with their reason into a quarantine.

    Both are file sinks with their own checkpoints, so each row lands once across restarts.
    """
    parsed = reading_ops.parse_lines(lines)
    good = (parsed.filter(F.col("reason").isNull())
            .select("seq", "id", "timestamp", "temperature",
                    utc_date(F.col("arrived_at")).alias("arrival_date")))
    bad = parsed.filter(F.col("reason").isNotNull()).select(
        "seq", F.col("value").alias("text"), "reason", "arrived_at")
    run_to_files(good, table_dir, os.path.join(checkpoint_dir, "table"),
                 partition_by=("arrival_date",), timeout_s=timeout_s)
    run_to_files(bad, quarantine_dir, os.path.join(checkpoint_dir, "quarantine"),
                 timeout_s=timeout_s)


def upsert_latest_readings(spark: SparkSession, lines: DataFrame, table_dir: str,
                           checkpoint_dir: str, timeout_s: float | None = None) -> None:
    """Keep ``table_dir`` holding each sensor's latest-arrived reading (largest seq).

    Every micro-batch adds one row per id that it holds; a row is never replaced by an
    earlier-arrived one.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = sensors.latest_per_key(reading_ops.readings(batch))
        merge_batch(spark, table_dir, {"latest": LATEST_READING_SCHEMA}, batch_id,
                    lambda current: {"latest": latest}, {"latest": sensors.latest_per_key})

    run_for_each_batch(lines, handle, checkpoint_dir, timeout_s)


def read_latest_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    return sensors.latest_per_key(read_part(spark, table_dir, "latest", LATEST_READING_SCHEMA))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(F.sum("cnt").alias("cnt"))


def upsert_word_totals(spark: SparkSession, lines: DataFrame, table_dir: str,
                       checkpoint_dir: str, timeout_s: float | None = None) -> None:
    """Merge word counts of newly arrived files into a totals table.

    ``lines`` has ``file_path`` and ``value``. Files already recorded in the table's list of
    merged files are skipped, so merging a file again changes nothing; the new counts and the
    new files are written together as one version.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        def merge(current):
            fresh = batch.select("file_path", "value").join(current["files"], "file_path", "left_anti")
            return {"totals": words.word_count(fresh), "files": fresh.select("file_path").distinct()}

        merge_batch(spark, table_dir, {"totals": WORD_TOTALS_SCHEMA, "files": MERGED_FILES_SCHEMA},
                    batch_id, merge, {"totals": _summed, "files": DataFrame.distinct})

    run_for_each_batch(lines, handle, checkpoint_dir, timeout_s)


def read_word_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return _summed(read_part(spark, table_dir, "totals", WORD_TOTALS_SCHEMA))


def fan_out_lines(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                  prefix: str = reading_ops.DEFAULT_PREFIX, timeout_s: float | None = None) -> None:
    """Stream sensor lines once into three outputs: ``map`` (line lengths), ``flatMap``
    (comma fields) and ``filter`` (lines starting with ``prefix``), each in its own folder."""
    fan_out_batches(lines, {
        "map": lambda b: reading_ops.line_lengths(b),
        "flatMap": lambda b: reading_ops.explode_fields(b),
        "filter": lambda b: reading_ops.filter_prefix(b, prefix),
    }, out_dir, checkpoint_dir, timeout_s)


def running_word_counts_from_files(spark: SparkSession, folder: str, output_dir: str,
                                   checkpoint_dir: str, timeout_s: float | None = None) -> None:
    """Running word count over text files arriving in ``folder``: lines are numbered per
    file, ordered by (file, line) inside a micro-batch and by arrival across batches."""
    from rivulet.sources.text import stream_text_lines

    lines = stream_text_lines(spark, folder)
    tokens = lines.select("file_path", "line_no", "value").select(
        "file_path", "line_no", F.posexplode(words.space_tokens_col("value")).alias("pos", "word"))
    counted = keyed_state.running_count(tokens, "word", ("file_path", "line_no", "pos"))
    run_to_files(counted, output_dir, checkpoint_dir, timeout_s=timeout_s)


def carried_word_counts(spark: SparkSession, lines: DataFrame, work: str, id_col: str = "line_id",
                        chunk_lines: int = words.DEFAULT_CHUNK_LINES,
                        timeout_s: float | None = None) -> DataFrame:
    """Running word count on a stream with the per-word carry table (no Python):
    ``line_id, pos, word, cnt`` for every token."""
    from rivulet.operators.prefix import span_chunk
    from rivulet.streaming import carry

    tokens = words.tokenize_space(lines, id_col)
    out = carry.run_running(spark, tokens, ["word"], [id_col, "pos"],
                            span_chunk(id_col, chunk_lines), {"_cnt": ("count", F.lit(1))},
                            [id_col, "pos", "word", F.col("_cnt").alias("cnt")], work, timeout_s)
    return carry.read_output(spark, out)


def carried_running_max(spark: SparkSession, lines: DataFrame, work: str,
                        keep_first_time: bool = True, span: int = sensors.DEFAULT_SEQ_SPAN,
                        timeout_s: float | None = None) -> DataFrame:
    """Running maximum temperature per sensor on a stream with the per-sensor carry table:
    one row per well-formed line, with the first or the reading's own timestamp."""
    from rivulet.operators.prefix import span_chunk
    from rivulet.streaming import carry

    aggs = {"_max": ("max", F.col("temperature"))}
    if keep_first_time:
        aggs["_first_ts"] = ("first", F.col("timestamp"))
    stamp = F.col("_first_ts") if keep_first_time else F.col("timestamp")
    out = carry.run_running(spark, reading_ops.readings(lines), ["id"], ["seq"],
                            span_chunk("seq", span), aggs,
                            ["seq", "id", stamp.alias("timestamp"), F.col("_max").alias("temperature")],
                            work, timeout_s)
    return carry.read_output(spark, out)


def carried_jumps(spark: SparkSession, lines: DataFrame, work: str, degrees: float = 10.0,
                  span: int = sensors.DEFAULT_SEQ_SPAN, timeout_s: float | None = None) -> DataFrame:
    """Readings on a stream that differ by more than ``degrees`` from the sensor's reading before:
    ``seq, id, timestamp, temperature, previous``. Readings that are no finite number are passed
    over. The carry table holds each sensor's latest temperature."""
    from rivulet.operators.prefix import ROWS_BEFORE, span_chunk
    from rivulet.streaming import carry

    out = carry.run_running(spark, sensors.finite(reading_ops.readings(lines)), ["id"], ["seq"],
                            span_chunk("seq", span), {"previous": ("last", F.col("temperature"))},
                            ["seq", "id", "timestamp", "temperature", "previous"], work, timeout_s,
                            keep=F.abs(F.col("temperature") - F.col("previous")) > degrees,
                            frame=ROWS_BEFORE)
    return carry.read_output(spark, out)


def carried_levels(spark: SparkSession, deltas: DataFrame, registry: DataFrame, work: str,
                   span: int = sensors.DEFAULT_SEQ_SPAN, timeout_s: float | None = None) -> DataFrame:
    """Levels on a stream of deltas with the per-sensor carry table: base plus deltas so far."""
    from rivulet.operators.prefix import span_chunk
    from rivulet.streaming import carry

    bases = registry.select(F.col("sensor_id").alias("_rk"), "base_temp")
    joined = deltas.join(bases, deltas["sensor_id"] == bases["_rk"], "left").drop("_rk")
    out = carry.run_running(spark, joined, ["sensor_id"], ["seq"], span_chunk("seq", span),
                            {"_sum": ("sum", F.col("delta"))},
                            ["seq", "sensor_id", "emitted_ms",
                             (F.col("base_temp") + F.col("_sum")).alias("level")], work, timeout_s)
    return carry.read_output(spark, out)


def ingest_kafka_values(records: DataFrame, topic: str, label: str, out_dir: str,
                        checkpoint_dir: str, redelivery_delay: str = "10 minutes",
                        timeout_s: float | None = None) -> None:
    """Write every distinct record of ``topic`` as ``label, kpartition, koffset, value`` to
    a file sink; offsets resume from the checkpoint after a stop."""
    from rivulet.operators import kafka as kafka_ops

    run_to_files(kafka_ops.topic_values(records, topic, label, redelivery_delay), out_dir,
                 checkpoint_dir, timeout_s=timeout_s)


def ingest_kafka_readings(records: DataFrame, table_dir: str, quarantine_dir: str,
                          checkpoint_dir: str, topic: str = "sensors",
                          redelivery_delay: str = "10 minutes",
                          timeout_s: float | None = None) -> None:
    """Parse distinct sensor records into readings (``kpartition, koffset, id, timestamp,
    temperature``) and quarantine bad ones with partition, offset and reason."""
    from rivulet.operators import kafka as kafka_ops

    parsed = kafka_ops.parse_sensor_records(records, topic, redelivery_delay)
    good = parsed.filter(F.col("reason").isNull()).drop("reason")
    bad = parsed.filter(F.col("reason").isNotNull()).select("kpartition", "koffset", "reason")
    run_to_files(good, table_dir, os.path.join(checkpoint_dir, "readings"), timeout_s=timeout_s)
    run_to_files(bad, quarantine_dir, os.path.join(checkpoint_dir, "quarantine"),
                 timeout_s=timeout_s)


def upsert_word_totals_from_files(spark: SparkSession, folder: str, table_dir: str,
                                  checkpoint_dir: str, timeout_s: float | None = None) -> None:
    """Merge word counts of the text files that arrived in ``folder`` since the last run into
    the totals table. The file stream lists only files it has not processed; files already
    recorded in the table are skipped as well, so a rerun adds nothing."""
    from rivulet.sources.text import stream_text_lines

    upsert_word_totals(spark, stream_text_lines(spark, folder), table_dir, checkpoint_dir,
                       timeout_s)
