"""Stream jobs over the stored tables.

Each job watches the table's folder as a file stream, runs every available micro-batch
into an exactly-once sink below the session's checkpoint folder, and returns the sink
read back as a batch DataFrame. A fresh folder is used per call.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import access_log as access_log_ops
from rivulet.operators import kafka as kafka_ops
from rivulet.session import ship_package, work_dir
from rivulet.sources.custom import TableReplaySource, register_replay_source
from rivulet.sources.tables import read_table, table_path
from rivulet.sources.tables import stream_table as _stream_table
from rivulet.streaming import analytics, jobs
from rivulet.streaming.sinks import run_to_files

from rivulet.plans.sensors import READINGS_CTE

from rivulet.plans.events import (
    AD_CLICK_BLACKLIST_SQL, HOT_ITEMS_WINDOW_SQL, HOT_PAGES_WINDOW_SQL, _ACCESS_REQUESTS,
)
from rivulet.plans.sensors import SENSOR_WINDOW_STATS_SQL

#: Stream forms over a whole stored table (one micro-batch): exactly the windows whose end the
#: final watermark (latest event time minus the lateness) has reached.
HOT_ITEMS_STREAM_SQL = f"""
SELECT * FROM ({HOT_ITEMS_WINDOW_SQL})
WHERE window_end <= (SELECT make_timestamp((max(ts) - 1200) * 1000000) FROM user_behavior
                     WHERE lower(trim(behavior)) = 'pv')
"""

HOT_PAGES_STREAM_SQL = f"""
SELECT * FROM ({HOT_PAGES_WINDOW_SQL})
WHERE window_end <= (SELECT max(event_time) - INTERVAL 20 MINUTE
                     FROM ({_ACCESS_REQUESTS}) WHERE event_time IS NOT NULL)
"""

SENSOR_WINDOW_STATS_STREAM_SQL = f"""
WITH {READINGS_CTE}
SELECT * FROM ({SENSOR_WINDOW_STATS_SQL.replace(f"WITH {READINGS_CTE}", "")})
WHERE window_start + INTERVAL 1 MINUTE
      <= (SELECT make_timestamp((max(timestamp) - 3600000) * 1000) FROM readings)
"""

#: One alert per blacklisted user, ad and day, at the click that passed the limit.
CLICK_LIMIT_ALERTS_SQL = f"""
SELECT user_id, ad_id, day, 101::BIGINT AS clicks FROM ({AD_CLICK_BLACKLIST_SQL})
"""

READING_TABLE_LOAD_SQL = f"""
WITH {READINGS_CTE}
SELECT seq, id, timestamp, temperature, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date
FROM readings
"""

TEMPERATURE_JUMP_ALERTS_SQL = f"""
WITH {READINGS_CTE},
r AS (SELECT seq, id, timestamp, temperature,
             lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous
      FROM readings WHERE isfinite(temperature))
SELECT * FROM r WHERE abs(temperature - previous) > 10
"""

CUSTOM_SOURCE_SQL = """
SELECT 'sensor' AS label, seq, sensor_id, emitted_ms, delta FROM sensor_deltas
"""



#: Files in a micro-batch where Python holds all of a key's rows of the batch at once.
KEYED_BATCH_FILES = 8


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The stored table as a file stream, with the package available to Python workers."""
    ship_package(spark)
    return _stream_table(spark, base_dir, name, max_files)


def keyed_stream(spark: SparkSession, base_dir: str, name: str, order: str) -> DataFrame:
    """The stored table as a file stream for keyed state, which needs micro-batches in the order of ``order``.

    Spark takes files by their time of change. Where that isn't the order of their rows, all files are one
    micro-batch."""
    rows = read_table(spark, base_dir, name)
    files = rows.groupBy("_metadata.file_path").agg(
        F.min(order).alias("first"), F.max(order).alias("last"),
        F.max("_metadata.file_modification_time").alias("changed")).orderBy("first").collect()
    in_order = all(a["last"] < b["first"] and a["changed"] < b["changed"] for a, b in zip(files, files[1:]))
    return stream_table(spark, base_dir, name, KEYED_BATCH_FILES if in_order else None)


def _run(spark: SparkSession, name: str, stream: DataFrame, partition_by=()) -> DataFrame:
    work = work_dir(spark, name)
    out = os.path.join(work, "out")
    run_to_files(stream, out, os.path.join(work, "checkpoint"), partition_by)
    return spark.read.parquet(out)


def file_running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the stored lines; one running total per word occurrence, in line order. Each
    micro-batch is a JVM batch job joined with a per-word carry table."""
    lines = stream_table(spark, base_dir, "word_lines")
    return jobs.carried_word_counts(spark, lines, work_dir(spark, "file_running_word_count"))


def socket_running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The socket job's logic, fed by the stored lines streamed in line order (a socket
    cannot be replayed into a test). Live use: ``sources.socket.socket_lines`` with
    ``id_col="line_no"``."""
    lines = stream_table(spark, base_dir, "word_lines")
    return jobs.carried_word_counts(spark, lines, work_dir(spark, "socket_running_word_count"))


def running_max_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming running maximum per sensor, keeping the sensor's first timestamp."""
    lines = stream_table(spark, base_dir, "sensor_lines")
    return jobs.carried_running_max(spark, lines, work_dir(spark, "running_max_temperature"), True)


def running_max_latest_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming running maximum per sensor, carrying each reading's own timestamp."""
    lines = stream_table(spark, base_dir, "sensor_lines")
    return jobs.carried_running_max(spark, lines, work_dir(spark, "running_max_latest_time"), False)


def level_from_deltas_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stream form of the level job; equal rows to the batch form."""
    deltas = stream_table(spark, base_dir, "sensor_deltas")
    registry = read_table(spark, base_dir, "sensor_registry")
    return jobs.carried_levels(spark, deltas, registry, work_dir(spark, "level_from_deltas"))


def temperature_jump_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the readings; those over 10 degrees from the sensor's reading before them."""
    lines = stream_table(spark, base_dir, "sensor_lines")
    return jobs.carried_jumps(spark, lines, work_dir(spark, "temperature_jump_alerts"))


def running_max_keyed_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The running maximum with Python keyed state (one accumulator per sensor in the state
    store) instead of the carry table; the same rows."""
    lines = keyed_stream(spark, base_dir, "sensor_lines", "seq")
    return _run(spark, "running_max_keyed_state", jobs.running_max_readings(lines, True))


def running_word_count_keyed_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The running word count with Python keyed state; the same rows as the carry form."""
    lines = keyed_stream(spark, base_dir, "word_lines", "line_id")
    return _run(spark, "running_word_count_keyed_state", jobs.running_word_counts(lines))


def temperature_status_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream sensor lines into a status record per reading."""
    lines = stream_table(spark, base_dir, "sensor_lines")
    return _run(spark, "temperature_status_feed", jobs.status_records(lines))


def reading_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream sensor lines into a readings table partitioned by arrival date."""
    work = work_dir(spark, "reading_table_load")
    table, quarantine = os.path.join(work, "readings"), os.path.join(work, "quarantine")
    jobs.load_reading_table(stream_table(spark, base_dir, "sensor_lines"), table, quarantine,
                            os.path.join(work, "checkpoint"))
    return spark.read.parquet(table).select(*jobs.READING_TABLE_COLUMNS)


def sensor_latest_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge streamed readings into a table of each sensor's latest-arrived reading."""
    work = work_dir(spark, "sensor_latest_upsert")
    table = os.path.join(work, "table")
    jobs.upsert_latest_readings(spark, stream_table(spark, base_dir, "sensor_lines"), table,
                                os.path.join(work, "checkpoint"))
    return jobs.read_latest_readings(spark, table)


def word_count_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge word counts of newly arrived files into a totals table."""
    work = work_dir(spark, "word_count_upsert")
    table = os.path.join(work, "table")
    jobs.upsert_word_totals(spark, stream_table(spark, base_dir, "word_lines"), table,
                            os.path.join(work, "checkpoint"))
    return jobs.read_word_totals(spark, table)


def custom_source_ingest(spark: SparkSession, base_dir: str, partitions: int = 8) -> DataFrame:
    """Ingest the generator's deltas through the user-defined replay source, labelled."""
    ship_package(spark)
    register_replay_source(spark)
    stream = (spark.readStream.format(TableReplaySource.name())
              .option("path", table_path(base_dir, "sensor_deltas"))
              .option("orderColumn", "seq").option("numPartitions", str(partitions)).load())
    labelled = stream.select(F.lit("sensor").alias("label"), "seq", "sensor_id", "emitted_ms",
                             "delta")
    return _run(spark, "custom_source_ingest", labelled)


def kafka_raw_ingest(spark: SparkSession, base_dir: str, topic: str = "sensors") -> DataFrame:
    """Distinct records of a topic with their payload decoded as text, labelled."""
    return kafka_ops.topic_values(read_table(spark, base_dir, "kafka_messages"), topic, "sensor")


def kafka_sensor_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sensor records parsed into readings; bad ones are left to the quarantine."""
    return kafka_ops.sensor_readings(read_table(spark, base_dir, "kafka_messages"))


def kafka_sensor_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return kafka_ops.sensor_rejects(read_table(spark, base_dir, "kafka_messages"))


def kafka_windowed_word_count(spark: SparkSession, base_dir: str, topic: str = "words") -> DataFrame:
    """Word counts per 5-second window of broker time over distinct records of a topic."""
    return kafka_ops.windowed_word_counts(read_table(spark, base_dir, "kafka_messages"), topic)


def hot_items_window_stream(spark: SparkSession, base_dir: str,
                            lateness: str = "20 minutes") -> DataFrame:
    """Top three items per sliding hour from the clickstream read as a stream; a window is
    ranked once the watermark (``lateness`` behind the latest view) passes its end."""
    work = work_dir(spark, "hot_items_window_stream")
    out = os.path.join(work, "out")
    counts = analytics.hot_items_stream(stream_table(spark, base_dir, "user_behavior"), lateness)
    analytics.rank_closed_windows(spark, counts, "item_id", 3, out,
                                  os.path.join(work, "checkpoint"), "views")
    return analytics.read_batches(spark, out)


def hot_pages_window_stream(spark: SparkSession, base_dir: str,
                            lateness: str = "20 minutes") -> DataFrame:
    """Top five pages per sliding ten minutes from the web log read as a stream."""
    work = work_dir(spark, "hot_pages_window_stream")
    out = os.path.join(work, "out")
    reqs = access_log_ops.requests(stream_table(spark, base_dir, "access_log"))
    analytics.rank_closed_windows(spark, analytics.hot_pages_stream(reqs, lateness), "page", 5,
                                  out, os.path.join(work, "checkpoint"), "views")
    return analytics.read_batches(spark, out)


def ad_click_limit_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """An alert for each user-ad pair passing 100 clicks in a UTC day, from the click stream,
    with the JVM carry table of per-pair counts (expired after two days)."""
    clicks = stream_table(spark, base_dir, "ad_clicks")
    return analytics.click_limit_alerts_carried(spark, clicks, work_dir(spark, "ad_click_limit_alerts"))


def ad_click_limit_alerts_keyed_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The click-limit alerts with Python keyed state and event-time timeouts: an alert row
    when a pair passes the limit and a total row when its day closes."""
    clicks = stream_table(spark, base_dir, "ad_clicks")
    return _run(spark, "ad_click_limit_alerts_keyed_state", analytics.click_limit_alerts(clicks))


def order_pay_timeout_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order payment status decided in event time, timeouts included, from the order stream."""
    events = stream_table(spark, base_dir, "order_events")
    return _run(spark, "order_pay_timeout_stream", analytics.pay_timeout_stream(events))


def order_receipt_match_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and receipts joined as two streams, with unmatched rows of both sides."""
    events = stream_table(spark, base_dir, "order_events")
    receipts = stream_table(spark, base_dir, "receipts")
    return _run(spark, "order_receipt_match_stream",
                analytics.receipt_match_stream(events, receipts), partition_by=("status",))


def login_fail_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login-failure alerts from the login stream, waiting out rows up to 10 s out of order."""
    events = stream_table(spark, base_dir, "login_events")
    return _run(spark, "login_fail_alerts_stream", analytics.login_alert_stream(events))


def stream_rolling_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user reduce on the sensor stream, one accumulator per reading, with keyed state."""
    from rivulet.operators import readings as reading_ops
    from rivulet.plans.custom import max_keep_latest
    from rivulet.streaming.keyed_state import ordered_fold

    rd = reading_ops.readings(keyed_stream(spark, base_dir, "sensor_lines", "seq"))
    folded = ordered_fold(rd, "id", ["seq"], max_keep_latest,
                          "seq bigint, id string, timestamp bigint, temperature double")
    return _run(spark, "stream_rolling_reduce", folded)


def stream_fan_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stream read of the sensor lines delivered to three folders (lengths, fields,
    prefixed lines), read back as one labelled frame ``label, seq, pos, record``."""
    work = work_dir(spark, "stream_fan_out")
    out = os.path.join(work, "out")
    jobs.fan_out_lines(stream_table(spark, base_dir, "sensor_lines"), out,
                       os.path.join(work, "checkpoint"))
    lengths = spark.read.parquet(os.path.join(out, "map")).select(
        F.lit("map").alias("label"), "seq", F.lit(0).alias("pos"),
        F.col("length").cast("string").alias("record"))
    fields = spark.read.parquet(os.path.join(out, "flatMap")).select(
        F.lit("flatMap").alias("label"), "seq", "pos", F.col("field").alias("record"))
    kept = spark.read.parquet(os.path.join(out, "filter")).select(
        F.lit("filter").alias("label"), "seq", F.lit(0).alias("pos"), F.col("value").alias("record"))
    return lengths.unionByName(fields).unionByName(kept)


def stream_tumbling_count(spark: SparkSession, base_dir: str, delay: str = "1 minute") -> DataFrame:
    """Windowed word counts of the words topic read as a stream: each 5-second window is
    emitted once, when the watermark (``delay`` behind the latest broker time) passes it."""
    records = stream_table(spark, base_dir, "kafka_messages")
    return _run(spark, "stream_tumbling_count",
                kafka_ops.windowed_word_counts(records, "words", redelivery_delay=delay))


def late_access_lines_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late web log lines written to a side output as the log streams in."""
    reqs = access_log_ops.requests(stream_table(spark, base_dir, "access_log"))
    return analytics.late_lines_carried(spark, reqs, work_dir(spark, "late_access_lines_stream"))


def out_of_order_readings_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that arrive behind a later-stamped reading of the same sensor, on the stream."""
    from rivulet.operators import readings as reading_ops

    rd = reading_ops.readings(stream_table(spark, base_dir, "sensor_lines"))
    return analytics.out_of_order_carried(spark, rd, work_dir(spark, "out_of_order_readings_stream"))


def sensor_window_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor one-minute statistics of reading time on the stream, each window once closed."""
    from rivulet.operators import readings as reading_ops

    rd = reading_ops.readings(stream_table(spark, base_dir, "sensor_lines"))
    return _run(spark, "sensor_window_stats_stream", analytics.sensor_window_stats_stream(rd))


def unique_visitors_hourly_approx_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketched distinct viewers per hour on the clickstream stream, each hour once closed."""
    events = stream_table(spark, base_dir, "user_behavior")
    return _run(spark, "unique_visitors_hourly_approx_stream",
                analytics.hourly_visitors_approx_stream(events))
