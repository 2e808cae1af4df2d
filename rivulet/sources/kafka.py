"""Kafka topics as streams of records.

``kafka_stream`` builds the Structured Streaming reader (it needs the
``spark-sql-kafka`` package on the classpath); ``as_records`` renames Spark's Kafka columns
to the record shape the rest of the library uses:

``topic, kpartition, koffset, msg_key, payload, broker_ts, ts_type``

so the same decode and parse steps run on live topics and on stored message tables.
Offsets are tracked in the query's checkpoint: a restarted query resumes after the last
committed micro-batch. A consumer group id names the consumer on the broker but does not
decide the resume point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ("topic", "kpartition", "koffset", "msg_key", "payload", "broker_ts", "ts_type")


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 group_id: str | None = None, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic``; ``bootstrap_servers`` is a comma-separated host:port list."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers.replace(";", ","))
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return as_records(reader.load())


def as_records(kafka_df: DataFrame) -> DataFrame:
    """Spark's Kafka source columns renamed to the record shape."""
    return kafka_df.select(
        F.col("topic"), F.col("partition").alias("kpartition"), F.col("offset").alias("koffset"),
        F.col("key").alias("msg_key"), F.col("value").alias("payload"),
        F.col("timestamp").alias("broker_ts"), F.col("timestampType").alias("ts_type"))
