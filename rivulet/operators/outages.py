"""Silent sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def silences(readings: DataFrame, lines: DataFrame, registry: DataFrame, seconds: int = 3600) -> DataFrame:
    """``sensor_id, site, silent_from, silent_to`` where over ``seconds`` pass between two readings.

    The last silence is open (null ``silent_to``) if the latest of all ``lines`` came that much
    later; a sensor without readings has one row with both times null. Readings in one span of that
    length have no silence between them, so only each span's first and last are ordered.
    """
    micros = F.unix_micros("arrived_at")
    spans = readings.groupBy(F.col("id").alias("sensor_id"), F.floor(micros / (seconds * 1_000_000)).alias("span")).agg(
        F.min("arrived_at").alias("first"), F.max("arrived_at").alias("silent_from"))
    end = lines.agg(F.max("arrived_at")).scalar()
    following = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("span"))
    length = F.unix_micros(F.coalesce("silent_to", end)) - F.unix_micros("silent_from")
    heard = spans.withColumn("silent_to", following).withColumn("silent", length > seconds * 1_000_000)
    return (registry.select("sensor_id", "site").join(heard, "sensor_id", "left")
            .where("silent is null or silent").select("sensor_id", "site", "silent_from", "silent_to"))
