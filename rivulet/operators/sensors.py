"""Per-sensor analytics on parsed readings (``seq, id, timestamp, temperature``).

The running aggregates use the chunked prefix scan of ``rivulet.operators.prefix``: a
sensor that sends a third of all readings is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.prefix import ROWS_BEFORE, ROWS_UPTO, chunked_running, span_chunk

#: Arrival positions (seq values) per chunk of a running aggregate: a hot sensor is cut into
#: one unit of work per chunk, and its carry window has one row per chunk.
DEFAULT_SEQ_SPAN = 1 << 20


def finite(readings: DataFrame) -> DataFrame:
    """Readings whose temperature is neither NaN nor infinite."""
    return readings.filter(F.abs("temperature") < float("inf"))  # NaN is larger than infinity


def running_max_first_time(readings: DataFrame, key: str = "id", order: str = "seq",
                           span: int = DEFAULT_SEQ_SPAN) -> DataFrame:
    """One row per reading: ``order, key, timestamp, temperature`` where temperature is the
    key's maximum so far (NaN counts as largest) and timestamp is the key's first one."""
    out = chunked_running(readings, [key], [order], span_chunk(order, span), {
        "_max": ("max", F.col("temperature")),
        "_first_ts": ("first", F.col("timestamp")),
    }, ROWS_UPTO)
    return out.select(order, key, F.col("_first_ts").alias("timestamp"),
                      F.col("_max").alias("temperature"))


def running_max_latest_time(readings: DataFrame, key: str = "id", order: str = "seq",
                            span: int = DEFAULT_SEQ_SPAN) -> DataFrame:
    """One row per reading with its own timestamp and the key's maximum temperature so far."""
    out = chunked_running(readings, [key], [order], span_chunk(order, span),
                          {"_max": ("max", F.col("temperature"))}, ROWS_UPTO)
    return out.select(order, key, "timestamp", F.col("_max").alias("temperature"))


def level_from_deltas(deltas: DataFrame, registry: DataFrame, key: str = "sensor_id",
                      order: str = "seq", span: int = DEFAULT_SEQ_SPAN) -> DataFrame:
    """``seq, sensor_id, emitted_ms, level``: the registered base plus all deltas so far.

    A sensor without a base gets null levels; a NaN delta makes the rest of its levels NaN.
    The registry is joined after the running sum, one row per sensor, and adaptive
    execution broadcasts it only when its measured size is small.
    """
    sums = chunked_running(deltas.select(order, key, "emitted_ms", "delta"), [key], [order],
                           span_chunk(order, span), {"_sum": ("sum", F.col("delta"))}, ROWS_UPTO)
    bases = registry.select(F.col("sensor_id").alias("_rk"), F.col("base_temp"))
    joined = sums.join(bases, sums[key] == bases["_rk"], "left")
    return joined.select(order, key, "emitted_ms",
                         (F.col("base_temp") + F.col("_sum")).alias("level"))


def out_of_order(readings: DataFrame, key: str = "id", order: str = "seq",
                 span: int = DEFAULT_SEQ_SPAN) -> DataFrame:
    """Readings stamped earlier than a reading of the same key that arrived before them:
    ``seq, id, timestamp, max_before, behind``."""
    out = chunked_running(readings, [key], [order], span_chunk(order, span),
                          {"max_before": ("max", F.col("timestamp"))}, ROWS_BEFORE)
    return (out.filter(F.col("timestamp") < F.col("max_before"))
            .select(order, key, "timestamp", "max_before",
                    (F.col("max_before") - F.col("timestamp")).alias("behind")))


def unknown_ids(readings: DataFrame, registry: DataFrame, key: str = "id",
                order: str = "seq") -> DataFrame:
    """Ids missing from the registry: ``id, readings, first_seq``.

    Readings are aggregated per id first, so the anti-join sees one row per id.
    """
    per_id = readings.groupBy(key).agg(F.count(F.lit(1)).alias("readings"),
                                       F.min(order).alias("first_seq"))
    known = registry.select(F.col("sensor_id").alias(key))
    return per_id.join(known, key, "left_anti").select(key, "readings", "first_seq")


def window_stats(readings: DataFrame, size_ms: int = 60_000, key: str = "id") -> DataFrame:
    """Per key and epoch-aligned tumbling window of the reading time (epoch milliseconds):
    ``id, window_start, readings, t_min, t_max, t_avg``; NaN temperatures count as readings
    but not in the minimum, maximum or mean."""
    start = F.floor(F.col("timestamp") / F.lit(size_ms)).cast("bigint") * F.lit(size_ms)
    t = F.col("temperature")
    num = F.when(~F.isnan(t), t)
    return (readings.groupBy(F.col(key), start.alias("_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min(num).alias("t_min"),
                 F.max(num).alias("t_max"), F.avg(num).alias("t_avg"))
            .select(key, F.timestamp_millis(F.col("_start")).alias("window_start"),
                    "readings", "t_min", "t_max", "t_avg"))


def latest_per_key(readings: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """The most recently arrived reading of each key: ``id, seq, timestamp, temperature``.

    ``max_by`` is a partial aggregate, so a hot key is reduced before the shuffle.
    """
    latest = F.max_by(F.struct(order, "timestamp", "temperature"), F.col(order))
    return (readings.groupBy(key).agg(latest.alias("_r"))
            .select(key, F.col(f"_r.{order}").alias(order), "_r.timestamp", "_r.temperature"))
