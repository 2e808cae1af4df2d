"""Raw sensor lines: parsing into readings, and the per-line map, flat-map and filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.readings import select_where, with_parsed_reading
from rivulet.functions.text import char_length, comma_fields

DEFAULT_PREFIX = "sensor_1"
FAN_OUT_LABELS = ("map", "flatMap", "filter")


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """All input columns plus ``id, timestamp, temperature, reason`` (reason null when good)."""
    return with_parsed_reading(lines, value_col)


def readings(lines: DataFrame, keep: Sequence[str] = ("seq",), value_col: str = "value",
             strict: bool = False) -> DataFrame:
    """Well-formed readings: ``keep`` columns, then ``id, timestamp, temperature``.

    With ``strict`` the job fails on the first malformed line instead of skipping it.
    """
    parsed = parse_lines(lines, value_col)
    if strict:
        failure = F.raise_error(F.concat(F.lit("malformed sensor line: "), F.col("reason"),
                                         F.lit(": "), F.coalesce(F.col(value_col), F.lit(""))))
        return parsed.select(*keep,
                             F.when(F.col("reason").isNull(), F.col("id"))
                             .otherwise(failure).alias("id"),
                             "timestamp", "temperature")
    return select_where(parsed, F.col("reason").isNull(), [*keep, "id", "timestamp", "temperature"])


def malformed(lines: DataFrame, key: str = "seq", value_col: str = "value") -> DataFrame:
    """Lines set aside: ``key, text, reason``."""
    parsed = parse_lines(lines, value_col)
    return select_where(parsed, F.col("reason").isNotNull(),
                        [key, F.col(value_col).alias("text"), "reason"])


def line_lengths(lines: DataFrame, key: str = "seq", value_col: str = "value") -> DataFrame:
    """``key, length`` in Unicode code points, nothing trimmed."""
    return lines.select(key, char_length(value_col).alias("length"))


def explode_fields(lines: DataFrame, key: str = "seq", value_col: str = "value") -> DataFrame:
    """``key, pos, field``: one row per comma-separated field, trailing empty fields dropped."""
    return lines.select(key, F.posexplode(comma_fields(value_col)).alias("pos", "field"))


def filter_prefix(lines: DataFrame, prefix: str = DEFAULT_PREFIX, key: str = "seq",
                  value_col: str = "value") -> DataFrame:
    """Lines starting with ``prefix`` (case-sensitive, untrimmed); reaches the Parquet scan."""
    return lines.filter(F.col(value_col).startswith(prefix)).select(key, value_col)


def fan_out(lines: DataFrame, prefix: str = DEFAULT_PREFIX, key: str = "seq",
            value_col: str = "value") -> DataFrame:
    """The three per-line outputs from one scan: ``label, key, pos, record``.

    ``map`` is the line length, ``flatMap`` each comma field, ``filter`` the lines that
    start with ``prefix``. One generator builds all three, so the input is read once.
    """
    v = F.col(value_col)
    rec = "struct<label:string,pos:int,record:string>"
    mapped = F.array(F.struct(F.lit("map").alias("label"), F.lit(0).alias("pos"),
                              char_length(v).cast("string").alias("record")))
    fields = F.transform(comma_fields(v), lambda f, i: F.struct(
        F.lit("flatMap").alias("label"), i.alias("pos"), f.alias("record")))
    kept = F.when(v.startswith(prefix), F.array(F.struct(
        F.lit("filter").alias("label"), F.lit(0).alias("pos"), v.alias("record")))
    ).otherwise(F.array().cast(f"array<{rec}>"))
    out = lines.select(key, F.explode(F.concat(mapped.cast(f"array<{rec}>"),
                                               fields.cast(f"array<{rec}>"), kept)).alias("o"))
    return out.select(F.col("o.label").alias("label"), key, F.col("o.pos").alias("pos"),
                      F.col("o.record").alias("record"))


def project_reading(readings_df: DataFrame, key: str = "seq") -> DataFrame:
    """Drop the timestamp: ``key, id, temperature``."""
    return readings_df.select(key, "id", "temperature")
