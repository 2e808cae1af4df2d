"""Routing readings by threshold or by user tags, and merging routes back together."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.user import frame_udf
from rivulet.functions.routing import (
    ALL, DEFAULT_THRESHOLD, HIGH, LOW, is_high, route_label, route_predicate, route_tags,
)

HIGH_STATUS = "high temperature"
LOW_STATUS = "low temperature"


def tag_routes(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD,
               tags_col: str = "tags") -> DataFrame:
    """Add ``tags``: ``['high']`` above the threshold, else ``['low']``."""
    return readings.withColumn(tags_col, route_tags("temperature", threshold))


def select_route(readings: DataFrame, route: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Readings of one route, filtered by the route's own predicate."""
    return readings.filter(route_predicate(route, "temperature", threshold))


def select_routes(readings: DataFrame, routes: Iterable[str],
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Readings on any of ``routes``, each once, however many of them it is on."""
    preds = [route_predicate(r, "temperature", threshold) for r in routes]
    return readings.filter(reduce(lambda a, b: a | b, preds, F.lit(False)))


def label_routes(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                 include_all: bool = True) -> DataFrame:
    """``label`` plus the reading: each reading once as high or low, and once more as all.

    One generator emits both copies, so the routes share a single scan; writing the
    result with ``partitionBy("label")`` gives each route its own folder.
    """
    labels = [route_label("temperature", threshold)]
    if include_all:
        labels.append(F.lit(ALL))
    return readings.select(F.explode(F.array(*labels)).alias("label"), *readings.columns)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of same-shaped frames by column name; duplicates are kept."""
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_routes(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The bag union of the high, low and all routes: every reading exactly twice."""
    return label_routes(readings, threshold, include_all=True).drop("label")


def connect(first: DataFrame, second: DataFrame, key: str = "seq",
            first_name: str = "first", second_name: str = "second") -> DataFrame:
    """Two differently shaped inputs as one two-sided frame: ``side, key, first, second``.

    Each side keeps its own shape as a struct; the other side's struct is null.
    """
    a = first.select(F.lit(first_name).alias("side"), F.col(key),
                     F.struct(*[c for c in first.columns if c != key]).alias(first_name))
    b = second.select(F.lit(second_name).alias("side"), F.col(key),
                      F.struct(*[c for c in second.columns if c != key]).alias(second_name))
    return a.unionByName(b, allowMissingColumns=True).select("side", key, first_name, second_name)


def connect_routes(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                   key: str = "seq") -> DataFrame:
    """The projected high route paired with the low route, in one pass over the readings."""
    high = is_high("temperature", threshold)
    return readings.select(
        F.when(high, F.lit("first")).otherwise(F.lit("second")).alias("side"),
        F.col(key),
        F.when(high, F.struct("id", "temperature")).alias("first"),
        F.when(~high, F.struct("id", "timestamp", "temperature")).alias("second"),
    )


def status_feed(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                key: str = "seq") -> DataFrame:
    """``key, id, temperature, status``: high readings keep their temperature, low ones not."""
    high = is_high("temperature", threshold)
    return readings.select(
        key, "id",
        F.when(high, F.col("temperature")).alias("temperature"),
        F.when(high, F.lit(HIGH_STATUS)).otherwise(F.lit(LOW_STATUS)).alias("status"),
    )


def route_with(df: DataFrame, router, tags_col: str = "tags") -> DataFrame:
    """Tag rows with a user router returning any number of tags.

    ``router`` is either a ``Column`` of ``array<string>`` (the fast, JVM-side path) or a
    vectorized Python function ``pandas.DataFrame -> pandas.Series`` of tag lists, which
    runs as an Arrow-batched pandas UDF over the frame's columns.
    """
    if isinstance(router, Column):
        return df.withColumn(tags_col, router)
    udf = frame_udf(router, T.ArrayType(T.StringType()))
    return df.withColumn(tags_col, udf(F.struct(*df.columns)))


def select_tags(df: DataFrame, tags: Iterable[str], tags_col: str = "tags") -> DataFrame:
    """Rows carrying any of ``tags``, each once."""
    wanted = F.array(*[F.lit(t) for t in tags])
    return df.filter(F.coalesce(F.arrays_overlap(F.col(tags_col), wanted), F.lit(False)))


__all__ = [
    "ALL", "HIGH", "LOW", "tag_routes", "select_route", "select_routes", "label_routes",
    "union_all", "union_routes", "connect", "connect_routes", "status_feed", "route_with",
    "select_tags",
]
