"""Threshold routes of readings.

A reading is ``high`` when its temperature is above the threshold; everything else,
including exactly the threshold, NaN and a missing value, is ``low``. Spark orders NaN
above every number, so the NaN test is explicit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH = "high"
LOW = "low"
ALL = "all"
DEFAULT_THRESHOLD = 30.0


def is_high(temperature="temperature", threshold: float = DEFAULT_THRESHOLD) -> Column:
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    return F.coalesce((t > F.lit(threshold)) & ~F.isnan(t), F.lit(False))


def route_label(temperature="temperature", threshold: float = DEFAULT_THRESHOLD) -> Column:
    return F.when(is_high(temperature, threshold), F.lit(HIGH)).otherwise(F.lit(LOW))


def route_tags(temperature="temperature", threshold: float = DEFAULT_THRESHOLD) -> Column:
    """The one-element tag list of the threshold route."""
    return F.array(route_label(temperature, threshold))


def route_predicate(route: str, temperature="temperature",
                    threshold: float = DEFAULT_THRESHOLD) -> Column:
    """The predicate of a route, so filters stay plain comparisons that reach the scan."""
    if route == HIGH:
        return is_high(temperature, threshold)
    if route == LOW:
        return ~is_high(temperature, threshold)
    if route == ALL:
        return F.lit(True)
    raise ValueError(f"unknown route {route!r}")
