"""Time buckets on epoch numbers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(epoch_seconds) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(epoch_seconds) / SECONDS_PER_DAY).cast("int"))


def bucket_start(epoch, size) -> Column:
    """Start of the epoch-aligned bucket of ``size`` units containing ``epoch``."""
    return F.floor(_col(epoch) / F.lit(size)).cast("bigint") * F.lit(size)


def seconds_to_timestamp(epoch_seconds) -> Column:
    return F.timestamp_seconds(_col(epoch_seconds))


def millis_to_timestamp(epoch_millis) -> Column:
    return F.timestamp_millis(_col(epoch_millis))


def timestamp_micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))
