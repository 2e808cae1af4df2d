"""Newline-delimited text from a TCP peer, as a stream.

A socket cannot replay: lines sent while the query is stopped, or in a micro-batch that
failed, are lost. Use it where that is acceptable; use files or Kafka otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """``value, received_at, line_no``: each line with its arrival position in its micro-batch.

    The socket source delivers a micro-batch as one partition in arrival order; the position
    is taken before any shuffle, so keyed operators can restore that order.
    """
    raw = (spark.readStream.format("socket").option("host", host).option("port", str(port))
           .option("includeTimestamp", "true").load())
    return number_lines(raw.withColumnRenamed("timestamp", "received_at"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the 0-based position of each row in its partition (kept in order)."""
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = 0
        for pdf in batches:
            yield pdf.assign(line_no=np.arange(seen, seen + len(pdf), dtype="int64"))
            seen += len(pdf)

    schema = T.StructType(lines.schema.fields + [T.StructField("line_no", T.LongType())])
    return lines.mapInPandas(number, schema)
