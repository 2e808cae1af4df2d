"""In-memory sources: a caller's list of readings and a list of integers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READING_SCHEMA = "id string, timestamp bigint, temperature double"


def reading_collection(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Readings ``(id, timestamp, temperature)`` given by the caller."""
    return spark.createDataFrame(list(rows), READING_SCHEMA)


def element_source(spark: SparkSession, values: Iterable[int]) -> DataFrame:
    """A one-column frame ``value`` of the given integers."""
    return spark.createDataFrame([(int(v),) for v in values], "value bigint")


def labelled_sources(spark: SparkSession, readings: Sequence[tuple], elements: Iterable[int],
                     file_lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``label, record`` for the three sources of one job: ``collection`` readings as
    ``id,timestamp,temperature``, ``element`` integers as text, ``file`` lines as read."""
    coll = reading_collection(spark, readings).select(
        F.lit("collection").alias("label"),
        F.concat_ws(",", "id", F.col("timestamp").cast("string"),
                    F.col("temperature").cast("string")).alias("record"))
    elem = element_source(spark, elements).select(
        F.lit("element").alias("label"), F.col("value").cast("string").alias("record"))
    file = file_lines.select(F.lit("file").alias("label"), F.col(value_col).alias("record"))
    return coll.unionByName(elem).unionByName(file)
