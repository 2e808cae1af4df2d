"""Text folders read as lines, in batch and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, folder: str, line_sep: str = "\n") -> DataFrame:
    """One row per line (``value``) of every text file in ``folder``.

    Lines end at ``line_sep`` only, so a carriage return stays part of its line.
    """
    return spark.read.text(folder, lineSep=line_sep)


def read_text_lines_ordered(spark: SparkSession, folder: str, line_sep: str = "\n") -> DataFrame:
    """Lines with their position: ``file_path, line_no`` (1-based), ``value``.

    Each file is read whole and cut into lines, so order inside a file is exact.
    A final line separator does not start an empty line.
    """
    whole = spark.read.text(folder, wholetext=True)
    return _lines_of_whole_files(whole, line_sep)


def stream_text_lines(spark: SparkSession, folder: str, line_sep: str = "\n",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files of ``folder`` as a stream of ``file_path, line_no, value``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _lines_of_whole_files(reader.text(folder, wholetext=True), line_sep)


def _lines_of_whole_files(whole: DataFrame, line_sep: str) -> DataFrame:
    parts = F.split(F.col("value"), "\\Q" + line_sep + "\\E", -1)
    # A file ending with the separator has an empty last element that is not a line.
    parts = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)
                   ).otherwise(parts)
    return whole.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.posexplode(parts).alias("line_no", "value"),
    ).withColumn("line_no", (F.col("line_no") + 1).cast("int"))
