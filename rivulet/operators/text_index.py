"""A search index of text files: for each word, the files and lines that hold it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import whitespace_tokens

COLUMNS = ("word", "file_path", "occurrences", "lines")
#: Folders of the index; a look-up reads one. They must stay as many as when the index was written.
FOLDERS = 64


def _folder(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def index(lines: DataFrame) -> DataFrame:
    """``word, file_path, occurrences, lines`` of lines (``file_path, line_no, value``), line numbers ascending.

    A line is reduced to its different words, and a file to one row a word, before anything is collected.
    """
    words = lines.select("file_path", "line_no", F.explode(whitespace_tokens("value")).alias("word"))
    by_line = words.groupBy("word", "file_path", "line_no").agg(F.count("*").alias("n"))
    return by_line.groupBy("word", "file_path").agg(
        F.sum("n").alias("occurrences"), F.sort_array(F.collect_list("line_no")).alias("lines"))


def write_index(lines: DataFrame, folder: str) -> None:
    """Store the index so that looking up a word reads one of its folders, and there mostly one part."""
    found = index(lines).withColumn("folder", _folder(F.col("word")))
    found.repartitionByRange("folder", "word").sortWithinPartitions("folder", "word").write.partitionBy("folder").parquet(folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).select(*COLUMNS)


def look_up(spark: SparkSession, folder: str, word: str) -> DataFrame:
    """The rows of one word."""
    place = spark.range(1).select(_folder(F.lit(word))).first()[0]
    return spark.read.parquet(folder).where((F.col("folder") == place) & (F.col("word") == word)).select(*COLUMNS)
