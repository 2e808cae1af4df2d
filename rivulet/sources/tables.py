"""Stored tables: one Parquet file, or one folder of Parquet files, per table below a base folder.

Every reader returns a lazy DataFrame, so Catalyst prunes columns and pushes filters into
the Parquet scan of whatever the caller does next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import ensure_utc


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of ``<base_dir>/<name>.parquet`` in a UTC session."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def table_schema(spark: SparkSession, base_dir: str, name: str):
    return read_table(spark, base_dir, name).schema


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream: new Parquet files of that table become micro-batches.

    A table is one file or a folder of files. Spark streams from a single file only if it is named by
    a pattern, and a pattern fits both.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(table_schema(spark, base_dir, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(base_dir, name)[:-1] + "[t]")
