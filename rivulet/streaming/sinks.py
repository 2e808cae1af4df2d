"""Running stream jobs to completion into exactly-once sinks, and merging micro-batches
into tables.

The Parquet file sink commits each micro-batch in its ``_spark_metadata`` log, so readers
of the sink folder see every row once even after a failure and restart. Upserts run in
``foreachBatch``: each micro-batch writes a new version of the table, or only its changes, into
a folder named by its batch id, so replaying a batch after a crash rewrites the same
version instead of applying it twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import delete_folder

VERSION_PREFIX = "version="
#: A version is read together with all from ``since`` on.
_LOG_SCHEMA = "version bigint, since bigint"
#: Versions with changes that are read together before all rows are written anew.
MOST_CHANGES = 16


def run_to_files(stream: DataFrame, path: str, checkpoint: str,
                 partition_by: Sequence[str] = (), fmt: str = "parquet",
                 timeout_s: float | None = None) -> None:
    """Process everything available now into a file sink, then stop."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _finish(writer.start(), timeout_s)


def run_for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                       checkpoint: str, timeout_s: float | None = None) -> None:
    """Process everything available now with ``handler(batch_df, batch_id)``, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _finish(query, timeout_s)


def _finish(query, timeout_s: float | None) -> None:
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _log_dir(table_dir: str) -> str:
    return os.path.join(table_dir, "_log")


def _versions(spark: SparkSession, table_dir: str, below: int | None = None) -> list[int]:
    """The versions that are read together as the newest table (optionally below ``below``), in order."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(_log_dir(table_dir))
    except AnalysisException:
        return []
    if below is not None:
        log = log.filter(F.col("version") < below)
    newest = log.orderBy(F.desc("version")).first()
    if newest is None:
        return []
    if newest["since"] in (None, newest["version"]):
        return [newest["version"]]
    together = log.filter(F.col("version").between(newest["since"], newest["version"]))
    return sorted(row["version"] for row in together.select("version").distinct().collect())


def merge_batch(spark: SparkSession, table_dir: str, schemas: dict[str, str], batch_id: int,
                merge: Callable[[dict[str, DataFrame]], dict[str, DataFrame]],
                condense: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
                most_changes: int = MOST_CHANGES) -> None:
    """Write ``merge(rows so far)`` as version ``batch_id + 1`` of every part, then log it.

    A versioned table has named parts (``schemas``: part name -> DDL), stored under
    ``<table_dir>/<part>/version=<n>``. What a batch reads is the newest logged table below
    ``batch_id + 1``, so a replayed batch reads the same input and overwrites its own version
    with the same rows. A version becomes visible only once its number is in the log.

    Without ``condense``, each version is the whole table. With it, ``merge`` returns only what the
    batch adds, so a small batch writes little however large the table is. Readers get the rows of
    all versions together and reduce them as ``condense[part]`` does. After ``most_changes``
    versions the next one holds all rows, condensed, and is read alone.

    A replay needs no version that the batch before did not read. Such a version is deleted if this
    process wrote it.
    """
    target = batch_id + 1
    before = _versions(spark, table_dir, below=target)
    current = {name: _read_part(spark, table_dir, name, ddl, before)
               for name, ddl in schemas.items()}
    alone = condense is None or not before or len(before) >= most_changes
    for name, frame in merge(current).items():
        if condense is not None and alone:
            frame = condense[name](current[name].unionByName(frame))
        frame.write.mode("overwrite").parquet(_part_dir(table_dir, name, target))
    spark.createDataFrame([(target, target if alone else before[0])], _LOG_SCHEMA).write.mode(
        "append").parquet(_log_dir(table_dir))
    own = _WRITTEN.setdefault(table_dir, [])
    own.append((target, [_part_dir(table_dir, name, target) for name in schemas]))
    while own and before and own[0][0] < before[0]:
        for folder in own.pop(0)[1]:
            delete_folder(spark, folder)


#: Versions that this process wrote and has not deleted: table folder -> (version, its folders).
_WRITTEN: dict[str, list[tuple[int, list[str]]]] = {}


def read_part(spark: SparkSession, table_dir: str, name: str, schema: str) -> DataFrame:
    """The committed rows of one part of a versioned table, not condensed."""
    return _read_part(spark, table_dir, name, schema, _versions(spark, table_dir))


def _part_dir(table_dir: str, name: str, version: int) -> str:
    return os.path.join(table_dir, name, f"{VERSION_PREFIX}{version}")


def _read_part(spark: SparkSession, table_dir: str, name: str, schema: str, versions: list[int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[_part_dir(table_dir, name, version) for version in versions])


def labelled(df: DataFrame, label: str, label_col: str = "label") -> DataFrame:
    """``df`` with a leading label column, so several outputs can share one sink."""
    return df.select(F.lit(label).alias(label_col), *df.columns)


def print_labelled(df: DataFrame, label: str, checkpoint: str | None = None, rows: int = 20):
    """Show a batch frame, or start a console stream, with every row prefixed by ``label``.

    For interactive use: the console is a single-machine sink. Production output goes to a
    file sink of ``labelled(df, label)``.
    """
    out = labelled(df, label)
    if not df.isStreaming:
        out.show(rows, truncate=False)
        return None
    writer = out.writeStream.format("console").option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def fan_out_batches(stream: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]],
                    out_dir: str, checkpoint: str, timeout_s: float | None = None) -> None:
    """Deliver several outputs of one stream read: each micro-batch is read once, kept for
    the duration of the batch, and every ``outputs[name](batch)`` is written to
    ``<out_dir>/<name>/batch_id=<n>`` (a replayed batch overwrites its own folders)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, build in outputs.items():
                build(batch).write.mode("overwrite").parquet(
                    os.path.join(out_dir, name, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()

    run_for_each_batch(stream, handle, checkpoint, timeout_s)
