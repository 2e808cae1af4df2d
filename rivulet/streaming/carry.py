"""Running aggregates on streams without Python: each micro-batch is a batch job.

For associative aggregates (count, sum, max, first, last), a stream's running value is the
key's value before the micro-batch (its carry) combined with the running value inside the
batch. In ``foreachBatch``:

1. the batch's in-batch running values come from the chunked prefix scan, so a hot key is
   split over many tasks and everything stays in the JVM;
2. each row is joined with its key's carry, folded from the totals of earlier batches;
3. the rows go to ``<out_dir>/batch_id=<n>`` and the batch's totals, one row per key that it
   holds, are added to the carry table.

Both writes are keyed by the batch id: a replayed batch reads the carry version before it
and overwrites its own output, so every row is written once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.prefix import ROWS_UPTO, chunked_running
from rivulet.streaming.sinks import merge_batch, run_for_each_batch

BATCH_PREFIX = "batch_id="


def _total(kind: str, value: Column, order: Column) -> Column:
    if kind == "count":
        return F.count(value)
    if kind == "sum":
        return F.sum(value)
    if kind == "max":
        return F.max(value)
    if kind == "first":
        return F.min_by(value, order)
    if kind == "last":
        return F.max_by(value, F.when(value.isNotNull(), order))
    raise ValueError(kind)


def _combine(kind: str, before: Column, now: Column) -> Column:
    if kind == "count":
        return F.coalesce(before, F.lit(0)) + F.coalesce(now, F.lit(0))
    if kind == "sum":
        return (F.when(before.isNull(), now).when(now.isNull(), before).otherwise(before + now))
    if kind == "max":
        return F.greatest(before, now)
    if kind == "first":
        return F.coalesce(before, now)
    if kind == "last":
        return F.coalesce(now, before)
    raise ValueError(kind)


def _fold(kind: str, name: str) -> Column:
    """One key's totals of several batches (in the order of ``_at``) as one."""
    value = F.col(name)
    if kind in ("count", "sum"):
        return F.sum(value)
    if kind == "max":
        return F.max(value)
    at = F.when(value.isNotNull(), F.col("_at"))
    return F.min_by(value, at) if kind == "first" else F.max_by(value, at)


def carry_schema(batch: DataFrame, keys: Sequence[str], aggs: dict[str, tuple[str, Column]]) -> str:
    """DDL of the carry table: the keys, one accumulator per aggregate, and the latest batch in them."""
    fields = [f"{k} {batch.schema[k].dataType.simpleString()}" for k in keys]
    for name, (kind, value) in aggs.items():
        if kind == "count":
            dtype = "bigint"
        else:
            dtype = batch.select(value.alias("v")).schema["v"].dataType.simpleString()
        fields.append(f"{name} {dtype}")
    return ", ".join([*fields, "_at bigint"])


def running_batch(spark: SparkSession, batch: DataFrame, batch_id: int, keys: Sequence[str],
                  order: Sequence[str], chunk: Column, aggs: dict[str, tuple[str, Column]],
                  out_dir: str, carry_dir: str, output: Sequence[str | Column],
                  keep: Column | None = None,
                  retain: Callable[[DataFrame], DataFrame] | None = None,
                  frame: str = ROWS_UPTO) -> None:
    """Process one micro-batch (see the module docstring). ``keep`` filters the rows written
    (for alerts); ``retain`` filters the carry table before it is stored (to expire keys);
    ``frame`` is ``ROWS_UPTO`` (this row included) or ``ROWS_BEFORE`` (rows before it)."""
    keys, order = list(keys), list(order)
    schema = carry_schema(batch, keys, aggs)
    local = chunked_running(batch, keys, order, chunk, aggs, frame)
    totals = batch.groupBy(*keys).agg(
        *[_total(kind, value, F.struct(*order)).alias(name) for name, (kind, value) in aggs.items()],
        F.lit(batch_id).cast("bigint").alias("_at"))

    def condense(carried: DataFrame) -> DataFrame:
        return carried.groupBy(*keys).agg(*[_fold(kind, name).alias(name) for name, (kind, _) in aggs.items()],
                                          F.max("_at").alias("_at"))

    def merge(current: dict[str, DataFrame]) -> dict[str, DataFrame]:
        # Keys are matched as one struct, so keys with null fields find their carry too.
        key = F.struct(*keys)
        here = batch.select(key.alias("_key")).distinct()
        before = condense(current["carry"].withColumn("_key", key).join(here, "_key", "left_semi"))
        prior = before.select(key.alias("_key"), *[F.col(n).alias(f"_b_{n}") for n in aggs])
        rows = local.withColumn("_key", key).join(prior, "_key", "left")
        for name, (kind, _) in aggs.items():
            rows = rows.withColumn(name, _combine(kind, F.col(f"_b_{name}"), F.col(name)))
        if keep is not None:
            rows = rows.filter(keep)
        rows.select(*output).write.mode("overwrite").parquet(
            os.path.join(out_dir, f"{BATCH_PREFIX}{batch_id}"))
        return {"carry": totals if retain is None else retain(condense(current["carry"].unionByName(totals)))}

    # Keys can only expire where the whole table is written.
    merge_batch(spark, carry_dir, {"carry": schema}, batch_id, merge,
                {"carry": condense} if retain is None else None)


def run_running(spark: SparkSession, stream: DataFrame, keys: Sequence[str], order: Sequence[str],
                chunk: Column, aggs: dict[str, tuple[str, Column]], output: Sequence[str | Column],
                work_dir: str, timeout_s: float | None = None, keep: Column | None = None,
                retain: Callable[[DataFrame], DataFrame] | None = None,
                frame: str = ROWS_UPTO) -> str:
    """Run a running aggregate over everything available in ``stream``; returns the output
    folder (one ``batch_id=`` folder per micro-batch)."""
    out_dir = os.path.join(work_dir, "out")
    carry_dir = os.path.join(work_dir, "carry")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # the micro-batch is read by two branches; keep it for the duration of the batch
        batch.persist()
        try:
            running_batch(spark, batch, batch_id, keys, order, chunk, aggs, out_dir, carry_dir,
                          output, keep, retain, frame)
        finally:
            batch.unpersist()

    run_for_each_batch(stream, handle, os.path.join(work_dir, "checkpoint"), timeout_s)
    return out_dir


def read_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).drop("batch_id")
