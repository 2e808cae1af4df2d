"""Ordered folds with a user reduce ``fold(acc, row) -> acc``, emitting the accumulator
after every row, per key in arrival order.

Two batch strategies:

* ``ordered_fold`` for any reduce. Rows are hash-partitioned by key and sorted by
  ``(key, order)``; one pass over each sorted partition carries the accumulator across
  Arrow batches. Memory is one accumulator, but a key is processed by one task.
* ``associative_fold`` for reduces where ``fold(fold(a, b), c) == fold(a, fold(b, c))``
  (running max, sum, last-value ...). Rows are cut into chunks of an order range; each
  chunk is folded in parallel, chunk results are prefix-folded per key into carry-ins,
  and each chunk is folded again from its carry-in. A hot key spreads over many tasks.

The streaming form is ``rivulet.streaming.keyed_state.ordered_fold``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.user import _arrow_schema, _struct
from rivulet.operators.prefix import span_chunk

Fold = Callable[[dict, dict], dict]
DEFAULT_SPAN = 1 << 16


def _fold_batch(rows: list[dict], names: list[str], fold: Fold, acc: dict | None):
    out = []
    for rec in rows:
        acc = {n: rec[n] for n in names} if acc is None else fold(acc, rec)
        out.append(acc)
    return out, acc


def _to_batch(rows: list[dict], names: list[str], arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[n] for r in rows], type=arrow_schema.field(n).type) for n in names],
        schema=arrow_schema)


def ordered_fold(df: DataFrame, key: str, order: Sequence[str], fold: Fold,
                 out_schema: str, partitions: int | None = None) -> DataFrame:
    """The accumulator after every row, for any (possibly non-associative) ``fold``."""
    schema = _struct(df, out_schema)
    names = schema.fieldNames()
    arrow_schema = _arrow_schema(schema)
    parted = df.repartition(partitions, key) if partitions else df.repartition(key)
    ordered = parted.sortWithinPartitions(key, *order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, acc = object(), None
        for batch in batches:
            out = []
            for rec in batch.to_pylist():
                if rec[key] != current:
                    current, acc = rec[key], None
                acc = {n: rec[n] for n in names} if acc is None else fold(acc, rec)
                out.append(acc)
            if out:
                yield _to_batch(out, names, arrow_schema)

    return ordered.select(*names).mapInArrow(run, schema)


def associative_fold(df: DataFrame, key: str, order: str, fold: Fold, out_schema: str,
                     span: int = DEFAULT_SPAN) -> DataFrame:
    """The accumulator after every row, for an associative ``fold``, by chunked prefix."""
    schema = _struct(df, out_schema)
    names = schema.fieldNames()
    arrow_schema = _arrow_schema(schema)
    chunked = df.select(*names).withColumn("_chunk", span_chunk(order, span))
    chunk_schema = T.StructType(schema.fields + [T.StructField("_chunk", T.LongType())])
    chunk_arrow = _arrow_schema(chunk_schema)

    def total(table: pa.Table) -> pa.Table:
        rows = table.sort_by(order).to_pylist()
        _, acc = _fold_batch(rows, names, fold, None)
        acc = dict(acc, _chunk=rows[0]["_chunk"])
        return pa.Table.from_batches([_to_batch([acc], names + ["_chunk"], chunk_arrow)])

    totals = chunked.groupBy(key, "_chunk").applyInArrow(total, chunk_schema)

    def carries(table: pa.Table) -> pa.Table:
        rows = table.sort_by("_chunk").to_pylist()
        out, acc = [], None
        for rec in rows:
            if acc is not None:
                out.append(dict(acc, _chunk=rec["_chunk"]))
            acc = {n: rec[n] for n in names} if acc is None else fold(acc, rec)
        return pa.Table.from_batches([_to_batch(out, names + ["_chunk"], chunk_arrow)],
                                     schema=chunk_arrow)

    carry = totals.groupBy(key).applyInArrow(carries, chunk_schema)
    # Each chunk's carry-in joins its rows as one flagged row of the same group.
    tagged = chunked.withColumn("_carry", F.lit(False)).unionByName(
        carry.select(*names, "_chunk").withColumn("_carry", F.lit(True)))

    def finish(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        start = [r for r in rows if r["_carry"]]
        data = sorted((r for r in rows if not r["_carry"]), key=lambda r: r[order])
        acc = {n: start[0][n] for n in names} if start else None
        out, _ = _fold_batch(data, names, fold, acc)
        return pa.Table.from_batches([_to_batch(out, names, arrow_schema)], schema=arrow_schema)

    return tagged.groupBy(key, "_chunk").applyInArrow(finish, schema)
