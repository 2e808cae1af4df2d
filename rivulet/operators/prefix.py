"""Running aggregates by a two-level prefix scan, so that no key is one unit of work.

A running aggregate over ``Window.partitionBy(key).orderBy(order)`` puts every row of a
key into one task, and adaptive execution cannot split a window partition. A key holding
a third of the data would then run on one core. Instead, rows are cut into chunks by
a range of their order value:

1. a window over ``(key, chunk)`` gives each row its running value inside its chunk;
2. a grouped aggregate gives each ``(key, chunk)`` its total (no new shuffle: the window
   output is already partitioned that way);
3. a window over the per-chunk totals of a key (one row per chunk) gives the carry-in of
   every chunk;
4. the carry-in is joined back and combined with the in-chunk value.

The chunk totals are a grouped aggregate of the input, so they are partially aggregated
before their (tiny) shuffle; the only full shuffle is the one under the chunk window. The
input is read twice, once per branch; when it is expensive to derive (parsed text), store
it first and run the scan on the stored table.

This is exact for associative aggregates: count, sum, max, and first and last by order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Frames of the running aggregate, relative to the current row.
ROWS_UPTO = "rows_upto"            # rows up to and including this one
ROWS_BEFORE = "rows_before"        # rows strictly before this one
RANGE_BEFORE = "range_before"      # rows whose (single, integral) order value is smaller
RANGE_UPTO = "range_upto"          # rows whose order value is smaller or equal

KINDS = ("count", "sum", "max", "first", "last")


def _frame(w, frame: str):
    if frame == ROWS_UPTO:
        return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if frame == ROWS_BEFORE:
        return w.rowsBetween(Window.unboundedPreceding, -1)
    if frame == RANGE_BEFORE:
        return w.rangeBetween(Window.unboundedPreceding, -1)
    if frame == RANGE_UPTO:
        return w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    raise ValueError(f"unknown frame {frame!r}")


def _running(kind: str, value: str) -> Column:
    if kind == "count":
        return F.count(F.col(value))
    if kind == "sum":
        return F.sum(F.col(value))
    if kind == "max":
        return F.max(F.col(value))
    if kind == "first":
        return F.first(F.col(value), ignorenulls=False)
    if kind == "last":
        return F.last(F.col(value), ignorenulls=True)
    raise ValueError(kind)


def _chunk_total(kind: str, value: str, order_struct: str) -> Column:
    if kind == "count":
        return F.count(F.col(value))
    if kind == "sum":
        return F.sum(F.col(value))
    if kind == "max":
        return F.max(F.col(value))
    if kind == "first":
        return F.min_by(F.col(value), F.col(order_struct))
    if kind == "last":
        return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order_struct)))
    raise ValueError(kind)


def _carry(kind: str, total: str) -> Column:
    if kind in ("count", "sum"):
        return F.sum(F.col(total))
    if kind == "max":
        return F.max(F.col(total))
    if kind == "first":
        return F.first(F.col(total), ignorenulls=False)
    if kind == "last":
        return F.last(F.col(total), ignorenulls=True)
    raise ValueError(kind)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "sum":
        return (F.when(carry.isNull() & local.isNull(), F.lit(None))
                .otherwise(F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))))
    if kind == "max":
        return F.greatest(carry, local)
    if kind == "first":
        return F.coalesce(carry, local)
    if kind == "last":
        return F.coalesce(local, carry)
    raise ValueError(kind)


def chunked_running(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                    aggs: dict[str, tuple[str, Column]], frame: str = ROWS_UPTO) -> DataFrame:
    """Add one running-aggregate column per entry of ``aggs`` (``name -> (kind, value)``).

    ``chunk`` must be non-decreasing along ``order`` within a key, for example
    ``floor(seq / span)``; for range frames, equal order values must share a chunk.
    The ``first`` kind gives the value of the key's first row in ``order``, the ``last`` kind the
    latest value in the frame that is not null.
    """
    keys, order = list(keys), list(order)
    for kind, _ in aggs.values():
        if kind not in KINDS:
            raise ValueError(f"unsupported running aggregate {kind!r}")
    cols = df.columns
    # One struct key: never null itself, and equal when all its fields are equal or both null,
    # so the window, the totals and the carry join share plain-equality keys and the join
    # reuses the window's partitioning instead of shuffling the rows again.
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    # A null order value sorts first, so its rows belong to the lowest chunk.
    d = (df.withColumn("_key", key).withColumn("_chunk", F.coalesce(chunk, F.lit(-(2 ** 63))))
         .withColumn("_ord", F.struct(*[F.col(c) for c in order])))
    for name, (_, value) in aggs.items():
        d = d.withColumn(f"_v_{name}", value)
    part = ["_key", "_chunk"]
    w = _frame(Window.partitionBy(*part).orderBy(*order), frame)
    local = d
    for name, (kind, _) in aggs.items():
        if kind == "first":
            expr = _running(kind, f"_v_{name}").over(
                Window.partitionBy(*part).orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        else:
            expr = _running(kind, f"_v_{name}").over(w)
        local = local.withColumn(f"_l_{name}", expr)

    totals = d.groupBy(*part).agg(
        *[_chunk_total(kind, f"_v_{name}", "_ord").alias(f"_t_{name}")
          for name, (kind, _) in aggs.items()])
    wc = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *part, *[_carry(kind, f"_t_{name}").over(wc).alias(f"_c_{name}")
                 for name, (kind, _) in aggs.items()])
    joined = local.join(carry, part, "inner")
    return joined.select(
        *cols,
        *[_combine(kind, F.col(f"_c_{name}"), F.col(f"_l_{name}")).alias(name)
          for name, (kind, _) in aggs.items()])


def span_chunk(order_value: str | Column, span: int) -> Column:
    """Chunk number of an integral order value: consecutive ranges of ``span`` values."""
    c = F.col(order_value) if isinstance(order_value, str) else order_value
    return F.floor(c / F.lit(span)).cast("bigint")
