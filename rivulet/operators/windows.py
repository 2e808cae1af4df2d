"""Sliding-window counts and per-group top-k that stay parallel at any key skew.

Sliding windows are counted per pane (one slide long) first, so each row is aggregated
once before the shuffle; only the small pane counts are fanned out to the
``size / slide`` windows that cover them. The top-k keeps at most ``k`` rows per group in
every task before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def sliding_counts(df: DataFrame, epoch_col: str | Column, keys: Sequence[str | Column],
                   size: int, slide: int, weight: Column | None = None) -> DataFrame:
    """Counts per epoch-aligned sliding window ``[start, start + size)``, starting at every
    multiple of ``slide`` (all in the unit of ``epoch_col``).

    Returns ``window_start, <keys>, cnt`` with ``window_start`` in that unit; only windows
    with at least one row appear. ``weight`` counts each row that many times.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    t = F.col(epoch_col) if isinstance(epoch_col, str) else epoch_col
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    pane = F.floor(t / F.lit(slide)).cast("bigint")
    w = F.lit(1) if weight is None else weight
    panes = df.groupBy(pane.alias("_pane"), *key_cols).agg(F.sum(w).cast("bigint").alias("_n"))
    key_names = [c for c in panes.columns if c not in ("_pane", "_n")]
    per = size // slide
    spread = panes.select("*", F.explode(F.sequence(F.lit(0), F.lit(per - 1))).alias("_j"))
    return (spread.groupBy(((F.col("_pane") - F.col("_j")) * F.lit(slide)).alias("window_start"),
                           *key_names)
            .agg(F.sum("_n").alias("cnt")))


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which must break all ties), with
    ``rank_col`` = 1..k.

    A ``row_number() <= k`` filter is planned with a partial window-group limit before the
    shuffle: every map task keeps at most ``k`` rows per group, so a group with millions of
    candidates sends ``k`` rows per task, not all of them.
    """
    ranked = df.withColumn(rank_col, F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order)))
    return ranked.filter(F.col(rank_col) <= k)
