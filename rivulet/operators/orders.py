"""Order payments (``order_id, event_type, tx_id, ts``) and provider receipts
(``tx_id, channel, ts``), all times in epoch seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_PAY_LIMIT = 900


def pay_timeouts(events: DataFrame, limit: int = DEFAULT_PAY_LIMIT) -> DataFrame:
    """``order_id, create_ts, pay_ts, status`` with status paid, paid_late, timeout or no_create."""
    et = F.col("event_type")
    per = (events.filter(et.isin("create", "pay"))
           .groupBy("order_id")
           .agg(F.min(F.when(et == "create", F.col("ts"))).alias("create_ts"),
                F.min(F.when(et == "pay", F.col("ts"))).alias("pay_ts")))
    c, p = F.col("create_ts"), F.col("pay_ts")
    status = (F.when(c.isNull(), F.lit("no_create"))
              .when(p.isNull(), F.lit("timeout"))
              .when(p - c <= limit, F.lit("paid"))
              .otherwise(F.lit("paid_late")))
    return per.select("order_id", "create_ts", "pay_ts", status.alias("status"))


def receipt_match(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """``tx_id, pay_ts, receipt_ts, channel, status`` for every transaction on either side.

    Both sides are reduced to one row per transaction before the full outer join.
    """
    tx = F.col("tx_id")
    pays = (events.filter((F.col("event_type") == "pay") & tx.isNotNull() & (tx != ""))
            .groupBy("tx_id").agg(F.min("ts").alias("pay_ts")))
    recs = receipts.groupBy("tx_id").agg(F.min("ts").alias("receipt_ts"),
                                         F.min("channel").alias("channel"))
    joined = pays.join(recs, "tx_id", "full_outer")
    status = (F.when(F.col("pay_ts").isNotNull() & F.col("receipt_ts").isNotNull(), F.lit("matched"))
              .when(F.col("pay_ts").isNotNull(), F.lit("pay_only"))
              .otherwise(F.lit("receipt_only")))
    return joined.select("tx_id", "pay_ts", "receipt_ts", "channel", status.alias("status"))
