"""Login monitoring (``user_id, ip, status, ts`` in epoch seconds)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.time import utc_day
from rivulet.operators.prefix import ROWS_BEFORE, chunked_running, span_chunk

FAIL = "fail"
SUCCESS = "success"
#: Seconds of event time per chunk of the per-user scan.
DEFAULT_TIME_SPAN = 3600


def normalized_status(col: str = "status"):
    return F.lower(F.trim(F.col(col)))


def daily_counts(events: DataFrame) -> DataFrame:
    """``user_id, day, fails, successes`` over rows whose status is fail or success."""
    s = normalized_status()
    counted = events.filter(s.isin(FAIL, SUCCESS))
    return (counted.groupBy("user_id", utc_day("ts").alias("day"))
            .agg(F.count(F.when(s == FAIL, 1)).alias("fails"),
                 F.count(F.when(s == SUCCESS, 1)).alias("successes")))


def fail_alerts(events: DataFrame, window_s: int = 2, span: int = DEFAULT_TIME_SPAN) -> DataFrame:
    """``user_id, first_fail_ts, alert_ts``: a failure at t2 that follows the user's latest
    earlier failure t1 within ``window_s`` seconds with no success in [t1, t2].

    Rows are taken in time order; repeats collapse. At equal times a success sorts before a
    failure, so "rows before" a failure are the failures strictly earlier and the successes
    at or before its time. Both are running maxima of a chunked scan per user.
    """
    s = normalized_status()
    distinct = (events.filter(s.isin(FAIL, SUCCESS))
                .select("user_id", "ts", (s == FAIL).cast("int").alias("is_fail"))
                .dropDuplicates())
    scanned = chunked_running(
        distinct, ["user_id"], ["ts", "is_fail"], span_chunk("ts", span), {
            "prev_fail": ("max", F.when(F.col("is_fail") == 1, F.col("ts"))),
            "last_success": ("max", F.when(F.col("is_fail") == 0, F.col("ts"))),
        }, ROWS_BEFORE)
    alert = ((F.col("is_fail") == 1) & F.col("prev_fail").isNotNull()
             & (F.col("ts") - F.col("prev_fail") <= window_s)
             & (F.col("last_success").isNull() | (F.col("last_success") < F.col("prev_fail"))))
    return scanned.filter(alert).select("user_id", F.col("prev_fail").alias("first_fail_ts"),
                                        F.col("ts").alias("alert_ts"))
