"""Ad click analytics (``user_id, ad_id, province, city, ts`` in epoch seconds)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.time import utc_day
from rivulet.operators.windows import sliding_counts

DEFAULT_DAILY_LIMIT = 100


def province(col: str = "province"):
    return F.lower(F.col(col))


def clicks_by_province_window(clicks: DataFrame, size: int = 3600, slide: int = 300) -> DataFrame:
    """``window_end, province, clicks`` over sliding windows; province compared lower-cased."""
    counts = sliding_counts(clicks, "ts", [province().alias("province")], size, slide)
    return counts.select(F.timestamp_seconds(F.col("window_start") + size).alias("window_end"),
                         "province", F.col("cnt").alias("clicks"))


def daily_pair_clicks(clicks: DataFrame) -> DataFrame:
    """``user_id, ad_id, day, clicks`` for every user, ad and UTC day."""
    return (clicks.groupBy("user_id", "ad_id", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("clicks")))


def blacklist(clicks: DataFrame, limit: int = DEFAULT_DAILY_LIMIT) -> DataFrame:
    """User-ad-day groups with more than ``limit`` clicks. The count is a partial aggregate,
    so a click bot's group is reduced in every task before the shuffle."""
    return daily_pair_clicks(clicks).filter(F.col("clicks") > limit)


def filtered_daily_by_province(clicks: DataFrame, limit: int = DEFAULT_DAILY_LIMIT) -> DataFrame:
    """``day, province, clicks`` after dropping every click of blacklisted user-ad-days.

    Clicks are pre-aggregated per user, ad, day and province; the pair's daily total is a
    window over those few rows, so no row-level join is needed.
    """
    per = (clicks.groupBy("user_id", "ad_id", utc_day("ts").alias("day"),
                          province().alias("province"))
           .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("user_id", "ad_id", "day"))
    kept = per.withColumn("_total", total).filter(F.col("_total") <= limit)
    return kept.groupBy("day", "province").agg(F.sum("n").cast("bigint").alias("clicks"))
