"""Shop clickstream analytics (``user_id, item_id, category_id, behavior, ts`` in epoch seconds)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.time import bucket_start, utc_day
from rivulet.operators.windows import sliding_counts, top_k

BEHAVIORS = ("pv", "cart", "fav", "buy")
VIEW = "pv"
HOUR = 3600


def normalized_behavior(col: str = "behavior"):
    """Behavior compared without surrounding spaces and case."""
    return F.lower(F.trim(F.col(col)))


def views(events: DataFrame) -> DataFrame:
    return events.filter(normalized_behavior() == VIEW)


def clean(events: DataFrame) -> DataFrame:
    """Valid events, normalised and without exact repeats."""
    b = normalized_behavior()
    return (events.filter(b.isin(*BEHAVIORS))
            .select("user_id", "item_id", "category_id", b.alias("behavior"), "ts")
            .dropDuplicates())


def quarantine(events: DataFrame) -> DataFrame:
    """Invalid events with a reason: null or unknown behavior."""
    b = normalized_behavior()
    return (events.filter(b.isNull() | ~b.isin(*BEHAVIORS))
            .withColumn("reason", F.when(b.isNull(), F.lit("null behavior"))
                        .otherwise(F.lit("unknown behavior"))))


def hourly_views(events: DataFrame) -> DataFrame:
    """``window_start, views`` per epoch-aligned hour with a view."""
    return (views(events).groupBy(bucket_start("ts", HOUR).alias("_h"))
            .agg(F.count(F.lit(1)).alias("views"))
            .select(F.timestamp_seconds("_h").alias("window_start"), "views"))


def hourly_visitors(events: DataFrame) -> DataFrame:
    """``window_start, visitors``: exact distinct viewers per hour."""
    return (views(events).groupBy(bucket_start("ts", HOUR).alias("_h"))
            .agg(F.countDistinct("user_id").alias("visitors"))
            .select(F.timestamp_seconds("_h").alias("window_start"), "visitors"))


def hourly_visitors_approx(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``window_start, visitors_est``: an HLL sketch estimate per hour.

    Each hour keeps one mergeable sketch of at most ``2 ** lg_config_k`` registers, whatever
    the number of users; partial sketches are built in every task and merged after the
    shuffle. Small hours stay in the sketch's exact list and set modes.
    """
    return (views(events).groupBy(bucket_start("ts", HOUR).alias("_h"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k))
                 .alias("visitors_est"))
            .select(F.timestamp_seconds("_h").alias("window_start"), "visitors_est"))


def daily_behavior_counts(events: DataFrame) -> DataFrame:
    """``day, behavior, events``; unknown behaviors kept lower-cased, null its own group."""
    return (events.groupBy(utc_day("ts").alias("day"), normalized_behavior().alias("behavior"))
            .agg(F.count(F.lit(1)).alias("events")))


def hot_categories(events: DataFrame, k: int = 5) -> DataFrame:
    """``day, rank, category_id, views``: the k most viewed categories of each day."""
    counts = (views(events).groupBy(utc_day("ts").alias("day"), "category_id")
              .agg(F.count(F.lit(1)).alias("views")))
    ranked = top_k(counts, ["day"], [F.desc("views"), F.asc("category_id")], k)
    return ranked.select("day", F.col("rank").cast("int"), "category_id", "views")


def hot_items(events: DataFrame, k: int = 3, size: int = HOUR, slide: int = 300) -> DataFrame:
    """``window_end, rank, item_id, views``: the k most viewed items per sliding window."""
    counts = sliding_counts(views(events), "ts", ["item_id"], size, slide)
    ranked = top_k(counts.withColumnRenamed("cnt", "views"), ["window_start"],
                   [F.desc("views"), F.asc("item_id")], k)
    return ranked.select(F.timestamp_seconds(F.col("window_start") + size).alias("window_end"),
                         F.col("rank").cast("int"), "item_id", "views")
