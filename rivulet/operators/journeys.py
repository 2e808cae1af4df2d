"""What users do over time: visits, the way to a purchase, and break-ins.

Times are epoch seconds. Rows are first reduced to a bounded number per user and span of time, so
that a user with a large part of all rows does not land in one task with all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.clickstream import normalized_behavior
from rivulet.operators.prefix import ROWS_BEFORE, chunked_running, span_chunk

DAY = 86_400


def sessions(events: DataFrame, gap: int = 1800) -> DataFrame:
    """``user_id, start_ts, end_ts, events, views, buys``: visits, cut where ``gap`` seconds pass.

    Rows in one span of ``gap`` seconds always belong to one visit, so only spans are ordered.
    """
    behavior = normalized_behavior()
    spans = events.groupBy("user_id", F.floor(F.col("ts") / gap).alias("span")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("events"),
        F.count_if(behavior == "pv").alias("views"), F.count_if(behavior == "buy").alias("buys"))
    in_time = Window.partitionBy("user_id").orderBy("span")
    starts = F.col("start_ts") - F.lag("end_ts").over(in_time) >= gap
    return (spans.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int"))
            .withColumn("visit", F.sum("starts").over(in_time)).groupBy("user_id", "visit")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 *[F.sum(name).alias(name) for name in ("events", "views", "buys")])
            .drop("visit"))


def last_click_before_purchase(events: DataFrame, clicks: DataFrame, within: int = DAY) -> DataFrame:
    """``user_id, item_id, buy_ts, ad_id, click_ts``: each purchase with its buyer's latest ad click.

    Clicks count up to ``within`` seconds before the purchase; of clicks at one time, the least ad.
    Each click is dealt to its own span of that length and the next, so a span sees all it needs. The latest
    click so far is a running maximum, which reads a span's rows once; if it is too old, so are all others.
    """
    span = F.floor(F.col("ts") / within)
    bought = (events.where(normalized_behavior() == "buy").select("user_id", "item_id", "ts").distinct()
              .select("user_id", span.alias("span"), "ts", "item_id", F.lit(None).cast("struct<ad_id:long,ts:long>").alias("click")))
    clicked = (clicks.groupBy("user_id", "ts").agg(F.min("ad_id").alias("ad_id"))
               .select("user_id", F.explode(F.array(span, span + 1)).alias("span"), "ts",
                       F.lit(None).cast("long").alias("item_id"), F.struct("ad_id", "ts").alias("click")))
    up_to_now = Window.partitionBy("user_id", "span").orderBy("ts").rangeBetween(Window.unboundedPreceding, 0)
    latest = F.max(F.when(F.col("click").isNotNull(), F.struct("click.ts", "click.ad_id"))).over(up_to_now)
    latest = F.when(latest["ts"] >= F.col("ts") - within, latest)
    return (bought.union(clicked).withColumn("latest", latest).where("click is null")
            .select("user_id", "item_id", F.col("ts").alias("buy_ts"), "latest.ad_id", F.col("latest.ts").alias("click_ts")))


def category_funnel(events: DataFrame) -> DataFrame:
    """``category_id, viewers, carters, buyers``: users who viewed, then filled a cart, then bought."""
    who, behavior = ["user_id", "category_id"], normalized_behavior()
    ends = (events.groupBy(*who).agg(F.min(F.when(behavior == "pv", F.col("ts"))).alias("viewed"),
                                     F.max(F.when(behavior == "buy", F.col("ts"))).alias("bought"))
            .where("viewed is not null"))
    carts = events.where(behavior == "cart").select(*who, "ts").distinct()
    filled = carts.join(ends, who).where("ts >= viewed").groupBy(*who).agg(
        F.max(F.coalesce(F.col("bought") >= F.col("ts"), F.lit(False))).alias("buyer"))
    return (ends.join(filled, who, "left").groupBy("category_id")
            .agg(F.count("*").alias("viewers"), F.count("buyer").alias("carters"),
                 F.count_if("buyer").alias("buyers")))


def breaches(logins: DataFrame, least: int = 3) -> DataFrame:
    """``user_id, success_ts, first_fail_ts, fails``: logins right after ``least`` or more failures.

    Repeated rows count once; at one time, failures come before successes.
    """
    status = F.lower(F.trim("status"))
    seconds = (logins.select("user_id", "ip", "ts", status.alias("status")).where("status in ('fail', 'success')")
               .distinct().groupBy("user_id", "ts")
               .agg(F.count_if(F.col("status") == "fail").alias("fails"),
                    F.max(F.col("status") == "success").alias("success")))
    before = Window.partitionBy("user_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    runs = seconds.withColumn("run", F.coalesce(F.count_if("success").over(before), F.lit(0)))
    return (runs.groupBy("user_id", "run")
            .agg(F.max(F.when(F.col("success"), F.col("ts"))).alias("success_ts"),
                 F.min(F.when(F.col("fails") > 0, F.col("ts"))).alias("first_fail_ts"), F.sum("fails").alias("fails"))
            .where((F.col("fails") >= least) & F.col("success_ts").isNotNull()).drop("run"))


def retention(events: DataFrame) -> DataFrame:
    """``cohort_day, day_no, users, share``: of the shoppers first seen on a day, those active later.

    Days are UTC dates; ``day_no`` counts from the first one, and ``share`` is of all shoppers of that day.
    """
    active = events.select("user_id", F.floor(F.col("ts") / DAY).alias("day")).distinct()
    first = active.groupBy("user_id").agg(F.min("day").alias("first"))
    users = (active.join(first, "user_id").groupBy("first", (F.col("day") - F.col("first")).cast("int").alias("day_no"))
             .agg(F.count("*").alias("users")))
    everyone = F.max("users").over(Window.partitionBy("first"))  # all are there on the day itself
    return users.select(F.date_from_unix_date(F.col("first").cast("int")).alias("cohort_day"), "day_no", "users",
                        (F.col("users") / everyone).alias("share"))


def password_sprays(logins: DataFrame, within: int = 3600, least: int = 3) -> DataFrame:
    """``ip, alert_ts, first_fail_ts, accounts``: addresses whose failures hit ``least`` accounts or more.

    Failures of the last ``within`` seconds count, both ends included, and repeated rows once. An alert comes
    when the number of accounts reaches ``least`` after a failure at which it was lower.

    An account counts from each of its failures to its next one, or until the time is up, so the number is a running
    sum of arrivals and departures. It is found span by span; each failure is known in its own span and the next.
    """
    failed = (logins.where((F.lower(F.trim("status")) == "fail") & F.col("ip").isNotNull())
              .select("ip", "user_id", "ts").distinct())
    span = F.floor(F.col("ts") / within)
    dealt = failed.select("*", span.alias("own"), F.explode(F.array(span, span + 1)).alias("span"))
    following = F.lead("ts").over(Window.partitionBy("ip", "span", "user_id").orderBy("ts"))
    gone = F.least(F.coalesce(following, F.col("ts") + within + 1), F.col("ts") + within + 1)
    changes = dealt.withColumn("gone", gone).select(
        "ip", "span", F.inline(F.array(
            F.struct("ts", F.lit(1).alias("change"), F.col("ts").alias("failed"), (F.col("own") == F.col("span")).alias("shown")),
            F.struct(F.col("gone").alias("ts"), F.lit(-1).alias("change"), F.lit(None).cast("long").alias("failed"),
                     F.lit(False).alias("shown")))))
    moments = changes.groupBy("ip", "span", "ts").agg(
        F.sum("change").alias("change"), F.max("failed").alias("failed"), F.max("shown").alias("shown"))
    in_time = Window.partitionBy("ip", "span").orderBy("ts")
    counted = (moments.withColumn("accounts", F.sum("change").over(in_time))
               .withColumn("first_fail_ts", F.min("failed").over(in_time.rangeBetween(-within, 0)))
               .where("shown").select("ip", "ts", "first_fail_ts", "accounts"))
    known = chunked_running(counted, ["ip"], ["ts"], span_chunk("ts", DAY), {"before": ("last", F.col("accounts"))}, ROWS_BEFORE)
    return known.where((F.col("accounts") >= least) & (F.coalesce("before", F.lit(0)) < least)).select(
        "ip", F.col("ts").alias("alert_ts"), "first_fail_ts", "accounts")
