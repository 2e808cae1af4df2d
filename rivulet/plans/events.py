"""Jobs over the event logs: shop clickstream, ad clicks, logins, orders, receipts and the
web server log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import access_log, ads, clickstream, logins, orders
from rivulet.sources.tables import read_table

_VIEW = "lower(trim(behavior)) = 'pv'"
_DAY = "(DATE '1970-01-01' + (floor(ts / 86400))::INTEGER)"

HOT_ITEMS_WINDOW_SQL = f"""
WITH w AS (SELECT (floor(ts / 300)::BIGINT - j) * 300 AS ws, item_id
           FROM user_behavior CROSS JOIN range(0, 12) r(j) WHERE {_VIEW}),
c AS (SELECT ws, item_id, count(*)::BIGINT AS views FROM w GROUP BY ws, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, item_id) AS rk FROM c)
SELECT make_timestamp((ws + 3600) * 1000000) AS window_end, rk::INTEGER AS rank, item_id, views
FROM r WHERE rk <= 3
"""

PAGE_VIEWS_HOURLY_SQL = f"""
SELECT make_timestamp(floor(ts / 3600)::BIGINT * 3600 * 1000000) AS window_start,
       count(*)::BIGINT AS views
FROM user_behavior WHERE {_VIEW} GROUP BY 1
"""

UNIQUE_VISITORS_HOURLY_SQL = f"""
SELECT make_timestamp(floor(ts / 3600)::BIGINT * 3600 * 1000000) AS window_start,
       count(DISTINCT user_id)::BIGINT AS visitors
FROM user_behavior WHERE {_VIEW} GROUP BY 1
"""

BEHAVIOR_COUNTS_DAILY_SQL = f"""
SELECT {_DAY} AS day, lower(trim(behavior)) AS behavior, count(*)::BIGINT AS events
FROM user_behavior GROUP BY 1, 2
"""

HOT_CATEGORIES_DAILY_SQL = f"""
WITH c AS (SELECT {_DAY} AS day, category_id, count(*)::BIGINT AS views
           FROM user_behavior WHERE {_VIEW} GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, category_id) AS rk FROM c)
SELECT day, rk::INTEGER AS rank, category_id, views FROM r WHERE rk <= 5
"""

USER_BEHAVIOR_CLEAN_SQL = """
SELECT DISTINCT user_id, item_id, category_id, lower(trim(behavior)) AS behavior, ts
FROM user_behavior WHERE lower(trim(behavior)) IN ('pv', 'cart', 'fav', 'buy')
"""

AD_CLICKS_BY_PROVINCE_WINDOW_SQL = """
SELECT make_timestamp((ws + 3600) * 1000000) AS window_end, province, count(*)::BIGINT AS clicks
FROM (SELECT (floor(ts / 300)::BIGINT - j) * 300 AS ws, lower(province) AS province
      FROM ad_clicks CROSS JOIN range(0, 12) r(j))
GROUP BY ws, province
"""

AD_CLICK_BLACKLIST_SQL = f"""
SELECT user_id, ad_id, {_DAY} AS day, count(*)::BIGINT AS clicks
FROM ad_clicks GROUP BY 1, 2, 3 HAVING count(*) > 100
"""

AD_CLICKS_FILTERED_DAILY_SQL = f"""
WITH d AS (SELECT user_id, ad_id, {_DAY} AS day, lower(province) AS province FROM ad_clicks),
bad AS (SELECT user_id, ad_id, day FROM d GROUP BY 1, 2, 3 HAVING count(*) > 100)
SELECT day, province, count(*)::BIGINT AS clicks
FROM d WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.user_id = d.user_id AND b.ad_id = d.ad_id
                                                AND b.day = d.day)
GROUP BY day, province
"""

LOGIN_FAIL_COUNTS_DAILY_SQL = f"""
SELECT user_id, {_DAY} AS day,
       count(*) FILTER (WHERE lower(trim(status)) = 'fail')::BIGINT AS fails,
       count(*) FILTER (WHERE lower(trim(status)) = 'success')::BIGINT AS successes
FROM login_events WHERE lower(trim(status)) IN ('fail', 'success')
GROUP BY 1, 2
"""

LOGIN_FAIL_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, lower(trim(status)) AS st FROM login_events
           WHERE lower(trim(status)) IN ('fail', 'success')),
f AS (SELECT user_id, ts FROM e WHERE st = 'fail'),
c AS (SELECT f2.user_id, f2.ts AS t2, max(f1.ts) AS t1
      FROM f f2 JOIN f f1 ON f1.user_id = f2.user_id AND f1.ts < f2.ts AND f1.ts >= f2.ts - 2
      GROUP BY 1, 2)
SELECT user_id, t1 AS first_fail_ts, t2 AS alert_ts FROM c
WHERE NOT EXISTS (SELECT 1 FROM e s WHERE s.user_id = c.user_id AND s.st = 'success'
                                      AND s.ts BETWEEN c.t1 AND c.t2)
"""

ORDER_PAY_TIMEOUT_SQL = """
SELECT order_id, create_ts, pay_ts,
       CASE WHEN create_ts IS NULL THEN 'no_create' WHEN pay_ts IS NULL THEN 'timeout'
            WHEN pay_ts - create_ts <= 900 THEN 'paid' ELSE 'paid_late' END AS status
FROM (SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS create_ts,
             min(ts) FILTER (WHERE event_type = 'pay') AS pay_ts
      FROM order_events WHERE event_type IN ('create', 'pay') GROUP BY order_id)
"""

ORDER_RECEIPT_MATCH_SQL = """
WITH p AS (SELECT tx_id, min(ts) AS pay_ts FROM order_events
           WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '' GROUP BY tx_id),
r AS (SELECT tx_id, min(ts) AS receipt_ts, min(channel) AS channel FROM receipts GROUP BY tx_id)
SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, pay_ts, receipt_ts, channel,
       CASE WHEN pay_ts IS NOT NULL AND receipt_ts IS NOT NULL THEN 'matched'
            WHEN pay_ts IS NOT NULL THEN 'pay_only' ELSE 'receipt_only' END AS status
FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id
"""

_ACCESS_REQUESTS = """
SELECT seq, f[1] AS ip,
       make_timestamp(epoch_us(try_strptime(f[4] || ' ' || f[5], '%d/%m/%Y:%H:%M:%S %z')))
         AS event_time,
       f[6] AS method, f[7] AS url
FROM (SELECT seq, value,
             CASE WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(value, ' '), ' ') END AS f
      FROM access_log WHERE value <> '')
WHERE len(f) >= 7
"""

ACCESS_LOG_PARSE_SQL = f"SELECT * FROM ({_ACCESS_REQUESTS}) WHERE event_time IS NOT NULL"

ACCESS_LOG_QUARANTINE_SQL = """
SELECT seq, value AS text, reason FROM (
  SELECT seq, value,
         CASE WHEN value IS NULL OR value = '' THEN 'empty line'
              WHEN len(f) < 7 THEN 'fewer than seven fields'
              WHEN try_strptime(f[4] || ' ' || f[5], '%d/%m/%Y:%H:%M:%S %z') IS NULL
                THEN 'unreadable time' END AS reason
  FROM (SELECT seq, value,
               CASE WHEN value = '' THEN ['']
                    WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(value, ' '), ' ') END AS f
        FROM access_log))
WHERE reason IS NOT NULL
"""

USER_BEHAVIOR_QUARANTINE_SQL = """
SELECT *, CASE WHEN behavior IS NULL THEN 'null behavior' ELSE 'unknown behavior' END AS reason
FROM user_behavior
WHERE behavior IS NULL OR lower(trim(behavior)) NOT IN ('pv', 'cart', 'fav', 'buy')
"""

HOT_PAGES_WINDOW_SQL = f"""
WITH q AS (SELECT epoch(event_time)::BIGINT AS t, split_part(url, '?', 1) AS page
           FROM ({ACCESS_LOG_PARSE_SQL})),
c AS (SELECT (floor(t / 60)::BIGINT - j) * 60 AS ws, page, count(*)::BIGINT AS views
      FROM q CROSS JOIN range(0, 10) r(j) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, page) AS rk FROM c)
SELECT make_timestamp((ws + 600) * 1000000) AS window_end, rk::INTEGER AS rank, page, views
FROM r WHERE rk <= 5
"""

LATE_ACCESS_LINES_SQL = f"""
SELECT seq, event_time, max_before,
       ((epoch_us(max_before) - epoch_us(event_time)) // 1000000)::BIGINT AS behind_s
FROM (SELECT seq, event_time,
             max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS max_before
      FROM ({ACCESS_LOG_PARSE_SQL}))
WHERE event_time < max_before - INTERVAL 60 SECOND
"""


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def hot_items_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three viewed items per one-hour window sliding every five minutes."""
    return clickstream.hot_items(_t(spark, base_dir, "user_behavior"))


def page_views_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return clickstream.hourly_views(_t(spark, base_dir, "user_behavior"))


def unique_visitors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return clickstream.hourly_visitors(_t(spark, base_dir, "user_behavior"))


def unique_visitors_hourly_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return clickstream.hourly_visitors_approx(_t(spark, base_dir, "user_behavior"))


def behavior_counts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return clickstream.daily_behavior_counts(_t(spark, base_dir, "user_behavior"))


def hot_categories_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return clickstream.hot_categories(_t(spark, base_dir, "user_behavior"))


def user_behavior_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clickstream.clean(_t(spark, base_dir, "user_behavior"))


def user_behavior_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return clickstream.quarantine(_t(spark, base_dir, "user_behavior"))


def write_user_behavior_clean(spark: SparkSession, base_dir: str, clean_dir: str,
                              quarantine_dir: str) -> None:
    """Write the clean table and the quarantine; rerunning over the same input overwrites
    both with the same rows."""
    user_behavior_clean(spark, base_dir).write.mode("overwrite").parquet(clean_dir)
    user_behavior_quarantine(spark, base_dir).write.mode("overwrite").parquet(quarantine_dir)


def ad_clicks_by_province_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return ads.clicks_by_province_window(_t(spark, base_dir, "ad_clicks"))


def ad_click_blacklist(spark: SparkSession, base_dir: str) -> DataFrame:
    return ads.blacklist(_t(spark, base_dir, "ad_clicks"))


def ad_clicks_filtered_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return ads.filtered_daily_by_province(_t(spark, base_dir, "ad_clicks"))


def login_fail_counts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return logins.daily_counts(_t(spark, base_dir, "login_events"))


def login_fail_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return logins.fail_alerts(_t(spark, base_dir, "login_events"))


def order_pay_timeout(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.pay_timeouts(_t(spark, base_dir, "order_events"))


def order_receipt_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.receipt_match(_t(spark, base_dir, "order_events"), _t(spark, base_dir, "receipts"))


def access_log_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return access_log.requests(_t(spark, base_dir, "access_log"))


def access_log_malformed(spark: SparkSession, base_dir: str) -> DataFrame:
    return access_log.malformed(_t(spark, base_dir, "access_log"))


def hot_pages_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return access_log.hot_pages(access_log.requests(_t(spark, base_dir, "access_log")))


def late_access_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return access_log.late_lines(access_log.requests(_t(spark, base_dir, "access_log")))
