"""Jobs that follow users, sensors and documents: visits, ad credit, purchase funnels, break-ins,
silent sensors and keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import journeys, keywords, outages
from rivulet.plans.sensors import READINGS_CTE, parsed_readings
from rivulet.sources.tables import read_table

USER_SESSIONS_SQL = """
WITH e AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM user_behavior),
v AS (SELECT *, sum(CASE WHEN gap < 1800 THEN 0 ELSE 1 END)
                  OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM e)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(*) FILTER (WHERE lower(trim(behavior)) = 'pv') AS views,
       count(*) FILTER (WHERE lower(trim(behavior)) = 'buy') AS buys
FROM v GROUP BY user_id, visit
"""

AD_PURCHASE_ATTRIBUTION_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id, ts FROM user_behavior WHERE lower(trim(behavior)) = 'buy'),
c AS (SELECT user_id, ts, min(ad_id) AS ad_id FROM ad_clicks GROUP BY 1, 2)
SELECT b.user_id, b.item_id, b.ts AS buy_ts, arg_max(c.ad_id, c.ts) AS ad_id, max(c.ts) AS click_ts
FROM b LEFT JOIN c ON c.user_id = b.user_id AND c.ts BETWEEN b.ts - 86400 AND b.ts GROUP BY 1, 2, 3
"""

CATEGORY_PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, category_id, ts, lower(trim(behavior)) AS b FROM user_behavior),
v AS (SELECT DISTINCT user_id, category_id FROM e WHERE b = 'pv'),
c AS (SELECT DISTINCT c.user_id, c.category_id, c.ts FROM e c JOIN e p USING (user_id, category_id)
      WHERE c.b = 'cart' AND p.b = 'pv' AND c.ts >= p.ts),
s AS (SELECT DISTINCT c.user_id, c.category_id FROM c JOIN e p USING (user_id, category_id)
      WHERE p.b = 'buy' AND p.ts >= c.ts)
SELECT category_id, count(*) AS viewers,
       count(*) FILTER (WHERE (user_id, category_id) IN (SELECT (user_id, category_id) FROM c)) AS carters,
       count(*) FILTER (WHERE (user_id, category_id) IN (SELECT (user_id, category_id) FROM s)) AS buyers
FROM v GROUP BY category_id
"""

LOGIN_BREACH_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ip, ts, lower(trim(status)) AS st FROM login_events),
s AS (SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS last
      FROM (SELECT DISTINCT user_id, ts FROM e WHERE st = 'success'))
SELECT s.user_id, s.ts AS success_ts, min(f.ts) AS first_fail_ts, count(*) AS fails
FROM s JOIN e f ON f.user_id = s.user_id AND f.st = 'fail' AND f.ts <= s.ts AND (last IS NULL OR f.ts > last)
GROUP BY 1, 2 HAVING count(*) >= 3
"""

SENSOR_OUTAGES_SQL = f"""
WITH {READINGS_CTE},
h AS (SELECT DISTINCT r.id, l.arrived_at AS heard FROM readings r JOIN sensor_lines l USING (seq)),
n AS (SELECT id, heard, lead(heard) OVER (PARTITION BY id ORDER BY heard) AS next FROM h)
SELECT sensor_id, site, heard AS silent_from, next AS silent_to FROM sensor_registry LEFT JOIN n ON id = sensor_id
WHERE heard IS NULL
   OR coalesce(next, (SELECT max(arrived_at) FROM sensor_lines)) > heard + INTERVAL 3600 SECOND
"""

DOCUMENT_KEYWORDS_SQL = r"""
WITH w AS (SELECT doc_id, unnest(regexp_split_to_array(text, '[\x20\x09-\x0D]+')) AS word FROM documents),
t AS (SELECT doc_id, word, count(*) AS tf FROM w WHERE word <> '' GROUP BY 1, 2),
d AS (SELECT word, count(*) AS df FROM t GROUP BY 1),
s AS (SELECT doc_id, word, tf, round(tf * ln((SELECT count(DISTINCT doc_id) FROM t) / df), 6) AS score
      FROM t JOIN d USING (word)),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS rk FROM s)
SELECT doc_id, rk::INTEGER AS rank, word, tf, score FROM r WHERE rk <= 10
"""


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shopper's visits, which end after 30 minutes without activity."""
    return journeys.sessions(read_table(spark, base_dir, "user_behavior"))


def ad_purchase_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase with the ad that its buyer clicked last in the 24 hours before."""
    return journeys.last_click_before_purchase(read_table(spark, base_dir, "user_behavior"),
                                               read_table(spark, base_dir, "ad_clicks"))


def category_purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users viewed, then put in the cart, then bought in each category."""
    return journeys.category_funnel(read_table(spark, base_dir, "user_behavior"))


def login_breach_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logins that succeed right after three or more failures, a sign of a guessed password."""
    return journeys.breaches(read_table(spark, base_dir, "login_events"))


def sensor_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """When registered sensors were silent for over an hour, or were never heard."""
    return outages.silences(parsed_readings(spark, base_dir, keep=["arrived_at"]),
                            read_table(spark, base_dir, "sensor_lines"), read_table(spark, base_dir, "sensor_registry"))


def document_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words that set each document apart most from the others."""
    return keywords.keywords(read_table(spark, base_dir, "documents"))
