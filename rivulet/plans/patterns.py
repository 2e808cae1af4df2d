"""Jobs that look for patterns: purchases and tastes, ways through the web site, drifting sensors, even
series, quantiles, frequent words, returning shoppers and an index of the text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import access_log, baskets, journeys, series, site_paths, text_index as index
from rivulet.operators.sensors import finite
from rivulet.plans.sensors import READINGS_CTE, parsed_readings
from rivulet.session import ship_package, stored, work_dir
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming import frequent

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE lower(trim(behavior)) = 'buy'),
p AS (SELECT a.item_id, o.item_id AS other_item_id, count(*) AS buyers
      FROM b a JOIN b o ON a.user_id = o.user_id AND a.item_id <> o.item_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS rank FROM p)
SELECT item_id, rank::INTEGER AS rank, other_item_id, buyers FROM r WHERE rank <= 5
"""

READINGS_ON_A_GRID_SQL = f"""
WITH {READINGS_CTE},
r AS (SELECT id, timestamp AS t, arg_max(temperature, seq) AS v FROM readings WHERE isfinite(temperature) GROUP BY 1, 2),
p AS (SELECT *, lead(t) OVER w AS t2, lead(v) OVER w AS v2 FROM r WINDOW w AS (PARTITION BY id ORDER BY t)),
m AS (SELECT *, unnest(range(((t + 59999) // 60000) * 60000,
                             CASE WHEN t2 - t <= 3600000 THEN t2 ELSE t + 1 END, 60000)) AS m FROM p)
SELECT id, m AS timestamp, CASE WHEN m = t THEN v ELSE v + (v2 - v) * (m - t) / (t2 - t) END AS temperature FROM m
"""

#: Both sums of a sensor, from running totals and their lowest points.
SENSOR_DRIFT_ALERTS_SQL = f"""
WITH {READINGS_CTE},
r AS (SELECT seq, id, temperature - avg(temperature) OVER (PARTITION BY id) AS above
      FROM readings WHERE isfinite(temperature)),
s AS (SELECT seq, id, 'up' AS direction, above - 4 AS step FROM r UNION ALL SELECT seq, id, 'down', -above - 4 FROM r),
c AS (SELECT *, sum(step) OVER (PARTITION BY id, direction ORDER BY seq) AS total FROM s),
d AS (SELECT seq, id, direction,
             total - least(0, min(total) OVER (PARTITION BY id, direction ORDER BY seq)) AS drift FROM c),
e AS (SELECT *, lag(drift, 1, 0) OVER (PARTITION BY id, direction ORDER BY seq) AS before FROM d)
SELECT seq, id, direction, drift FROM e WHERE drift > 40 AND before <= 40
"""

SHOPPER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, ts // 86400 AS day FROM user_behavior),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first FROM a),
n AS (SELECT first, (day - first)::INTEGER AS day_no, count(*) AS users FROM f GROUP BY 1, 2)
SELECT DATE '1970-01-01' + first::INTEGER AS cohort_day, day_no, users,
       users / (SELECT count(DISTINCT user_id) FROM f WHERE f.first = n.first) AS share FROM n
"""

PASSWORD_SPRAY_ALERTS_SQL = """
WITH f AS (SELECT DISTINCT ip, user_id, ts FROM login_events WHERE lower(trim(status)) = 'fail' AND ip IS NOT NULL),
t AS (SELECT DISTINCT ip, ts FROM f),
c AS (SELECT t.ip, t.ts, min(f.ts) AS first_fail_ts, count(DISTINCT user_id) AS accounts
      FROM t JOIN f ON f.ip = t.ip AND f.ts BETWEEN t.ts - 3600 AND t.ts GROUP BY 1, 2),
b AS (SELECT *, lag(accounts, 1, 0) OVER (PARTITION BY ip ORDER BY ts) AS before FROM c)
SELECT ip, ts AS alert_ts, first_fail_ts, accounts FROM b WHERE accounts >= 3 AND before < 3
"""

TEXT_INDEX_SQL = r"""
WITH w AS (SELECT file_path, line_no, unnest(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+')) AS word FROM word_lines)
SELECT word, file_path, count(*) AS occurrences, list_sort(list_distinct(list(line_no))) AS lines
FROM w WHERE word <> '' GROUP BY 1, 2
"""


def items_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each item, the five others that most of its buyers bought too."""
    return baskets.bought_together(read_table(spark, base_dir, "user_behavior"))


def item_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten items for each user that suit their taste and that they have not bought."""
    ship_package(spark)
    return baskets.recommend(read_table(spark, base_dir, "user_behavior"))


def _finite_readings(spark: SparkSession, base_dir: str, keep=("seq",)) -> DataFrame:
    """Parsed once and stored, since the jobs below read them more than once."""
    return stored(finite(parsed_readings(spark, base_dir, keep)), "finite-readings")


def sensor_drift_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where small deviations of one sensor from its mean have added up to over 40 degrees."""
    return series.drift_alerts(_finite_readings(spark, base_dir))


def readings_on_a_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """One temperature for each sensor and minute, so that sensors can be compared."""
    return series.on_grid(finite(parsed_readings(spark, base_dir)))


def temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile for each sensor, from a stored summary for each day."""
    readings = finite(parsed_readings(spark, base_dir, ["arrived_at"]))
    summaries = os.path.join(work_dir(spark, "temperature-summaries"), "days")
    series.daily_summaries(readings).write.partitionBy("day").parquet(summaries)
    return series.quantiles(spark.read.parquet(summaries), {"p50": 0.5, "p95": 0.95, "p99": 0.99})


def page_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pages of the web site, ranked by how visitors move between them."""
    return site_paths.page_importance(access_log.requests(read_table(spark, base_dir, "access_log")))


def frequent_page_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths of two or more pages that visitors take again and again."""
    return site_paths.frequent_paths(access_log.requests(read_table(spark, base_dir, "access_log")))


def frequent_words_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that make up over a thousandth of the streamed lines, found in fixed memory."""
    work = work_dir(spark, "frequent-words")
    table = os.path.join(work, "table")
    frequent.track_frequent_words(spark, stream_table(spark, base_dir, "word_lines"), table, os.path.join(work, "checkpoint"))
    return frequent.frequent_words(spark, table)


def shopper_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the shoppers first seen on a day come back on each later day."""
    return journeys.retention(read_table(spark, base_dir, "user_behavior"))


def password_spray_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses from which logins to several accounts fail within an hour."""
    return journeys.password_sprays(read_table(spark, base_dir, "login_events"))


def text_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each word the files and lines that hold it, from an index stored for look-ups."""
    folder = os.path.join(work_dir(spark, "text-index"), "index")
    index.write_index(read_table(spark, base_dir, "word_lines"), folder)
    return index.read_index(spark, folder)
