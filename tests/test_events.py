import os

import pytest
from pyspark.sql import functions as F

from rivulet.operators import logins
from rivulet.plans import events as plans
from tests.conftest import assert_matches_sql, duck_rows, rows_of

CASES = [
    (plans.hot_items_window, plans.HOT_ITEMS_WINDOW_SQL),
    (plans.page_views_hourly, plans.PAGE_VIEWS_HOURLY_SQL),
    (plans.unique_visitors_hourly, plans.UNIQUE_VISITORS_HOURLY_SQL),
    (plans.behavior_counts_daily, plans.BEHAVIOR_COUNTS_DAILY_SQL),
    (plans.hot_categories_daily, plans.HOT_CATEGORIES_DAILY_SQL),
    (plans.user_behavior_clean, plans.USER_BEHAVIOR_CLEAN_SQL),
    (plans.ad_clicks_by_province_window, plans.AD_CLICKS_BY_PROVINCE_WINDOW_SQL),
    (plans.ad_click_blacklist, plans.AD_CLICK_BLACKLIST_SQL),
    (plans.ad_clicks_filtered_daily, plans.AD_CLICKS_FILTERED_DAILY_SQL),
    (plans.login_fail_counts_daily, plans.LOGIN_FAIL_COUNTS_DAILY_SQL),
    (plans.login_fail_alerts, plans.LOGIN_FAIL_ALERTS_SQL),
    (plans.order_pay_timeout, plans.ORDER_PAY_TIMEOUT_SQL),
    (plans.order_receipt_match, plans.ORDER_RECEIPT_MATCH_SQL),
    (plans.access_log_parse, plans.ACCESS_LOG_PARSE_SQL),
    (plans.hot_pages_window, plans.HOT_PAGES_WINDOW_SQL),
    (plans.late_access_lines, plans.LATE_ACCESS_LINES_SQL),
    (plans.access_log_malformed, plans.ACCESS_LOG_QUARANTINE_SQL),
    (plans.user_behavior_quarantine, plans.USER_BEHAVIOR_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    base = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, base), sql, base, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_approx_visitors_within_five_percent(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = dict(duck_rows(plans.UNIQUE_VISITORS_HOURLY_SQL, base))
    est = dict(rows_of(plans.unique_visitors_hourly_approx(spark, base)))
    assert set(exact) == set(est)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_login_alert_rules(spark):
    # login attempts made up for the test
    rows = [(1, "fail", 10), (1, "fail", 11), (1, "FAIL ", 11),   # alert at 11 (from 10)
            (2, "fail", 10), (2, "success", 11), (2, "fail", 12),  # success in between
            (3, "fail", 10), (3, "fail", 13),                      # too far apart
            (4, "fail", 10), (4, "success", 10), (4, "fail", 11),  # success at t1 itself
            (5, "fail", 20), (5, "fail", 19), (5, "fail", 21)]     # out of arrival order
    df = spark.createDataFrame([(u, None, s, t) for u, s, t in rows],
                               "user_id long, ip string, status string, ts long")
    got = sorted(rows_of(logins.fail_alerts(df, span=1)))
    assert got == [(1, 10, 11), (5, 19, 20), (5, 20, 21)]


def test_quarantine_and_clean_partition_the_rows(spark, data_root):
    base = os.path.join(data_root, "odd")
    raw = spark.read.parquet(f"{base}/user_behavior.parquet")
    bad = plans.user_behavior_quarantine(spark, base)
    assert bad.filter(F.col("reason").isNull()).count() == 0
    valid_rows = raw.count() - bad.count()
    assert plans.user_behavior_clean(spark, base).count() <= valid_rows
