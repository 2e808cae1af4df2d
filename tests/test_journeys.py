import datetime as dt
import os

import pytest

from rivulet.operators import journeys, keywords, outages
from rivulet.plans import journeys as plans
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (plans.user_sessions, plans.USER_SESSIONS_SQL),
    (plans.ad_purchase_attribution, plans.AD_PURCHASE_ATTRIBUTION_SQL),
    (plans.category_purchase_funnel, plans.CATEGORY_PURCHASE_FUNNEL_SQL),
    (plans.login_breach_alerts, plans.LOGIN_BREACH_ALERTS_SQL),
    (plans.sensor_outages, plans.SENSOR_OUTAGES_SQL),
    (plans.document_keywords, plans.DOCUMENT_KEYWORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    base = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, base), sql, base, rel=1e-9)


def test_visit_ends_after_exactly_the_gap(spark):
    rows = [(1, "pv", 1000), (1, " BUY", 2799), (1, None, 4599), (2, "pv", 5)]
    df = spark.createDataFrame(rows, "user_id long, behavior string, ts long")
    assert sorted(rows_of(journeys.sessions(df))) == [
        (1, 1000, 2799, 2, 1, 1), (1, 4599, 4599, 1, 0, 0), (2, 5, 5, 1, 1, 0)]


def test_breach_counts_failures_since_the_last_success(spark):
    # login attempts made up for the test
    rows = [(1, "fail", t) for t in (1, 2, 3)] + [(1, "success", 3), (1, "fail", 4), (1, "success", 5)]
    df = spark.createDataFrame([(u, None, s, t) for u, s, t in rows],
                               "user_id long, ip string, status string, ts long")
    assert rows_of(journeys.breaches(df)) == [(1, 3, 1, 3)]


def test_last_click_counts_for_a_day_and_ties_go_to_the_smaller_ad(spark):
    bought = [(1, 7, "buy", 100_000), (1, 7, "buy", 100_000), (1, 8, "Buy ", 186_400), (2, 7, "buy", 5), (1, 9, "pv", 5)]
    clicks = [(1, 30, 13_600), (1, 20, 100_000), (1, 21, 100_000), (1, 40, 100_001), (2, 50, 6)]
    found = journeys.last_click_before_purchase(
        spark.createDataFrame(bought, "user_id long, item_id long, behavior string, ts long"),
        spark.createDataFrame(clicks, "user_id long, ad_id long, ts long"))
    assert sorted(rows_of(found), key=str) == [
        (1, 7, 100_000, 20, 100_000), (1, 8, 186_400, 40, 100_001), (2, 7, 5, None, None)]


def test_funnel_follows_the_order_of_actions(spark):
    rows = [(1, 5, "pv", 1), (1, 5, "cart", 2), (1, 5, "buy", 3), (2, 5, "pv", 1), (2, 5, "buy", 2), (2, 5, "cart", 3),
            (3, 5, "cart", 1), (3, 5, "pv", 2), (4, 5, "cart", 1), (4, 6, "PV", 1)]
    found = journeys.category_funnel(spark.createDataFrame(rows, "user_id long, category_id long, behavior string, ts long"))
    assert sorted(rows_of(found)) == [(5, 3, 2, 1), (6, 1, 0, 0)]


def test_keywords_of_two_documents(spark):
    docs = spark.createDataFrame([(1, "the cat the mat"), (2, "the  dog"), (3, None), (4, " ")], "doc_id long, text string")
    assert sorted(rows_of(keywords.keywords(docs, 2))) == [
        (1, 1, "cat", 1, 0.693147), (1, 2, "mat", 1, 0.693147), (2, 1, "dog", 1, 0.693147), (2, 2, "the", 1, 0.0)]


def test_silences_between_after_and_without_readings(spark):
    at = lambda seconds: dt.datetime(2026, 3, 2) + dt.timedelta(seconds=seconds)
    readings = spark.createDataFrame([("a", at(0)), ("a", at(3600)), ("a", at(7201)), ("b", at(9000))], "id string, arrived_at timestamp")
    lines = spark.createDataFrame([(at(10_801),)], "arrived_at timestamp")
    sensors = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], "sensor_id string, site string")
    assert sorted(rows_of(outages.silences(readings, lines, sensors)), key=str) == [
        ("a", "x", at(3600), at(7201)), ("c", "y", None, None)]


def test_last_click_reads_a_span_once(spark):
    events = spark.createDataFrame([(1, 7, "buy", 5)], "user_id long, item_id long, behavior string, ts long")
    clicks = spark.createDataFrame([(1, 2, 3)], "user_id long, ad_id long, ts long")
    plan = journeys.last_click_before_purchase(events, clicks)._jdf.queryExecution().toString()
    assert "unboundedpreceding" in plan and "RangeFrame, -" not in plan


def test_common_and_rare_words_are_scored_alike(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"all {'few' if i < 3 else 'most'} only{i} all") for i in range(9)] + [(0, "all again")],
                                 "doc_id long, text string")
    found = []
    for common in (0, 2, 100):  # no word is common, some are, all are
        monkeypatch.setattr(keywords, "COMMON", common)
        found.append(sorted(rows_of(keywords.keywords(docs))))
    assert found[0] == found[1] == found[2]
    assert found[0][:4] == [(0, 1, "again", 1, 2.197225), (0, 2, "only0", 1, 2.197225), (0, 3, "few", 1, 1.098612),
                            (0, 4, "all", 3, 0.0)]
