"""Plan checks: the built-in batch jobs run without Python and without gathering rows into
a single partition."""

import pytest

from rivulet.plans import events, sensors, words

PYTHON_NODES = ("EvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsIn", "PythonUDF",
                "ArrowEvalPython", "FlatMapCoGroupsIn")

BATCH_JOBS = [
    words.batch_word_count, words.tokenize_space, words.tokenize_whitespace,
    words.rolling_word_count, words.tumbling_word_count,
    sensors.parse_readings, sensors.malformed_readings, sensors.line_lengths,
    sensors.explode_fields, sensors.filter_prefix, sensors.line_fan_out, sensors.project_reading,
    sensors.route_tags, sensors.select_high, sensors.select_low, sensors.select_all,
    sensors.threshold_routing, sensors.union_all_routes, sensors.connect_streams,
    sensors.temperature_status_feed_batch, sensors.running_max_temperature_batch,
    sensors.running_max_latest_time_batch, sensors.level_from_deltas,
    sensors.out_of_order_readings, sensors.unknown_sensor_ids, sensors.sensor_window_stats,
    sensors.sensor_latest_batch,
    events.hot_items_window, events.page_views_hourly, events.unique_visitors_hourly,
    events.unique_visitors_hourly_approx, events.behavior_counts_daily,
    events.hot_categories_daily, events.user_behavior_clean, events.ad_clicks_by_province_window,
    events.ad_click_blacklist, events.ad_clicks_filtered_daily, events.login_fail_counts_daily,
    events.login_fail_alerts, events.order_pay_timeout, events.order_receipt_match,
    events.access_log_parse, events.hot_pages_window,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_job_stays_in_the_jvm_and_parallel(spark, sf_mid, job):
    plan = _plan(job(spark, sf_mid))
    assert not [n for n in PYTHON_NODES if n in plan], plan
    assert "SinglePartition" not in plan, plan


def test_keyless_running_max_gathers_only_chunk_totals(spark, sf_mid):
    plan = _plan(events.late_access_lines(spark, sf_mid))
    assert not [n for n in PYTHON_NODES if n in plan]
    # the one single-partition exchange carries one row per chunk of the log
    single = [line for line in plan.split("\n") if "SinglePartition" in line]
    assert len(single) == 1
    below = plan.split("SinglePartition", 1)[1]
    assert "HashAggregate" in below.split("Exchange", 1)[0] or "Aggregate" in below


def test_scans_read_only_needed_columns(spark, sf_mid):
    plan = _plan(events.unique_visitors_hourly(spark, sf_mid))
    assert "ReadSchema: struct<user_id:bigint,behavior:string,ts:bigint>" in plan
    plan = _plan(sensors.filter_prefix(spark, sf_mid))
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan
