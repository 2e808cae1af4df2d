import os

import pytest

from rivulet.operators import readings as ops
from rivulet.operators import routing, sensors
from rivulet.plans import sensors as plans
from tests.conftest import assert_matches_sql, assert_same_bag, rows_of

CASES = [
    (plans.parse_readings, plans.PARSE_READINGS_SQL),
    (plans.line_lengths, plans.LINE_LENGTHS_SQL),
    (plans.explode_fields, plans.EXPLODE_FIELDS_SQL),
    (plans.filter_prefix, plans.FILTER_PREFIX_SQL),
    (plans.line_fan_out, plans.LINE_FAN_OUT_SQL),
    (plans.project_reading, plans.PROJECT_READING_SQL),
    (plans.route_tags, plans.ROUTE_TAGS_SQL),
    (plans.select_high, plans.SELECT_HIGH_SQL),
    (plans.select_low, plans.SELECT_LOW_SQL),
    (plans.select_all, plans.SELECT_ALL_SQL),
    (plans.threshold_routing, plans.THRESHOLD_ROUTING_SQL),
    (plans.union_all_routes, plans.UNION_ALL_ROUTES_SQL),
    (plans.connect_streams, plans.CONNECT_STREAMS_SQL),
    (plans.temperature_status_feed_batch, plans.TEMPERATURE_STATUS_FEED_SQL),
    (plans.running_max_temperature_batch, plans.RUNNING_MAX_FIRST_TIME_SQL),
    (plans.running_max_latest_time_batch, plans.RUNNING_MAX_LATEST_TIME_SQL),
    (plans.level_from_deltas, plans.LEVEL_FROM_DELTAS_SQL),
    (plans.out_of_order_readings, plans.OUT_OF_ORDER_READINGS_SQL),
    (plans.unknown_sensor_ids, plans.UNKNOWN_SENSOR_IDS_SQL),
    (plans.sensor_window_stats, plans.SENSOR_WINDOW_STATS_SQL),
    (plans.sensor_latest_batch, plans.SENSOR_LATEST_SQL),
    (plans.multi_source_labelled_ingest, plans.MULTI_SOURCE_SQL),
    (plans.malformed_readings, plans.PARSE_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    base = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, base), sql, base, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_good_plus_malformed_equals_all_lines(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    total = spark.read.parquet(f"{base}/sensor_lines.parquet").count()
    assert plans.parse_readings(spark, base).count() + plans.malformed_readings(spark, base).count() == total


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, value string")


def test_parse_edge_cases(spark):
    # sensor lines made up for the test, one per parsing rule
    lines = _lines(spark, ["s,1,2.0,extra", "s,1", "s,x,2.0", "", " s , 12 ,\t-1.5e1\r",
                           "s,+3,nan", "s,4,-Infinity", "s,5,inf", "s,6,1d", "s,7,.5", "s,8,30."])
    good = rows_of(ops.readings(lines))
    assert_same_bag(good, [(0, "s", 1, 2.0), (4, " s ", 12, -15.0), (5, "s", 3, float("nan")),
                           (6, "s", 4, float("-inf")), (9, "s", 7, 0.5), (10, "s", 8, 30.0)])
    bad = dict((r[0], r[2]) for r in rows_of(ops.malformed(lines)))
    assert set(bad) == {1, 2, 3, 7, 8}
    assert bad[3] == "empty line" and bad[1] == "fewer than three fields"


def test_strict_parse_fails_on_malformed(spark):
    with pytest.raises(Exception, match="malformed sensor line"):
        ops.readings(_lines(spark, ["s,1,2", "s,x,1"]), strict=True).collect()
    assert len(ops.readings(_lines(spark, ["s,1,2"]), strict=True).collect()) == 1


def test_threshold_edges(spark):
    df = ops.readings(_lines(spark, ["a,1,30.0", "a,2,30.01", "a,3,NaN", "a,4,30"]))
    got = {r[0]: r[1] for r in rows_of(routing.tag_routes(df).select("seq", "tags"))}
    assert got == {0: ["low"], 1: ["high"], 2: ["low"], 3: ["low"]}


def test_running_max_first_versus_latest_time(spark):
    # One key arriving as (10, 5), (40, 9), (20, 7).
    df = ops.readings(_lines(spark, ["k,10,5", "k,40,9", "k,20,7"]))
    first = rows_of(sensors.running_max_first_time(df, span=1).select("seq", "timestamp", "temperature"))
    latest = rows_of(sensors.running_max_latest_time(df, span=1).select("seq", "timestamp", "temperature"))
    assert sorted(first) == [(0, 10, 5.0), (1, 10, 9.0), (2, 10, 9.0)]
    assert sorted(latest) == [(0, 10, 5.0), (1, 40, 9.0), (2, 20, 9.0)]


def test_running_max_nan_wins(spark):
    df = ops.readings(_lines(spark, ["k,1,5", "k,2,NaN", "k,3,7"]))
    got = sorted(rows_of(sensors.running_max_latest_time(df, span=2).select("seq", "temperature")))
    assert got[0] == (0, 5.0) and all(v != v for _, v in got[1:])


def test_level_from_deltas_golden(spark):
    deltas = spark.createDataFrame([(0, "s", 1.0, 0), (1, "s", -3.0, 1), (2, "t", 1.0, 2),
                                    (3, "u", 2.0, 3), (4, "u", float("nan"), 4), (5, "u", 1.0, 5)],
                                   "seq long, sensor_id string, delta double, emitted_ms long")
    reg = spark.createDataFrame([("s", 60.0), ("t", None), ("u", 10.0)], "sensor_id string, base_temp double")
    got = {r[0]: r[3] for r in rows_of(sensors.level_from_deltas(deltas, reg, span=2))}
    assert got[0] == 61.0 and got[1] == 58.0 and got[2] is None and got[3] == 12.0
    assert got[4] != got[4] and got[5] != got[5]


def test_running_aggregates_do_not_depend_on_chunking(spark, sf_mid):
    df = plans.parsed_readings(spark, sf_mid)
    a = rows_of(sensors.running_max_first_time(df, span=7))
    b = rows_of(sensors.running_max_first_time(df, span=1 << 40))
    assert_same_bag(a, b)
    c = rows_of(sensors.out_of_order(df, span=5))
    d = rows_of(sensors.out_of_order(df, span=1 << 40))
    assert_same_bag(c, d)


def test_rolling_rows_equal_input_rows(spark, sf_mid):
    df = plans.parsed_readings(spark, sf_mid)
    assert sensors.running_max_latest_time(df).count() == df.count()


def test_fan_out_is_one_scan(spark, sf_mid):
    plan = plans.line_fan_out(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "Generate" in plan and "Union" not in plan


def test_filter_prefix_is_pushed_to_scan(spark, sf_mid):
    plan = plans.filter_prefix(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(value,sensor_1)" in plan
