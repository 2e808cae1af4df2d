"""Stream jobs over tables that are stored as folders of files."""

import os

import pyarrow.parquet as pq
import pytest

from rivulet.plans import streams as plans
from tests.conftest import assert_same_bag, rows_of

JOBS = [
    plans.ad_click_limit_alerts,
    plans.sensor_latest_upsert,
    plans.word_count_upsert,
    plans.unique_visitors_hourly_approx_stream,
    plans.file_running_word_count,
    plans.hot_pages_window_stream,
    plans.hot_items_window_stream,
    plans.ad_click_limit_alerts_keyed_state,
    plans.late_access_lines_stream,
    plans.level_from_deltas_stream,
    plans.login_fail_alerts_stream,
    plans.order_pay_timeout_stream,
    plans.order_receipt_match_stream,
    plans.out_of_order_readings_stream,
    plans.reading_table_load,
    plans.running_max_latest_time,
    plans.running_max_keyed_state,
    plans.running_max_temperature,
    plans.running_word_count_keyed_state,
    plans.sensor_window_stats_stream,
    plans.socket_running_word_count,
    plans.stream_fan_out,
    plans.stream_rolling_reduce,
    plans.stream_tumbling_count,
    plans.temperature_jump_alerts,
    plans.temperature_status_feed,
]


@pytest.fixture(scope="module")
def folders(sf_small, tmp_path_factory):
    """The small tables in ten files each, of which the last rows' file is the oldest."""
    base = tmp_path_factory.mktemp("folders")
    for name in os.listdir(sf_small):
        table = pq.read_table(os.path.join(sf_small, name))
        os.mkdir(base / name)
        step = -(-table.num_rows // 10) or 1
        for i in range(10):
            pq.write_table(table.slice(i * step, step), base / name / f"part-{i}.parquet")
            os.utime(base / name / f"part-{i}.parquet", (1_700_000_000 - i, 1_700_000_000 - i))
    return str(base)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stream_job_reads_a_folder_like_a_file(spark, sf_small, folders, job):
    assert_same_bag(rows_of(job(spark, folders)), rows_of(job(spark, sf_small)), rel=1e-9)
