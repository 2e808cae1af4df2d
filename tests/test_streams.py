import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.operators import kafka as kafka_ops
from rivulet.operators import readings as reading_ops
from rivulet.operators import sensors, words
from rivulet.plans import events as events_plans
from rivulet.plans import sensors as sensor_plans
from rivulet.plans import streams as plans
from rivulet.plans import words as word_plans
from rivulet.sources.socket import number_lines
from rivulet.streaming import carry, jobs
from rivulet.streaming.sinks import merge_batch, read_part, run_to_files
from tests.conftest import assert_matches_sql, assert_same_bag, rows_of

CASES = [
    (plans.file_running_word_count, word_plans.RUNNING_WORD_COUNT_SQL),
    (plans.socket_running_word_count, word_plans.RUNNING_WORD_COUNT_SQL),
    (plans.running_max_temperature, sensor_plans.RUNNING_MAX_FIRST_TIME_SQL),
    (plans.running_max_latest_time, sensor_plans.RUNNING_MAX_LATEST_TIME_SQL),
    (plans.level_from_deltas_stream, sensor_plans.LEVEL_FROM_DELTAS_SQL),
    (plans.temperature_jump_alerts, plans.TEMPERATURE_JUMP_ALERTS_SQL),
    (plans.temperature_status_feed, sensor_plans.TEMPERATURE_STATUS_FEED_SQL),
    (plans.reading_table_load, plans.READING_TABLE_LOAD_SQL),
    (plans.sensor_latest_upsert, sensor_plans.SENSOR_LATEST_SQL),
    (plans.word_count_upsert, word_plans.BATCH_WORD_COUNT_SQL),
    (plans.custom_source_ingest, plans.CUSTOM_SOURCE_SQL),
    (plans.running_max_keyed_state, sensor_plans.RUNNING_MAX_FIRST_TIME_SQL),
    (plans.running_word_count_keyed_state, word_plans.RUNNING_WORD_COUNT_SQL),
    (plans.hot_items_window_stream, plans.HOT_ITEMS_STREAM_SQL),
    (plans.hot_pages_window_stream, plans.HOT_PAGES_STREAM_SQL),
    (plans.sensor_window_stats_stream, plans.SENSOR_WINDOW_STATS_STREAM_SQL),
    (plans.late_access_lines_stream, events_plans.LATE_ACCESS_LINES_SQL),
    (plans.out_of_order_readings_stream, sensor_plans.OUT_OF_ORDER_READINGS_SQL),
    (plans.ad_click_limit_alerts, plans.CLICK_LIMIT_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_job_matches_sql(spark, data_root, job, sql, folder):
    base = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, base), sql, base, rel=1e-9)


def _split_table(src, dest_dir, name, parts):
    """Write a stored table as ``parts`` files in arrival order, named so they sort in order."""
    os.makedirs(dest_dir, exist_ok=True)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(paths, folder, upto):
    """Make the first ``upto`` files visible, with increasing modification times as if they
    had arrived one after another (the file source takes files in that order)."""
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_running_max_survives_restart_and_batch_cuts(spark, sf_small, scratch):
    files = _split_table(f"{sf_small}/sensor_lines.parquet", os.path.join(scratch, "all"),
                         "lines", 5)
    inbox, out, ckpt = (os.path.join(scratch, d) for d in ("inbox", "out", "ckpt"))
    schema = spark.read.parquet(f"{sf_small}/sensor_lines.parquet").schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(inbox)
        run_to_files(jobs.running_max_readings(stream, keep_first_time=True), out, ckpt,
                     timeout_s=300)

    _stage(files, inbox, 2)
    run()
    _stage(files, inbox, 5)
    run()
    expected = sensors.running_max_first_time(
        reading_ops.readings(spark.read.parquet(f"{sf_small}/sensor_lines.parquet")))
    assert_same_bag(rows_of(spark.read.parquet(out)), rows_of(expected))


@pytest.mark.parametrize("parts,span", [(1, 3), (5, 1000)])
def test_temperature_jumps_are_the_same_for_any_batches_and_a_restart(spark, scratch, parts, span):
    values = ["a,1,20", "a,2,30", "b,1,5", "a,9,30.5", "a,3,nan", "broken", "a,4,19", "b,2,15.1", "a,4,19", "c,1,99",
              "a,5,infinity", "b,3,5.1", "a,0,40"]
    lines = spark.createDataFrame(list(enumerate(values)), "seq long, value string").coalesce(1)
    lines.write.parquet(scratch + "/source")
    source = next(n for n in os.listdir(scratch + "/source") if n.endswith(".parquet"))
    files = _split_table(f"{scratch}/source/{source}", scratch + "/all", "lines", parts)
    for upto in (len(files) // 2, len(files)):
        _stage(files, scratch + "/inbox", upto)
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", "1").parquet(scratch + "/inbox")
        if upto:
            found = jobs.carried_jumps(spark, stream, scratch + "/work", span=span, timeout_s=300)
    assert sorted(rows_of(found)) == [(6, "a", 4, 19.0, 30.5), (7, "b", 2, 15.1, 5.0), (12, "a", 0, 40.0, 19.0)]


def test_running_word_count_stream_equals_batch_across_restart(spark, sf_small, scratch):
    files = _split_table(f"{sf_small}/word_lines.parquet", os.path.join(scratch, "all"), "w", 4)
    inbox, out, ckpt = (os.path.join(scratch, d) for d in ("inbox", "out", "ckpt"))
    schema = spark.read.parquet(f"{sf_small}/word_lines.parquet").schema
    for upto in (1, 4):
        _stage(files, inbox, upto)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "2").parquet(inbox)
        run_to_files(jobs.running_word_counts(stream), out, ckpt, timeout_s=300)
    batch = words.rolling_word_count(words.tokenize_space(
        spark.read.parquet(f"{sf_small}/word_lines.parquet")))
    assert_same_bag(rows_of(spark.read.parquet(out)), rows_of(batch))


def test_word_upsert_ignores_files_merged_twice(spark, sf_small, scratch):
    lines = spark.read.parquet(f"{sf_small}/word_lines.parquet")
    paths = [r[0] for r in lines.select("file_path").distinct().orderBy("file_path").collect()]
    half = paths[: len(paths) // 2]
    inbox, table, ckpt = (os.path.join(scratch, d) for d in ("inbox", "table", "ckpt"))
    schema = lines.schema
    # first run: half the files; second run: every file, the first half again under new names
    lines.filter(F.col("file_path").isin(half)).write.parquet(os.path.join(inbox, "a"))
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(inbox)
    jobs.upsert_word_totals(spark, stream, table, ckpt, timeout_s=300)
    lines.write.parquet(os.path.join(inbox, "b"))
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(inbox)
    jobs.upsert_word_totals(spark, stream, table, ckpt, timeout_s=300)
    assert_same_bag(rows_of(jobs.read_word_totals(spark, table)), rows_of(words.word_count(lines)))


def test_table_of_changes_keeps_totals_through_replays(spark, scratch):
    schema, seen = {"totals": "word string, cnt bigint"}, {}

    def summed(rows):
        return rows.groupBy("word").agg(F.sum("cnt").alias("cnt"))

    for batch_id in (0, 0, 1, 2, 3, 3, 4, 4, 5, 6, 6, 7):  # some batches run twice, as after a crash
        added = [("every", 1), (f"only {batch_id}", 10)]
        seen[batch_id] = added
        merge_batch(spark, scratch, schema, batch_id,
                    lambda _: {"totals": spark.createDataFrame(added, schema["totals"])}, {"totals": summed}, most_changes=3)
        rows = read_part(spark, scratch, "totals", schema["totals"])
        expected = Counter()
        for word, count in sum(seen.values(), []):
            expected[word] += count
        assert dict(rows_of(summed(rows))) == expected
        assert len({os.path.dirname(path) for path in rows.inputFiles()}) <= 3
    assert len(os.listdir(os.path.join(scratch, "totals"))) <= 6


@pytest.mark.parametrize("kind, expected", [
    ("first", [3, 3, 3, 3, 3]), ("last", [3, 3, 5, 4, 4]), ("max", [3, 3, 5, 5, 5]),
    ("sum", [3, 3, 8, 12, 12]), ("count", [1, 1, 2, 3, 3])])
def test_carry_goes_over_batches_with_nulls(spark, scratch, kind, expected):
    values = [3, None, 5, 4, None]
    for batch_id, value in enumerate(values):
        batch = spark.createDataFrame([(None, batch_id, value)], "key string, seq bigint, value bigint")
        carry.running_batch(spark, batch, batch_id, ["key"], ["seq"], F.lit(0), {"run": (kind, F.col("value"))},
                            scratch + "/out", scratch + "/carry", ["seq", "run"])
    assert [run for _, run in sorted(rows_of(carry.read_output(spark, scratch + "/out")))] == expected


def test_level_stream_equals_batch(spark, sf_mid):
    assert_same_bag(rows_of(plans.level_from_deltas_stream(spark, sf_mid)),
                    rows_of(sensor_plans.level_from_deltas(spark, sf_mid)), rel=1e-9)


def _python_decode(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kafka_decode_and_dedupe_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    raw = pq.read_table(f"{base}/kafka_messages.parquet").to_pylist()
    expected = {}
    for r in raw:
        if r["topic"] == "sensors":
            expected[(r["kpartition"], r["koffset"])] = _python_decode(r["payload"])
    got = rows_of(plans.kafka_raw_ingest(spark, base))
    assert len(got) == len(expected)
    assert all(label == "sensor" and expected[(p, o)] == v for label, p, o, v in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kafka_sensor_parse_equals_line_parse(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    raw = pq.read_table(f"{base}/kafka_messages.parquet").to_pylist()
    seen = {}
    for r in raw:
        if r["topic"] == "sensors":
            seen[(r["kpartition"], r["koffset"])] = _python_decode(r["payload"])
    lines = spark.createDataFrame([(p, o, v) for (p, o), v in seen.items()],
                                  "kpartition int, koffset long, value string")
    expected = reading_ops.readings(lines, keep=("kpartition", "koffset"))
    good = plans.kafka_sensor_ingest(spark, base)
    assert_same_bag(rows_of(good), rows_of(expected))
    rejects = plans.kafka_sensor_rejects(spark, base)
    assert good.count() + rejects.count() == len(seen)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kafka_windowed_word_count_brute_force(spark, data_root, folder):
    import re
    from collections import Counter

    base = os.path.join(data_root, folder)
    raw = pq.read_table(f"{base}/kafka_messages.parquet").to_pylist()
    records = {}
    for r in raw:
        if r["topic"] == "words":
            records[(r["kpartition"], r["koffset"])] = r
    counts = Counter()
    for r in records.values():
        text = _python_decode(r["payload"])
        if text is None:
            continue
        start = int(r["broker_ts"].timestamp() * 1_000_000) // 5_000_000 * 5
        for tok in re.split(r"[ \t\n\x0b\f\r]+", text):
            if tok:
                counts[(start, tok)] += 1
    got = {(int(r[0].replace(tzinfo=None).timestamp()) if r[0].tzinfo else
            int((r[0] - r[0].__class__(1970, 1, 1)).total_seconds()), r[2]): r[3]
           for r in rows_of(plans.kafka_windowed_word_count(spark, base))}
    assert got == dict(counts)


def test_kafka_windowed_stream_emits_closed_windows(spark, sf_mid, scratch):
    schema = spark.read.parquet(f"{sf_mid}/kafka_messages.parquet").schema
    stream = (spark.readStream.schema(schema).option("pathGlobFilter", "kafka_messages.parquet")
              .parquet(sf_mid))
    out = os.path.join(scratch, "out")
    run_to_files(kafka_ops.windowed_word_counts(stream, redelivery_delay="1 minute"), out,
                 os.path.join(scratch, "ckpt"), timeout_s=300)
    got = spark.read.parquet(out)
    batch = plans.kafka_windowed_word_count(spark, sf_mid)
    # append mode emits exactly the windows whose end the final watermark has passed
    latest = (spark.read.parquet(f"{sf_mid}/kafka_messages.parquet")
              .filter(F.col("topic") == "words").agg(F.max("broker_ts")).first()[0])
    closed = batch.filter(F.col("window_end") <= F.lit(latest) - F.expr("INTERVAL 1 MINUTE"))
    assert closed.count() > 0
    assert_same_bag(rows_of(got), rows_of(closed))


def test_number_lines_keeps_partition_order(spark):
    df = spark.createDataFrame([(f"line {i}",) for i in range(50)], "value string").coalesce(1)
    got = rows_of(number_lines(df))
    assert [r[1] for r in got] == list(range(50))
    assert [r[0] for r in got] == [f"line {i}" for i in range(50)]


def test_carried_running_max_survives_restart(spark, sf_small, scratch):
    files = _split_table(f"{sf_small}/sensor_lines.parquet", os.path.join(scratch, "all"), "l", 5)
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "work")
    schema = spark.read.parquet(f"{sf_small}/sensor_lines.parquet").schema
    for upto in (2, 5):
        _stage(files, inbox, upto)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(inbox)
        got = jobs.carried_running_max(spark, stream, work, keep_first_time=True, span=7,
                                       timeout_s=300)
    expected = sensors.running_max_first_time(
        reading_ops.readings(spark.read.parquet(f"{sf_small}/sensor_lines.parquet")))
    assert_same_bag(rows_of(got), rows_of(expected))


def test_carried_word_counts_equal_batch_across_batches(spark, sf_small, scratch):
    files = _split_table(f"{sf_small}/word_lines.parquet", os.path.join(scratch, "all"), "w", 4)
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "work")
    schema = spark.read.parquet(f"{sf_small}/word_lines.parquet").schema
    for upto in (1, 4):
        _stage(files, inbox, upto)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "2").parquet(inbox)
        got = jobs.carried_word_counts(spark, stream, work, chunk_lines=16, timeout_s=300)
    batch = words.rolling_word_count(words.tokenize_space(
        spark.read.parquet(f"{sf_small}/word_lines.parquet")))
    assert_same_bag(rows_of(got), rows_of(batch))


def test_carried_levels_equal_batch(spark, sf_small, scratch):
    files = _split_table(f"{sf_small}/sensor_deltas.parquet", os.path.join(scratch, "all"), "d", 3)
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "work")
    _stage(files, inbox, 3)
    schema = spark.read.parquet(f"{sf_small}/sensor_deltas.parquet").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(inbox)
    registry = spark.read.parquet(f"{sf_small}/sensor_registry.parquet")
    got = jobs.carried_levels(spark, stream, registry, work, span=5, timeout_s=300)
    assert_same_bag(rows_of(got), rows_of(sensor_plans.level_from_deltas(spark, sf_small)), rel=1e-9)


def test_replay_source_resumes_from_recorded_positions(spark, sf_small, scratch):
    from rivulet.sources.custom import register_replay_source

    register_replay_source(spark)
    table = pq.read_table(f"{sf_small}/sensor_deltas.parquet")
    half = table.num_rows // 2
    inbox, out, ckpt = (os.path.join(scratch, d) for d in ("inbox", "out", "ckpt"))
    os.makedirs(inbox)
    pq.write_table(table.slice(0, half), os.path.join(inbox, "a.parquet"))
    for _ in range(2):
        stream = (spark.readStream.format("table_replay").option("path", inbox)
                  .option("numPartitions", "3").load())
        run_to_files(stream, out, ckpt, timeout_s=300)
        pq.write_table(table.slice(half), os.path.join(inbox, "b.parquet"))
    got = spark.read.parquet(out)
    assert got.count() == table.num_rows
    assert got.select("seq").distinct().count() == table.num_rows
    assert_same_bag(rows_of(got), rows_of(spark.read.parquet(f"{sf_small}/sensor_deltas.parquet")))


def test_kafka_stream_ingest_resumes_without_repeats(spark, sf_mid, scratch):
    src = f"{sf_mid}/kafka_messages.parquet"
    files = _split_table(src, os.path.join(scratch, "all"), "k", 3)
    inbox = os.path.join(scratch, "inbox")
    raw, good, bad, ck1, ck2 = (os.path.join(scratch, d) for d in ("raw", "good", "bad", "c1", "c2"))
    schema = spark.read.parquet(src).schema
    for upto in (1, 3):
        _stage(files, inbox, upto)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(inbox)
        jobs.ingest_kafka_values(stream, "sensors", "sensor", raw, ck1, "1 day", timeout_s=300)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(inbox)
        jobs.ingest_kafka_readings(stream, good, bad, ck2, redelivery_delay="1 day", timeout_s=300)
    assert_same_bag(rows_of(spark.read.parquet(raw)), rows_of(plans.kafka_raw_ingest(spark, sf_mid)))
    assert_same_bag(rows_of(spark.read.parquet(good)), rows_of(plans.kafka_sensor_ingest(spark, sf_mid)))
    assert_same_bag(rows_of(spark.read.parquet(bad)), rows_of(plans.kafka_sensor_rejects(spark, sf_mid)))


def _replay_reader(scratch, files):
    from pyspark.sql.types import StructType

    from rivulet.sources.custom import TableReplayReader

    folder = tempfile.mkdtemp(dir=scratch)
    for i, positions in enumerate(files):
        pq.write_table(pa.table({"seq": pa.array(positions, pa.int64())}), f"{folder}/{i}.parquet")
    return TableReplayReader({"path": folder, "numPartitions": "4", "rowsPerPartition": "100"}, StructType())


def test_replayed_ranges_stay_small_however_long_the_table(scratch):
    for positions in (0, 1, 399, 12_345):
        reader = _replay_reader(scratch, [range(7, 7 + positions)])
        ranges = reader.partitions({"position": 7}, {"position": 7 + positions})
        covered = [i for part in ranges for i in range(part.low, part.high)]
        assert covered == list(range(7, 7 + positions))
        assert all(part.high - part.low <= 100 for part in ranges)


@pytest.mark.parametrize("files", [
    [range(0, 10**15, 10**12)],
    [range(k * 10**15, k * 10**15 + 250) for k in range(4)],
    [range(k, 10**12, 4 * 10**9) for k in range(4)],
], ids=["far apart", "in clusters", "mixed"])
def test_replayed_ranges_are_few_however_far_apart_the_positions(scratch, files):
    reader, positions = _replay_reader(scratch, files), sorted(i for file in files for i in file)
    ranges = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert len(ranges) <= 2 * len(positions) / 100
    held = [sum(part.low <= i < part.high for i in positions) for part in ranges]
    assert sum(held) == len(positions) and max(held) <= 110
    assert all(a.high == b.low for a, b in zip(ranges, ranges[1:]))
