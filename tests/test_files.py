import os

from pyspark.sql import functions as F

from rivulet.operators import readings as reading_ops
from rivulet.plans import words as word_plans
from rivulet.sources.text import read_text_lines, read_text_lines_ordered
from rivulet.streaming import jobs
from tests.conftest import assert_same_bag, rows_of


def _write(folder, name, text, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))
    return path


def test_text_lines_keep_carriage_returns(spark, scratch):
    # text files made up for the test
    _write(scratch, "a.txt", "hello world\r\nhello  java\n\nlast", 1_700_000_000)
    assert sorted(r[0] for r in read_text_lines(spark, scratch).collect()) == \
        ["", "hello  java", "hello world\r", "last"]
    ordered = rows_of(read_text_lines_ordered(spark, scratch).select("line_no", "value"))
    assert ordered == [(1, "hello world\r"), (2, "hello  java"), (3, ""), (4, "last")]


def test_batch_word_count_files_writes_counts(spark, scratch):
    inbox, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _write(inbox, "a.txt", "hello world\nhello  java\n", 1_700_000_000)
    _write(inbox, "b.txt", "hello\n", 1_700_000_001)
    word_plans.batch_word_count_files(spark, inbox, out)
    got = rows_of(spark.read.parquet(out))
    assert_same_bag(got, [("hello", 3), ("world", 1), ("java", 1), ("", 1)])


def test_running_word_count_over_arriving_files(spark, scratch):
    inbox, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    _write(inbox, "a.txt", "hello java\nhello world\n", 1_700_000_000)
    jobs.running_word_counts_from_files(spark, inbox, out, ckpt, timeout_s=300)
    _write(inbox, "b.txt", "hello c\n", 1_700_000_010)
    jobs.running_word_counts_from_files(spark, inbox, out, ckpt, timeout_s=300)
    hello = sorted(r[0] for r in spark.read.parquet(out).filter(F.col("word") == "hello")
                   .select("cnt").collect())
    assert hello == [1, 2, 3]
    assert spark.read.parquet(out).count() == 6


def test_stream_fan_out_writes_three_outputs(spark, sf_small, scratch):
    base = sf_small
    schema = spark.read.parquet(f"{base}/sensor_lines.parquet").schema
    stream = (spark.readStream.schema(schema).option("pathGlobFilter", "sensor_lines.parquet")
              .parquet(base))
    out = os.path.join(scratch, "out")
    jobs.fan_out_lines(stream, out, os.path.join(scratch, "ck"), timeout_s=300)
    lines = spark.read.parquet(f"{base}/sensor_lines.parquet")
    for name, expected in [("map", reading_ops.line_lengths(lines)),
                           ("flatMap", reading_ops.explode_fields(lines)),
                           ("filter", reading_ops.filter_prefix(lines))]:
        got = spark.read.parquet(os.path.join(out, name)).drop("batch_id")
        assert_same_bag(rows_of(got), rows_of(expected))


def test_labelled_outputs_share_one_sink(spark, scratch, capsys):
    from rivulet.streaming.sinks import labelled, print_labelled

    a = spark.createDataFrame([(1,), (2,)], "value int")
    b = spark.createDataFrame([(3,)], "value int")
    both = labelled(a, "first").unionByName(labelled(b, "second"))
    both.write.partitionBy("label").parquet(os.path.join(scratch, "out"))
    back = spark.read.parquet(os.path.join(scratch, "out"))
    assert sorted(rows_of(back.select("label", "value"))) == [("first", 1), ("first", 2), ("second", 3)]
    print_labelled(b, "second")
    assert "second" in capsys.readouterr().out


def test_word_totals_from_text_files_merge_each_file_once(spark, scratch):
    inbox, table, ckpt = (os.path.join(scratch, d) for d in ("in", "table", "ck"))
    _write(inbox, "a.txt", "hello world\nhello\n", 1_700_000_000)
    jobs.upsert_word_totals_from_files(spark, inbox, table, ckpt, timeout_s=300)
    jobs.upsert_word_totals_from_files(spark, inbox, table, ckpt, timeout_s=300)
    _write(inbox, "b.txt", "world  java\n", 1_700_000_010)
    jobs.upsert_word_totals_from_files(spark, inbox, table, ckpt, timeout_s=300)
    got = rows_of(jobs.read_word_totals(spark, table))
    assert_same_bag(got, [("hello", 2), ("world", 2), ("java", 1), ("", 1)])
