from pyspark.sql import functions as F

from rivulet.functions.text import space_tokens, whitespace_tokens
from rivulet.operators import words
from rivulet.plans import words as plans
from tests.conftest import assert_matches_sql, assert_same_bag, rows_of

EDGE_LINES = ["a  b", " a", "a  ", "", "  ", "a\tb", "x\r", "café  y"]


def test_space_tokens_follow_java_split(spark):
    df = spark.createDataFrame([(s,) for s in EDGE_LINES], "v string")
    got = [r[0] for r in df.select(space_tokens("v")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb"], ["x\r"], ["café", " y"]]


def test_whitespace_tokens_drop_empties(spark):
    df = spark.createDataFrame([(s,) for s in EDGE_LINES], "v string")
    got = [r[0] for r in df.select(whitespace_tokens("v")).collect()]
    assert got == [["a", "b"], ["a"], ["a"], [], [], ["a", "b"], ["x"], ["café", " y"]]


def test_word_count_small(spark):
    lines = spark.createDataFrame([("hello world",), ("hello  java",), ("",)], "value string")
    got = rows_of(words.word_count(lines))
    assert_same_bag(got, [("hello", 2), ("world", 1), ("java", 1), ("", 2)])


def test_batch_word_count_matches_sql(spark, sf_mid):
    assert_matches_sql(plans.batch_word_count(spark, sf_mid), plans.BATCH_WORD_COUNT_SQL, sf_mid)


def test_tokenizers_match_sql(spark, sf_mid):
    assert_matches_sql(plans.tokenize_space(spark, sf_mid), plans.SPACE_TOKENS_SQL, sf_mid)
    assert_matches_sql(plans.tokenize_whitespace(spark, sf_mid), plans.WHITESPACE_TOKENS_SQL, sf_mid)


def test_rolling_word_count_matches_sql(spark, sf_mid):
    assert_matches_sql(plans.rolling_word_count(spark, sf_mid), plans.RUNNING_WORD_COUNT_SQL, sf_mid)


def test_rolling_word_count_small_chunks_equal_one_chunk(spark, sf_small):
    tokens = words.tokenize_space(spark.read.parquet(f"{sf_small}/word_lines.parquet"))
    a = words.rolling_word_count(tokens, chunk_lines=3)
    b = words.rolling_word_count(tokens, chunk_lines=1 << 40)
    assert_same_bag(rows_of(a), rows_of(b))


def test_rolling_word_count_small_lines(spark):
    lines = ["hello java", "hello world", "hello c"]  # made up for the test
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, value string")
    got = rows_of(words.rolling_word_count(words.tokenize_space(df), chunk_lines=1)
                  .filter(F.col("word") == "hello").select("line_id", "cnt"))
    assert sorted(got) == [(0, 1), (1, 2), (2, 3)]


def test_tumbling_word_count_matches_sql(spark, sf_mid):
    assert_matches_sql(plans.tumbling_word_count(spark, sf_mid), plans.TUMBLING_WORD_COUNT_SQL, sf_mid)


def test_rolling_count_keeps_null_keys_and_orders(spark):
    # made up for the test: a null word and a null line id must still be counted
    df = spark.createDataFrame([(None, 0, None), (1, 0, "a"), (2, 0, None), (3, 0, "a")],
                               "line_id long, pos int, word string")
    got = sorted(rows_of(words.rolling_word_count(df, chunk_lines=2)), key=repr)
    expected = sorted([(None, 0, None, 1), (1, 0, "a", 1), (2, 0, None, 2), (3, 0, "a", 2)], key=repr)
    assert got == expected
