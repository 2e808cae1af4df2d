"""Word-count jobs over stored text lines (``word_lines``: line_id, file_path, line_no, value,
arrived_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import words
from rivulet.sources.tables import read_table
from rivulet.sources.text import read_text_lines

# Space tokens in DuckDB: Java split semantics at U+0020.
_SPACE_TOKENS_SQL = """
    CASE WHEN value = '' THEN ['']
         WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ' '), ' ') END"""

# Whitespace tokens in DuckDB: runs of space, tab, LF, VT, FF, CR; empty tokens dropped.
_WHITESPACE_TOKENS_SQL = r"""
    list_filter(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+'), lambda x: x <> '')"""

BATCH_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({_SPACE_TOKENS_SQL}) AS word FROM word_lines)
GROUP BY word
"""

SPACE_TOKENS_SQL = f"""
SELECT line_id, (i - 1)::INTEGER AS pos, toks[i] AS word
FROM (SELECT line_id, toks, unnest(generate_series(1, len(toks))) AS i
      FROM (SELECT line_id, {_SPACE_TOKENS_SQL} AS toks FROM word_lines))
"""

WHITESPACE_TOKENS_SQL = f"""
SELECT line_id, (i - 1)::INTEGER AS pos, toks[i] AS word
FROM (SELECT line_id, toks, unnest(generate_series(1, len(toks))) AS i
      FROM (SELECT line_id, {_WHITESPACE_TOKENS_SQL} AS toks FROM word_lines))
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cnt
FROM ({SPACE_TOKENS_SQL})
"""

TUMBLING_WORD_COUNT_SQL = f"""
SELECT make_timestamp(b * 5000000) AS window_start,
       make_timestamp((b + 1) * 5000000) AS window_end,
       word, count(*)::BIGINT AS cnt
FROM (SELECT floor(epoch_us(arrived_at) / 5000000)::BIGINT AS b,
             unnest({_WHITESPACE_TOKENS_SQL}) AS word
      FROM word_lines)
GROUP BY b, word
"""


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "word_lines")


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count every space token of all stored lines: ``word, cnt``."""
    return words.word_count(_lines(spark, base_dir).select("value"))


def batch_word_count_files(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """The file form: read a folder of text files as lines and write the counts as Parquet."""
    counts = words.word_count(read_text_lines(spark, input_dir))
    counts.write.mode("overwrite").parquet(output_dir)


def tokenize_space(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, pos, word`` for every space token, empty words included."""
    return words.tokenize_space(_lines(spark, base_dir))


def tokenize_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, pos, word`` for every non-empty token between ASCII whitespace."""
    return words.tokenize_whitespace(_lines(spark, base_dir))


def rolling_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch replay of the running count: each occurrence with the word's total so far."""
    return words.rolling_word_count(words.tokenize_space(_lines(spark, base_dir)))


def tumbling_word_count(spark: SparkSession, base_dir: str, window: str = "5 seconds") -> DataFrame:
    """Whitespace-token counts per word in tumbling windows of the recorded arrival time."""
    lines = _lines(spark, base_dir)
    tokens = lines.select("arrived_at", F.explode(
        words.whitespace_tokens_col("value")).alias("word"))
    return words.windowed_word_count(tokens, "arrived_at", window)
