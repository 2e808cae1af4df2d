"""Word counting: tokenizers, the batch count, the running count and windowed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import space_tokens, whitespace_tokens
from rivulet.operators.prefix import ROWS_UPTO, chunked_running, span_chunk

#: Lines per chunk of the running count. A frequent word is cut into one unit of work per
#: chunk; about a million lines keeps both a hot word's rows per chunk and its number of
#: chunks (the rows of its carry window) near a million at very large inputs.
DEFAULT_CHUNK_LINES = 1 << 20


def tokenize_space(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """One row per space token: ``id_col, pos, word`` (empty words kept)."""
    return lines.select(F.col(id_col), F.posexplode(space_tokens(value_col)).alias("pos", "word"))


def tokenize_whitespace(lines: DataFrame, id_col: str = "line_id",
                        value_col: str = "value") -> DataFrame:
    """One row per non-empty token between ASCII whitespace: ``id_col, pos, word``."""
    return lines.select(F.col(id_col),
                        F.posexplode(whitespace_tokens(value_col)).alias("pos", "word"))


def space_tokens_col(value_col: str = "value"):
    """The space-token array of a line, for callers that explode it themselves."""
    return space_tokens(value_col)


def whitespace_tokens_col(value_col: str = "value"):
    """The whitespace-token array of a line, for callers that explode it themselves."""
    return whitespace_tokens(value_col)


def count_words(tokens: DataFrame, word_col: str = "word") -> DataFrame:
    """``word, cnt`` over all tokens; partial aggregation runs before the shuffle."""
    return tokens.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Batch word count with space tokens."""
    return count_words(lines.select(F.explode(space_tokens(value_col)).alias("word")))


def rolling_word_count(tokens: DataFrame, id_col: str = "line_id",
                       chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """``id_col, pos, word, cnt``: each occurrence with the word's running total.

    The order is ``(id_col, pos)``. Ranges of ``chunk_lines`` line ids are scanned in
    parallel and stitched by their carry-in, so a very frequent word spreads over many tasks.
    """
    return chunked_running(tokens, ["word"], [id_col, "pos"], span_chunk(id_col, chunk_lines),
                           {"cnt": ("count", F.lit(1))}, ROWS_UPTO)


def windowed_word_count(tokens: DataFrame, time_col: str, window: str = "5 seconds") -> DataFrame:
    """``window_start, window_end, word, cnt`` per epoch-aligned tumbling window [start, end)."""
    w = F.window(F.col(time_col), window)
    return (tokens.groupBy(w.alias("w"), F.col("word"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "cnt"))
