"""Web server log lines ``ip ident user dd/MM/yyyy:HH:mm:ss zone METHOD url``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import space_tokens
from rivulet.operators.prefix import ROWS_BEFORE, chunked_running, span_chunk
from rivulet.operators.windows import sliding_counts, top_k

TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss Z"
DEFAULT_SEQ_SPAN = 1 << 20


def parse_lines(lines: DataFrame, key: str = "seq", value_col: str = "value") -> DataFrame:
    """``key, ip, event_time, method, url, text, reason``; reason is null for a good line."""
    f = space_tokens(value_col)
    parsed = lines.select(F.col(key), F.col(value_col).alias("text"), f.alias("_f"))
    t = F.try_to_timestamp(F.concat_ws(" ", F.get("_f", 3), F.get("_f", 4)), F.lit(TIME_FORMAT))
    reason = (F.when(F.col("text").isNull() | (F.col("text") == ""), F.lit("empty line"))
              .when(F.size("_f") < 7, F.lit("fewer than seven fields"))
              .when(t.isNull(), F.lit("unreadable time")))
    return parsed.select(key, F.get("_f", 0).alias("ip"), t.alias("event_time"),
                         F.get("_f", 5).alias("method"), F.get("_f", 6).alias("url"),
                         "text", reason.alias("reason"))


def requests(lines: DataFrame, key: str = "seq") -> DataFrame:
    """Well-formed requests: ``key, ip, event_time, method, url``."""
    return (parse_lines(lines, key).filter(F.col("reason").isNull())
            .select(key, "ip", "event_time", "method", "url"))


def malformed(lines: DataFrame, key: str = "seq") -> DataFrame:
    return parse_lines(lines, key).filter(F.col("reason").isNotNull()).select(key, "text", "reason")


def hot_pages(reqs: DataFrame, k: int = 5, size: int = 600, slide: int = 60) -> DataFrame:
    """``window_end, rank, page, views``: top pages (url without query) per sliding window."""
    page = F.substring_index(F.col("url"), "?", 1).alias("page")
    counts = sliding_counts(reqs.select(F.unix_seconds("event_time").alias("_t"), page),
                            "_t", ["page"], size, slide)
    ranked = top_k(counts.withColumnRenamed("cnt", "views"), ["window_start"],
                   [F.desc("views"), F.asc("page")], k)
    return ranked.select(F.timestamp_seconds(F.col("window_start") + size).alias("window_end"),
                         F.col("rank").cast("int"), "page", "views")


def late_lines(reqs: DataFrame, delay_s: int = 60, key: str = "seq",
               span: int = DEFAULT_SEQ_SPAN) -> DataFrame:
    """``seq, event_time, max_before, behind_s`` for lines more than ``delay_s`` seconds behind
    the latest time of the lines before them. The running maximum over the whole log is a
    chunked scan, so it is not one task."""
    scanned = chunked_running(reqs.select(key, "event_time"), [], [key], span_chunk(key, span),
                              {"max_before": ("max", F.col("event_time"))}, ROWS_BEFORE)
    late = F.col("event_time") < F.col("max_before") - F.make_interval(secs=F.lit(delay_s))
    behind = F.floor((F.unix_micros("max_before") - F.unix_micros("event_time")) / 1_000_000)
    return scanned.filter(late).select(key, "event_time", "max_before",
                                       behind.cast("bigint").alias("behind_s"))
