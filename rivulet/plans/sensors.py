"""Jobs over raw sensor lines (``sensor_lines``: seq, file_path, value, arrived_at), the
sensor registry and the generator's deltas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import readings as ops
from rivulet.operators import routing, sensors
from rivulet.sources.tables import read_table

# Space, tab, CR and LF, the characters trimmed around numeric fields.
_TRIM = "' ' || chr(9) || chr(13) || chr(10)"

#: DuckDB form of the reading parser over every line, as a common table expression.
PARSED_LINES_CTE = f"""
parsed_lines AS (
  SELECT seq, value, arrived_at, f, f[1] AS id,
    CASE WHEN regexp_full_match(ts_txt, '[+-]?[0-9]+') THEN TRY_CAST(ts_txt AS BIGINT) END
      AS timestamp,
    CASE WHEN regexp_full_match(lower(t_txt), '[+-]?nan') THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(lower(t_txt), '[+]?infinity') THEN 'Infinity'::DOUBLE
         WHEN lower(t_txt) = '-infinity' THEN '-Infinity'::DOUBLE
         WHEN regexp_full_match(t_txt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(t_txt AS DOUBLE)
    END AS temperature
  FROM (SELECT seq, value, arrived_at, f, trim(f[2], {_TRIM}) AS ts_txt,
               trim(f[3], {_TRIM}) AS t_txt
        FROM (SELECT seq, value, arrived_at, string_split(value, ',') AS f FROM sensor_lines)))
"""

#: The well-formed readings, as a common table expression named ``readings``.
READINGS_CTE = PARSED_LINES_CTE + """,
readings AS (
  SELECT seq, id, timestamp, temperature, arrived_at FROM parsed_lines
  WHERE value <> '' AND len(f) >= 3 AND timestamp IS NOT NULL AND temperature IS NOT NULL)
"""

PARSE_QUARANTINE_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT seq, value AS text, reason FROM (
  SELECT seq, value,
         CASE WHEN value IS NULL THEN 'null line' WHEN value = '' THEN 'empty line'
              WHEN len(f) < 3 THEN 'fewer than three fields'
              WHEN timestamp IS NULL THEN 'timestamp is not an integer'
              WHEN temperature IS NULL THEN 'temperature is not a number' END AS reason
  FROM parsed_lines)
WHERE reason IS NOT NULL
"""

_HIGH = "(temperature > 30 AND NOT isnan(temperature))"
_COMMA_FIELDS = """
    CASE WHEN value = '' THEN ['']
         WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ','), ',') END"""

PARSE_READINGS_SQL = f"WITH {READINGS_CTE} SELECT seq, id, timestamp, temperature FROM readings"

LINE_LENGTHS_SQL = "SELECT seq, length(value)::INTEGER AS length FROM sensor_lines"

EXPLODE_FIELDS_SQL = f"""
SELECT seq, (i - 1)::INTEGER AS pos, f[i] AS field
FROM (SELECT seq, f, unnest(generate_series(1, len(f))) AS i
      FROM (SELECT seq, {_COMMA_FIELDS} AS f FROM sensor_lines))
"""

FILTER_PREFIX_SQL = "SELECT seq, value FROM sensor_lines WHERE starts_with(value, 'sensor_1')"

LINE_FAN_OUT_SQL = f"""
SELECT 'map' AS label, seq, 0 AS pos, length(value)::VARCHAR AS record FROM sensor_lines
UNION ALL
SELECT 'flatMap', seq, pos, field FROM ({EXPLODE_FIELDS_SQL})
UNION ALL
SELECT 'filter', seq, 0, value FROM sensor_lines WHERE starts_with(value, 'sensor_1')
"""

PROJECT_READING_SQL = f"WITH {READINGS_CTE} SELECT seq, id, temperature FROM readings"

ROUTE_TAGS_SQL = f"""
WITH {READINGS_CTE}
SELECT seq, id, timestamp, temperature,
       [CASE WHEN {_HIGH} THEN 'high' ELSE 'low' END] AS tags
FROM readings
"""

SELECT_HIGH_SQL = f"WITH {READINGS_CTE} SELECT seq, id, timestamp, temperature FROM readings WHERE {_HIGH}"
SELECT_LOW_SQL = f"WITH {READINGS_CTE} SELECT seq, id, timestamp, temperature FROM readings WHERE NOT {_HIGH}"
SELECT_ALL_SQL = f"WITH {READINGS_CTE} SELECT seq, id, timestamp, temperature FROM readings"

THRESHOLD_ROUTING_SQL = f"""
WITH {READINGS_CTE}
SELECT CASE WHEN {_HIGH} THEN 'high' ELSE 'low' END AS label, seq, id, timestamp, temperature
FROM readings
UNION ALL
SELECT 'all', seq, id, timestamp, temperature FROM readings
"""

UNION_ALL_ROUTES_SQL = f"""
WITH {READINGS_CTE}
SELECT seq, id, timestamp, temperature FROM readings WHERE {_HIGH}
UNION ALL SELECT seq, id, timestamp, temperature FROM readings WHERE NOT {_HIGH}
UNION ALL SELECT seq, id, timestamp, temperature FROM readings
"""

CONNECT_STREAMS_SQL = f"""
WITH {READINGS_CTE}
SELECT CASE WHEN {_HIGH} THEN 'first' ELSE 'second' END AS side, seq,
       CASE WHEN {_HIGH} THEN {{'id': id, 'temperature': temperature}} END AS first,
       CASE WHEN NOT {_HIGH} THEN {{'id': id, 'timestamp': timestamp, 'temperature': temperature}} END
         AS second
FROM readings
"""

TEMPERATURE_STATUS_FEED_SQL = f"""
WITH {READINGS_CTE}
SELECT seq, id, CASE WHEN {_HIGH} THEN temperature END AS temperature,
       CASE WHEN {_HIGH} THEN 'high temperature' ELSE 'low temperature' END AS status
FROM readings
"""

RUNNING_MAX_FIRST_TIME_SQL = f"""
WITH {READINGS_CTE}
SELECT seq, id,
       first(timestamp) OVER (PARTITION BY id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS timestamp,
       max(temperature) OVER (PARTITION BY id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM readings
"""

RUNNING_MAX_LATEST_TIME_SQL = f"""
WITH {READINGS_CTE}
SELECT seq, id, timestamp,
       max(temperature) OVER (PARTITION BY id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM readings
"""

LEVEL_FROM_DELTAS_SQL = """
SELECT d.seq, d.sensor_id, d.emitted_ms,
       r.base_temp + sum(d.delta) OVER (PARTITION BY d.sensor_id ORDER BY d.seq
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level
FROM sensor_deltas d LEFT JOIN sensor_registry r ON d.sensor_id = r.sensor_id
"""

OUT_OF_ORDER_READINGS_SQL = f"""
WITH {READINGS_CTE}
SELECT seq, id, timestamp, max_before, max_before - timestamp AS behind
FROM (SELECT seq, id, timestamp,
             max(timestamp) OVER (PARTITION BY id ORDER BY seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
      FROM readings)
WHERE timestamp < max_before
"""

UNKNOWN_SENSOR_IDS_SQL = f"""
WITH {READINGS_CTE}
SELECT id, count(*)::BIGINT AS readings, min(seq) AS first_seq
FROM readings
WHERE id NOT IN (SELECT sensor_id FROM sensor_registry WHERE sensor_id IS NOT NULL)
GROUP BY id
"""

SENSOR_WINDOW_STATS_SQL = f"""
WITH {READINGS_CTE}
SELECT id, make_timestamp(w * 60000 * 1000) AS window_start, count(*)::BIGINT AS readings,
       min(temperature) FILTER (WHERE NOT isnan(temperature)) AS t_min,
       max(temperature) FILTER (WHERE NOT isnan(temperature)) AS t_max,
       avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS t_avg
FROM (SELECT *, floor(timestamp / 60000)::BIGINT AS w FROM readings)
GROUP BY id, w
"""

SENSOR_LATEST_SQL = f"""
WITH {READINGS_CTE}
SELECT id, max(seq) AS seq, arg_max(timestamp, seq) AS timestamp,
       arg_max(temperature, seq) AS temperature
FROM readings GROUP BY id
"""

MULTI_SOURCE_SQL = """
SELECT 'element' AS label, i::VARCHAR AS record FROM range(1, 10) t(i)
UNION ALL
SELECT 'file', value FROM sensor_lines
"""


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_lines")


def parsed_readings(spark: SparkSession, base_dir: str, keep: Sequence[str] = ("seq",)) -> DataFrame:
    return ops.readings(lines(spark, base_dir), keep)


def parse_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed readings ``seq, id, timestamp, temperature``."""
    return parsed_readings(spark, base_dir)


def malformed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine of ``parse_readings``: ``seq, text, reason``."""
    return ops.malformed(lines(spark, base_dir))


def parse_readings_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``parse_readings`` but failing on the first malformed line."""
    return ops.readings(lines(spark, base_dir), strict=True)


def line_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.line_lengths(lines(spark, base_dir))


def explode_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.explode_fields(lines(spark, base_dir))


def filter_prefix(spark: SparkSession, base_dir: str, prefix: str = ops.DEFAULT_PREFIX) -> DataFrame:
    return ops.filter_prefix(lines(spark, base_dir), prefix)


def line_fan_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lengths, fields and prefixed lines, labelled, from one scan of the lines."""
    return ops.fan_out(lines(spark, base_dir))


def write_line_fan_out(spark: SparkSession, base_dir: str, output_dir: str) -> None:
    """Write each labelled output to its own folder ``label=<name>`` in one pass."""
    line_fan_out(spark, base_dir).write.mode("overwrite").partitionBy("label").parquet(output_dir)


def project_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.project_reading(parsed_readings(spark, base_dir))


def route_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.tag_routes(parsed_readings(spark, base_dir))


def select_high(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.select_route(parsed_readings(spark, base_dir), routing.HIGH)


def select_low(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.select_route(parsed_readings(spark, base_dir), routing.LOW)


def select_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.select_routes(parsed_readings(spark, base_dir), [routing.HIGH, routing.LOW])


def threshold_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """``label, seq, id, timestamp, temperature``: high or low, plus every reading as all."""
    return routing.label_routes(parsed_readings(spark, base_dir))


def write_threshold_routing(spark: SparkSession, base_dir: str, output_dir: str) -> None:
    """One scan, one write: each route lands in its own ``label=`` folder."""
    threshold_routing(spark, base_dir).write.mode("overwrite").partitionBy("label").parquet(output_dir)


def union_all_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.union_routes(parsed_readings(spark, base_dir))


def connect_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.connect_routes(parsed_readings(spark, base_dir))


def temperature_status_feed_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.status_feed(parsed_readings(spark, base_dir))


def running_max_temperature_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensors.running_max_first_time(parsed_readings(spark, base_dir))


def running_max_latest_time_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensors.running_max_latest_time(parsed_readings(spark, base_dir))


def level_from_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's level after every delta: registered base plus the deltas so far."""
    return sensors.level_from_deltas(read_table(spark, base_dir, "sensor_deltas"),
                                     read_table(spark, base_dir, "sensor_registry"))


def out_of_order_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensors.out_of_order(parsed_readings(spark, base_dir))


def unknown_sensor_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensors.unknown_ids(parsed_readings(spark, base_dir),
                               read_table(spark, base_dir, "sensor_registry"))


def sensor_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensors.window_stats(parsed_readings(spark, base_dir))


def sensor_latest_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensors.latest_per_key(parsed_readings(spark, base_dir))


def multi_source_labelled_ingest(spark: SparkSession, base_dir: str,
                                 collection: Sequence[tuple] = ()) -> DataFrame:
    """A given list of readings, the integers 1 to 9 and the raw lines, each with its label."""
    from rivulet.sources.in_memory import labelled_sources

    return labelled_sources(spark, collection, range(1, 10), lines(spark, base_dir))
