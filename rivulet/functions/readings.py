"""Parsing of comma-separated sensor lines ``id,timestamp,temperature``.

Rules (the same for files, Kafka payloads and streams):

* split at every comma; fields after the third are ignored;
* ``id`` is field 1 exactly as written (case and spaces kept);
* ``timestamp`` is field 2 without surrounding space, tab, CR or LF, read as a base-10
  integer with optional sign, kept in its own unit;
* ``temperature`` is field 3, trimmed the same way, read as a decimal number with optional
  sign and exponent, or ``NaN`` / ``Infinity`` in any case;
* anything else is malformed, with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters trimmed around numeric fields.
FIELD_TRIM = " \t\r\n"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NAN_PATTERN = r"^[+-]?nan\z"
INFINITY_PATTERN = r"^[+-]?infinity\z"

# Reasons attached to lines set aside.
REASON_NULL = "null line"
REASON_EMPTY = "empty line"
REASON_FIELDS = "fewer than three fields"
REASON_TIMESTAMP = "timestamp is not an integer"
REASON_TEMPERATURE = "temperature is not a number"

READING_FIELDS = ("id", "timestamp", "temperature")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_field(c: Column) -> Column:
    return F.btrim(c, F.lit(FIELD_TRIM))


def parse_integer(text: Column) -> Column:
    """Base-10 integer text (already trimmed) to bigint; null when it does not read."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Decimal, NaN or Infinity text (already trimmed) to double; null when it does not read."""
    low = F.lower(text)
    return (F.when(low.rlike(NAN_PATTERN), F.lit(float("nan")))
            .when(low.rlike(INFINITY_PATTERN),
                  F.when(low.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
            .when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def with_parsed_reading(df: DataFrame, value_col: str = "value") -> DataFrame:
    """``df`` plus ``id, timestamp, temperature, reason``; ``reason`` is null for a good line.

    The parse runs as staged projections (split, trim, read, check), so each step is computed
    once per line and later steps refer to earlier results by name.
    """
    cols = [F.col(c) for c in df.columns]
    v = F.col(value_col)
    staged = (df.select(*cols, F.split(v, ",", -1).alias("_fields"))
              .select(*cols, F.col("_fields"),
                      trim_field(F.get("_fields", 1)).alias("_ts_text"),
                      trim_field(F.get("_fields", 2)).alias("_t_text"))
              .select(*cols, F.col("_fields"),
                      parse_integer(F.col("_ts_text")).alias("_ts"),
                      parse_decimal(F.col("_t_text")).alias("_temp")))
    reason = (F.when(v.isNull(), F.lit(REASON_NULL))
              .when(v == "", F.lit(REASON_EMPTY))
              .when(F.size("_fields") < 3, F.lit(REASON_FIELDS))
              .when(F.col("_ts").isNull(), F.lit(REASON_TIMESTAMP))
              .when(F.col("_temp").isNull(), F.lit(REASON_TEMPERATURE)))
    checked = staged.select(*cols, "_fields", "_ts", "_temp", reason.alias("reason"))
    good = F.col("reason").isNull()
    return checked.select(
        *cols,
        F.when(good, F.get("_fields", 0)).alias("id"),
        F.when(good, F.col("_ts")).alias("timestamp"),
        F.when(good, F.col("_temp")).alias("temperature"),
        F.col("reason"),
    )


def select_where(df: DataFrame, condition: Column, cols) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``cols``.

    The rows pass through a generator (zero or one element per row) instead of a filter.
    A filter would be pushed below the projections that compute ``condition`` and inline
    them, so the parse would run twice; the generator keeps it after them.
    """
    row = F.struct(*cols)
    row_type = df.select(row.alias("r")).schema["r"].dataType.simpleString()
    return df.select(F.inline(F.when(condition, F.array(row))
                              .otherwise(F.array().cast(f"array<{row_type}>"))))
