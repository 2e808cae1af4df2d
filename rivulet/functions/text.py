"""Tokenizers and splitters with Java ``String.split`` semantics.

Java's split with a one-character separator drops trailing empty strings: an empty
input gives one empty token, an input made only of separators gives none, and a
leading or doubled separator gives an empty token. Spark's ``split`` keeps trailing
empties, so trailing separators are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of Java's \s class, the separators of the whitespace tokenizer:
# space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def _empty() -> Column:
    return F.array().cast("array<string>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_inner(value, sep: str) -> Column:
    """Split at every ``sep`` (one literal character), dropping trailing empty parts."""
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    v = _col(value)
    stripped = F.rtrim(v, F.lit(sep))
    pattern = "\\" + sep if not sep.isalnum() else sep
    return (F.when(v == "", F.array(F.lit("")))
            .when(stripped == "", _empty())
            .otherwise(F.split(stripped, pattern, -1)))


def space_tokens(value) -> Column:
    """Tokens of a line split at each single space U+0020 (empty words kept inside)."""
    return split_keep_inner(value, " ")


def comma_fields(value) -> Column:
    """Fields of a line split at each comma, trailing empty fields dropped."""
    return split_keep_inner(value, ",")


def whitespace_tokens(value) -> Column:
    """Non-empty tokens between runs of ASCII whitespace; other Unicode spaces are kept."""
    parts = F.split(_col(value), ASCII_WHITESPACE + "+", -1)
    return F.filter(parts, lambda t: t != "")


def char_length(value) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(value))


def utf16_length(value) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length`` counts."""
    return (F.octet_length(F.encode(_col(value), "UTF-16BE")) / 2).cast("int")
