"""What the text operators share: stored intermediate tables, word splitting and holdouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.session import stored

__all__ = ["SPACES", "WORD", "held_out", "one_space", "stored"]

#: White space between words: the space and the ASCII controls from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
#: A word is a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def one_space(text: Column) -> Column:
    """Text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document's id falls into the fold that no model may learn from.

    The fold is the CRC-32 of the id written as decimal text; a null id counts as empty text.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold
