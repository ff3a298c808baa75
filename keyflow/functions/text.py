"""Binary-to-text decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def raw_text(col: Column | str) -> Column:
    """Bytes reinterpreted as a string, byte for byte; what a JSON parser is fed."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def decode_utf8(col: Column | str) -> Column:
    """UTF-8 text of a binary column; each invalid byte sequence becomes U+FFFD.

    Null stays null and an empty value becomes the empty string. Repairing the
    text keeps every later step (grouping, joining, Arrow transfer) on valid
    strings.
    """
    return F.make_valid_utf8(raw_text(col))
