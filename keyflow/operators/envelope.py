"""Message envelope projections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyflow.functions.text import decode_utf8


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Key and value become UTF-8 text; topic, partition, offset, timestamp and timestampType pass through.

    Null stays null, an empty value becomes the empty string and white space,
    including a trailing line feed, is kept. No field of the body is read.
    """
    return messages.withColumns({"key": decode_utf8("key"), "value": decode_utf8("value")})
