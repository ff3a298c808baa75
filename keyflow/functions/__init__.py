"""Column expressions built only from Spark's JVM functions (no Python UDFs)."""

from keyflow.functions.text import decode_utf8, raw_text
from keyflow.functions.json_text import (
    is_json_object,
    is_single_json_object,
    member_kind,
    member_text,
    parse_members,
    with_evaluated,
)

__all__ = [
    "decode_utf8",
    "raw_text",
    "is_json_object",
    "is_single_json_object",
    "member_kind",
    "member_text",
    "parse_members",
    "with_evaluated",
]
