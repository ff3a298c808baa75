"""Structural checks on JSON text, evaluated inside the JVM.

``from_json`` is forgiving: it reads the first of several concatenated
objects and returns a struct of nulls for text that is not JSON. Publishing
and reconciliation need sharper answers, such as "is this line exactly one
JSON object" or "is this member a number or a string". These helpers give
them with Spark's own JSON functions so they stay vectorised and codegen'd.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON's insignificant white space.
JSON_WHITESPACE = " \t\r\n"

# Only what the JSON standard allows; Spark would also take single quotes and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_json_object(text: Column | str) -> Column:
    """True when the text starts with a complete JSON object.

    Surrounding white space is allowed and anything after the first object is
    ignored, which is exactly how a strict ``from_json`` reads a value. Never
    null.
    """
    # With nothing but the corrupt-record column to fill, an object gives a struct of
    # null, anything else the text itself, and a blank text no struct at all.
    read = F.from_json(_c(text), "_corrupt string", {**STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt"})
    return read.eqNullSafe(F.struct(F.lit(None).cast("string").alias("_corrupt")))


def is_single_json_object(text: Column | str) -> Column:
    """True when the text is one JSON object and nothing else, apart from white space.

    Wrapping the text as the only element of an array and as the only member
    of an object makes the JSON parser reject anything after the first
    value: the array form fails on a second value or a stray ``}``, the
    object form on a stray ``]``. Those two also take single quotes, which
    :func:`is_json_object` does not. Never null.
    """
    t = _c(text)
    starts_with_brace = t.rlike(r"^[ \t\r\n]*\{")
    one_array_element = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    one_member = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), t, F.lit("}")))) == 1
    # CASE evaluates its branches lazily: text that cannot be an object skips both parses.
    return F.when(F.coalesce(starts_with_brace, F.lit(False)),
                  F.coalesce(one_array_element & one_member & is_json_object(t), F.lit(False))).otherwise(F.lit(False))


def parse_members(text: Column | str, members: dict[str, str]) -> Column:
    """Parse only the named top-level members, each with its Spark type (DDL)."""
    ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in members.items())
    return F.from_json(_c(text), ddl, STRICT_JSON)


def with_evaluated(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that later steps can use many times without evaluating them again.

    The optimizer copies a column's expression into every filter and
    projection above it, so a parsed body that is tested and then read would
    be parsed several times. It does not copy out of a generator, hence the
    detour through an array of one element.
    """
    one = F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    return df.select("*", F.inline_outer(one))


def member_kind(variant_member: Column) -> Column:
    """JSON kind of a member parsed as VARIANT: number, string, boolean, object, array or null.

    Null when the member is absent.
    """
    t = F.schema_of_variant(variant_member)
    return (
        F.when(variant_member.isNull(), F.lit(None))
        .when(t.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"), F.lit("number"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("other"))
    )


def member_text(variant_member: Column) -> Column:
    """A string member's content or a number member's decimal text.

    Integers and strings come back exactly as written. A fractional number
    is rendered from its parsed value, so trailing zeros and exponent forms
    of the original text are not kept (``-0.50`` gives ``-0.5``).
    """
    return F.variant_get(variant_member, "$", "string")
