"""Which fields and JSON types order messages really have."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.json_text import STRICT_JSON, is_json_object, member_kind, with_evaluated
from keyflow.functions.text import raw_text
from keyflow.operators.orders import item_texts
from keyflow.schemas import ITEM_SCHEMA, ORDER_SCHEMA

_TYPE_NAMES = {"bigint": "long", "string": "string", "float": "float"}


# How JSON text shows its kind; a string's text comes without its quotes.
_LOOKS = (("^[{]", "object"), (r"^\[", "array"), ("^(true|false)$", "boolean"), (r"^-?[0-9]+([.eE][0-9.eE+-]+)?$", "number"))


def _looks(text: Column) -> Column:
    kind = F.when(text.isNull(), F.lit("null"))
    for pattern, name in _LOOKS:
        kind = kind.when(text.rlike(pattern), F.lit(name))
    return kind.otherwise(F.lit("string"))


def _members(text: Column, level: str) -> Column:
    """(level, field, json_type) of each member of a JSON object, whatever its name."""
    members = F.map_entries(F.from_json(text, "map<string, string>", STRICT_JSON))
    values = F.map_values(F.from_json(text, "map<string, variant>", STRICT_JSON))
    # A value that names a member twice is no variant; there the texts have to tell.
    kinds = F.coalesce(F.transform(values, lambda v: F.coalesce(member_kind(v), F.lit("null"))),
                       F.transform(members, lambda m: _looks(m["value"])))

    def member(entry: Column, kind: Column) -> Column:
        whole = (kind == "number") & entry["value"].rlike("^-?[0-9]+$")
        return F.struct(F.lit(level).alias("level"), entry["key"].alias("field"),
                        F.when(whole, F.lit("integer")).otherwise(kind).alias("json_type"))

    return F.zip_with(members, kinds, member)


def expected_types() -> dict[tuple[str, str], str]:
    """The type the order schema expects of each (level, field)."""
    levels = (("order", ORDER_SCHEMA), ("item", ITEM_SCHEMA))
    return {(level, f.name): _TYPE_NAMES.get(f.dataType.simpleString(), "array") for level, s in levels for f in s}


def field_inventory(messages: DataFrame) -> DataFrame:
    """Fields found in order objects: level, field, json_type, messages, expected_type.

    ``level`` is ``order`` for members of the body and ``item`` for members
    of the objects in its ``line_items``; names are compared exactly. A
    message counts once for each combination it holds. Bodies that are not
    an object have no fields. Of two concatenated objects the first counts.
    """
    text = raw_text("value")
    bodies = messages.where(is_json_object(text)).select(text.alias("text"))
    items = F.coalesce(item_texts("text"), F.array().cast("array<string>"))
    in_items = F.flatten(F.transform(F.filter(items, lambda t: t.isNotNull()), lambda t: _members(t, "item")))
    found = with_evaluated(bodies, {"found": F.array_distinct(F.concat(_members(F.col("text"), "order"), in_items))})
    counts = found.select(F.inline("found")).groupBy("level", "field", "json_type").agg(
        F.count(F.lit(1)).alias("messages"))
    known = F.create_map(*chain.from_iterable(
        (F.lit(f"{level}.{name}"), F.lit(type_name)) for (level, name), type_name in expected_types().items()))
    return counts.withColumn("expected_type", F.try_element_at(known, F.concat_ws(".", "level", "field")))
