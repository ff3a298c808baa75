"""Parse order bodies and flatten them to one row per line item.

The parse is ``from_json`` in its default permissive mode against the
declared order schema: a member that is missing, spelled in another case or
of the wrong JSON type becomes null (a number read into a string member keeps
its text); unknown members are ignored; surrounding white space is allowed;
of two concatenated objects only the first counts; a null, empty, truncated,
plain-text or top-level-array body has no items. Exploding the items then
drops bodies without items and keeps a null element as a row of null item
columns. Every step works on batch and streaming DataFrames alike and runs in
one stage without a shuffle.
"""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyflow.functions.json_text import STRICT_JSON
from keyflow.functions.text import raw_text
from keyflow.schemas import HEADER_FIELDS, ITEM_FIELDS, ITEM_SCHEMA, ORDER_LINE_COLUMNS, ORDER_SCHEMA


def parse_order(text: Column | str, schema: StructType | str = ORDER_SCHEMA,
                options: Mapping[str, str] | None = None) -> Column:
    """The typed order struct of a JSON body (string or binary column)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.from_json(raw_text(col), schema, {**STRICT_JSON, **(options or {})})


def item_texts(text: Column | str) -> Column:
    """The JSON text of each element of ``line_items``, null for one that is not an object."""
    raw = raw_text(text)
    texts = F.from_json(raw, "line_items array<string>", STRICT_JSON).getField("line_items")
    # A string that spells an object has the same text as that object; its kind tells them apart.
    kinds = F.from_json(raw, "line_items array<variant>", STRICT_JSON).getField("line_items")
    is_object = F.coalesce(F.transform(kinds, lambda v: F.schema_of_variant(v).startswith("OBJECT")),
                           F.transform(texts, lambda t: t.startswith("{")))
    return F.zip_with(texts, is_object, lambda t, known: F.when(known, t))


def order_items(order: Column, text: Column | str) -> Column:
    """The items of a parsed order, each on its own where one of another JSON type spoiled the array.

    The typed parse gives up a whole array for one element that is not an
    object. Only such bodies, and those without an array, are read again.
    """
    each = F.transform(item_texts(text), lambda t: F.from_json(t, ITEM_SCHEMA, STRICT_JSON))
    return F.coalesce(order.getField("line_items"), each)


def parse_payload(df: DataFrame, column: str = "value", schema: StructType | str = ORDER_SCHEMA,
                  options: Mapping[str, str] | None = None) -> DataFrame:
    """Replace the body column with its parsed struct; other columns are kept.

    ``options`` go to ``from_json``; ``{"mode": "FAILFAST"}`` stops the job at
    the first body that is not a well-formed object.
    """
    return df.withColumn(column, parse_order(column, schema, options))


def lift_fields(df: DataFrame, column: str = "value", fields: Iterable[str] = HEADER_FIELDS,
                keep: Iterable[str] = ("key",), carry: Iterable[str] = ("line_items",)) -> DataFrame:
    """Promote struct members to top-level columns, keeping ``keep`` and the carried members."""
    keep = list(keep)
    members = [F.col(column).getField(f).alias(f) for f in [*fields, *carry]]
    return df.select(*keep, *members)


def explode_items(df: DataFrame, column: str = "line_items", alias: str = "lines",
                  position: str | None = None) -> DataFrame:
    """One row per array element, other columns repeated.

    An absent or empty array yields no row; a null element yields one. With
    ``position`` the element's 0-based index is kept under that name.
    """
    others = [c for c in df.columns if c != column]
    if position:
        return df.select(*others, F.posexplode(F.col(column)).alias(position, alias)).withColumn(
            position, F.col(position).cast("int"))
    return df.select(*others, F.explode(F.col(column)).alias(alias))


def flatten_items(df: DataFrame, column: str = "lines",
                  renames: Iterable[tuple[str, str]] = ITEM_FIELDS,
                  header: Iterable[str] = HEADER_FIELDS, keep: Iterable[str] = ()) -> DataFrame:
    """Item struct members become renamed columns after the header columns."""
    items = [F.col(column).getField(src).alias(dst) for src, dst in renames]
    return df.select(*keep, *header, *items)


def flatten_orders(messages: DataFrame, value: str = "value", keep: Iterable[str] = (),
                   position: str | None = None,
                   options: Mapping[str, str] | None = None, parsed: str | None = None) -> DataFrame:
    """Order messages to order lines: parse, lift the header, explode the items, flatten.

    ``keep`` carries message columns (for example topic, partition and
    offset) in front of the twelve order-line columns; ``position`` adds each
    element's 0-based index in ``line_items``; ``parsed`` names a column
    holding the already parsed order, so a caller that also classifies the
    bodies parses each one once.

    The header and the items array are lifted out of the parsed struct before
    the explode, so each generated row carries seven header values rather
    than a copy of the whole order. The explode is ``posexplode_outer``
    followed by dropping rows without a position: same rows as ``explode``,
    but the optimizer infers no ``size(line_items) > 0`` filter, which it
    would push below the projection and so parse every body a second time.
    """
    keep = list(keep)
    lifted = lifted_orders(messages, value, keep, options, parsed)
    pos = position or "_pos"
    rows = lifted.select(*keep, *HEADER_FIELDS, F.posexplode_outer("_items").alias(pos, "_item")).where(
        F.col(pos).isNotNull())
    extra = [F.col(pos).cast("int").alias(position)] if position else []
    items = [F.col("_item").getField(src).alias(dst) for src, dst in ITEM_FIELDS]
    return rows.select(*keep, *extra, *HEADER_FIELDS, *items)


def lifted_orders(messages: DataFrame, value: str = "value", keep: Iterable[str] = (),
                  options: Mapping[str, str] | None = None, parsed: str | None = None) -> DataFrame:
    """One row per message: the ``keep`` columns, the header fields and the line items as ``_items``."""
    keep = list(keep)
    if parsed is None:
        with_order = messages.select(*keep, F.col(value).alias("_text"), parse_order(value, options=options).alias("order"))
    else:
        # The body was parsed already (a struct column of the order schema); reuse it.
        with_order = messages.select(*keep, F.col(value).alias("_text"), F.col(parsed).alias("order"))
    return with_order.select(*keep, *[F.col("order").getField(f).alias(f) for f in HEADER_FIELDS],
                             order_items(F.col("order"), "_text").alias("_items"))


def lifted_order_lines(lifted: DataFrame) -> DataFrame:
    """The order lines of :func:`lifted_orders` that a stream has evaluated already.

    A micro-batch that gets them needs only this short plan, which matters
    where batches are small and many.
    """
    return lifted.selectExpr(*HEADER_FIELDS, "explode(_items) AS _item").selectExpr(
        *HEADER_FIELDS, *[f"_item.{src} AS {dst}" for src, dst in ITEM_FIELDS]).select(*ORDER_LINE_COLUMNS)


def order_lines(messages: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Exactly the twelve order-line columns for every line item of every message."""
    return flatten_orders(messages, options=options).select(*ORDER_LINE_COLUMNS)


def sql_stage(df: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``df`` under ``view`` and run a SQL statement over it.

    Works on streams too: the result of a SQL stage over a streaming view is
    itself a stream.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)
