"""Schemas of the message envelope, the order payload and the order line."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a topic message as a Kafka reader returns them; the archive keeps the same shape.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE_SCHEMA.fields)
POSITION_COLUMNS = ("topic", "partition", "offset")

# Order header fields, in output order.
HEADER_FIELDS = (
    "order_id",
    "customer_id",
    "customer_fname",
    "customer_lname",
    "city",
    "state",
    "pincode",
)

# Line-item payload field -> order-line column, in output order.
ITEM_FIELDS = (
    ("order_item_id", "item_id"),
    ("order_item_product_id", "product_id"),
    ("order_item_quantity", "quantity"),
    ("order_item_product_price", "price"),
    ("order_item_subtotal", "subtotal"),
)

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("order_item_id", T.LongType(), True),
        T.StructField("order_item_product_id", T.LongType(), True),
        T.StructField("order_item_quantity", T.LongType(), True),
        T.StructField("order_item_product_price", T.FloatType(), True),
        T.StructField("order_item_subtotal", T.FloatType(), True),
    ]
)

# The JSON order body: seven header fields and an array of five-field items.
ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("customer_fname", T.StringType(), True),
        T.StructField("customer_lname", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("pincode", T.LongType(), True),
        T.StructField("line_items", T.ArrayType(ITEM_SCHEMA, True), True),
    ]
)

# One flat row per line item, header repeated.
ORDER_LINE_SCHEMA = T.StructType(
    [f for f in ORDER_SCHEMA.fields if f.name != "line_items"]
    + [
        T.StructField(out, src.dataType, True)
        for (name, out), src in zip(ITEM_FIELDS, ITEM_SCHEMA.fields)
    ]
)
ORDER_LINE_COLUMNS = tuple(f.name for f in ORDER_LINE_SCHEMA.fields)

# Order lines with the position of the message and element they came from.
LINEAGE_LINE_SCHEMA = T.StructType(
    [f for f in ENVELOPE_SCHEMA.fields if f.name in POSITION_COLUMNS]
    + [T.StructField("item_pos", T.IntegerType(), True)]
    + list(ORDER_LINE_SCHEMA.fields)
)
