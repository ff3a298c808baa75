"""Sales figures from orders that are each held once."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_sales_by_state(orders: DataFrame) -> DataFrame:
    """Orders, units and revenue per UTC day and state.

    ``orders`` holds one row for each order: ``id``, ``first_at``, the time of its
    first message, which fixes its day, and ``body``, its newest content.
    Orders without an id or without items do not count. States differ by more than the case
    of a to z; null is a state of its own. Null quantities and subtotals
    add nothing.
    """
    zero = F.lit(0)
    items = F.col("body.line_items")
    day = F.date_from_unix_date(F.floor(F.unix_micros("first_at") / 86_400_000_000).cast("int"))
    per_order = orders.where(F.col("id.order_id").isNotNull() & (F.size(items) > 0)).select(
        day.alias("day"),
        F.translate("body.state", ascii_lowercase, ascii_uppercase).alias("state"),
        F.aggregate(items, zero.cast("bigint"),
                    lambda total, i: total + F.coalesce(i["order_item_quantity"], zero)).alias("units"),
        F.aggregate(items, zero.cast("double"),
                    lambda total, i: total + F.coalesce(i["order_item_subtotal"].cast("double"), zero)).alias("revenue"))
    return per_order.groupBy("day", "state").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
