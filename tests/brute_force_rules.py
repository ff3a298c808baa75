"""Plain-Python statements of the parsing and keying rules, for brute-force checks.

They run row by row in the test process and only over small test inputs;
the library itself never uses them.
"""

from __future__ import annotations

import json
import math
import struct

_WS = " \t\r\n"
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
_decoder = json.JSONDecoder()


def first_object(text: str | None):
    """The first JSON value of the text if it is an object, else None."""
    if text is None:
        return None
    s = text.lstrip(_WS)
    if not s:
        return None
    try:
        value, _ = _decoder.raw_decode(s)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def single_object(text: str | None):
    """The object if the whole text is exactly one JSON object, else None."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_long(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if LONG_MIN <= v <= LONG_MAX else None


def as_float(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    f = float(v)
    if math.isinf(f) or math.isnan(f):
        return f
    return struct.unpack("f", struct.pack("f", f))[0]


def as_string(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return None if v is None else json.dumps(v, separators=(",", ":"))


HEADER = [("order_id", as_long), ("customer_id", as_long), ("customer_fname", as_string),
          ("customer_lname", as_string), ("city", as_string), ("state", as_string), ("pincode", as_long)]
ITEMS = [("order_item_id", as_long), ("order_item_product_id", as_long), ("order_item_quantity", as_long),
         ("order_item_product_price", as_float), ("order_item_subtotal", as_float)]


def order_lines(value: bytes | str | None) -> list[tuple]:
    """Order-line tuples (12 fields) one message body gives."""
    text = value.decode("utf-8", errors="replace") if isinstance(value, (bytes, bytearray)) else value
    obj = first_object(text)
    if obj is None:
        return []
    items = obj.get("line_items")
    if not isinstance(items, list):
        return []
    head = tuple(conv(obj.get(k)) for k, conv in HEADER)
    rows = []
    for it in items:
        if isinstance(it, dict):
            rows.append(head + tuple(conv(it.get(k)) for k, conv in ITEMS))
        else:
            rows.append(head + (None,) * len(ITEMS))
    return rows


def outcome(value: bytes | None) -> tuple[str, int]:
    if value is None or len(value) == 0:
        return "empty", 0
    obj = first_object(value.decode("utf-8", errors="replace"))
    if obj is None:
        return "unparsed", 0
    items = obj.get("line_items")
    if not isinstance(items, list) or not items:
        return "no_items", 0
    return "items", len(items)


def publish_key(line: str) -> tuple[str | None, str | None]:
    """(key, refusal reason) of a landing line."""
    if line.strip(_WS) == "":
        return None, "blank"
    obj = single_object(line)
    if obj is None:
        return None, "not_one_object"
    cid = obj.get("customer_id")
    if isinstance(cid, str):
        return cid, None
    if isinstance(cid, (int, float)) and not isinstance(cid, bool):
        return json.dumps(cid), None
    return None, "no_customer_id"


def line_order_id(line: str):
    obj = single_object(line)
    return None if obj is None else as_long(obj.get("order_id"))
