"""Parsing and flattening order bodies: golden rows, edge cases, brute force, plan shape."""

import json

import pytest

import brute_force_rules as R
from helpers import body_parses, envelopes, multiset
from keyflow.operators.orders import explode_items, flatten_items, lift_fields, order_lines, parse_payload, sql_stage
from keyflow.operators.envelope import decode_envelope
from keyflow.schemas import ORDER_LINE_COLUMNS

# Two orders rebuilt from a pasted table preview; customer names are made up for the test.
ORDER_1 = ('{"order_id":1,"customer_id":11599,"customer_fname":"First1","customer_lname":"Last1","city":"Hickory",'
           '"state":"NC","pincode":28601,"line_items":[{"order_item_id":1,"order_item_product_id":957,'
           '"order_item_quantity":1,"order_item_product_price":299.98,"order_item_subtotal":299.98}]}')
ORDER_2 = ('{"order_id":2,"customer_id":256,"customer_fname":"First2","customer_lname":"Last2","city":"Chicago",'
           '"state":"IL","pincode":60625,"line_items":[{"order_item_id":2,"order_item_product_id":1073,'
           '"order_item_quantity":1,"order_item_product_price":199.99,"order_item_subtotal":199.99},'
           '{"order_item_id":3,"order_item_product_id":502,"order_item_quantity":5,"order_item_product_price":50.0,'
           '"order_item_subtotal":250.0},{"order_item_id":4,"order_item_product_id":403,"order_item_quantity":1,'
           '"order_item_product_price":129.99,"order_item_subtotal":129.99}]}')


def _rounded(df):
    return sorted((r.order_id, r.item_id, r.product_id, r.quantity, round(float(r.price), 2), round(float(r.subtotal), 2))
                  for r in df.collect())


def test_golden_orders(spark):
    lines = order_lines(envelopes(spark, [ORDER_1, ORDER_2], keys=["11599", "256"]))
    assert lines.columns == list(ORDER_LINE_COLUMNS)
    assert _rounded(lines) == [
        (1, 1, 957, 1, 299.98, 299.98),
        (2, 2, 1073, 1, 199.99, 199.99),
        (2, 3, 502, 5, 50.0, 250.0),
        (2, 4, 403, 1, 129.99, 129.99),
    ]
    headers = {(r.order_id, r.customer_id, r.city, r.state, r.pincode) for r in lines.collect()}
    assert headers == {(1, 11599, "Hickory", "NC", 28601), (2, 256, "Chicago", "IL", 60625)}


def _variant(change):
    obj = json.loads(ORDER_1)
    change(obj)
    return json.dumps(obj)


def _set_item(field, value):
    def change(o):
        o["line_items"][0][field] = value
    return change


EDGE_CASES = [
    ("trailing newline", ORDER_1 + "\n", 1),
    ("unknown field", _variant(lambda o: o.update(channel="web")), 1),
    ("empty items", _variant(lambda o: o.update(line_items=[])), 0),
    ("items removed", _variant(lambda o: o.pop("line_items")), 0),
    ("null element", _variant(lambda o: o.update(line_items=[None])), 1),
    ("items object", _variant(lambda o: o.update(line_items={"order_item_id": 1})), 0),
    ("other case", _variant(lambda o: o.update(ORDER_ID=o.pop("order_id"))), 1),
    ("quoted pincode", _variant(lambda o: o.update(pincode="02860")), 1),
    ("fractional quantity", _variant(_set_item("order_item_quantity", 1.5)), 1),
    ("quoted price", _variant(_set_item("order_item_product_price", "2.5")), 1),
    ("numeric city", _variant(lambda o: o.update(city=12)), 1),
    ("truncated", ORDER_1[:120], 0),
    ("plain text", "order export v2", 0),
    ("array", "[" + ORDER_1 + "]", 0),
    ("empty", "", 0),
    ("null", None, 0),
    ("two objects", ORDER_1 + ORDER_2, 1),
    ("byte-order mark", "﻿" + ORDER_1, 0),
    ("pretty printed", json.dumps(json.loads(ORDER_2), indent=2), 3),
    ("invalid utf-8 in a name", ORDER_1.replace("First1", "Fir\udcffst").encode("utf-8", "surrogateescape"), 1),
]


@pytest.mark.parametrize("label,body,rows", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_cases_match_rules(spark, label, body, rows):
    got = order_lines(envelopes(spark, [body]))
    assert got.count() == rows
    assert multiset(got) == multiset(spark.createDataFrame(R.order_lines(body), got.schema))


def test_edge_case_values(spark):
    def one(change):
        return order_lines(envelopes(spark, [_variant(change)])).collect()[0]

    assert one(lambda o: o.update(ORDER_ID=o.pop("order_id"))).order_id is None
    assert one(lambda o: o.update(pincode="02860")).pincode is None
    assert one(_set_item("order_item_quantity", 1.5)).quantity is None
    assert one(_set_item("order_item_product_price", "2.5")).price is None
    assert one(lambda o: o.update(city=12)).city == "12"
    row = order_lines(envelopes(spark, [_variant(lambda o: o.update(line_items=[None]))])).collect()[0]
    assert row.order_id == 1 and row.item_id is None and row.subtotal is None
    assert order_lines(envelopes(spark, [ORDER_1 + ORDER_2])).collect()[0].order_id == 1


def test_step_by_step_equals_composed(spark, odd_dir):
    messages = spark.read.parquet(f"{odd_dir}/order_messages.parquet")
    decoded = decode_envelope(messages)
    parsed = parse_payload(decoded, "value")
    lifted = lift_fields(parsed, "value")
    exploded = explode_items(lifted, "line_items", "lines")
    flat = flatten_items(exploded, "lines")
    assert multiset(flat) == multiset(order_lines(messages))


def test_sql_stage_over_a_view(spark):
    msgs = envelopes(spark, [ORDER_1, ORDER_2])
    out = sql_stage(parse_payload(msgs), "parsed_messages_view",
                    "SELECT value.order_id AS order_id, explode(value.line_items) AS lines FROM parsed_messages_view")
    assert sorted(r.order_id for r in out.collect()) == [1, 2, 2, 2]


def test_flatten_plan_is_one_stage_one_parse(spark, sf0001):
    scan = spark.read.parquet(f"{sf0001}/order_messages.parquet")
    plan = order_lines(scan)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert body_parses(plan) == 1
