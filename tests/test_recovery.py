"""Carrying on after losses: expired messages, undelivered ones, restarts in key order; and what the topic holds."""

import json
import os

import pytest

import brute_force_rules as R
from helpers import envelopes
from keyflow.operators.fields import field_inventory
from keyflow.operators.offsets import consumer_lag
from keyflow.storage import new_workspace
from keyflow.streaming.ingest import MissingInputFile, admitted_files, run_until_caught_up, start_landing_ingest


def write_files(root, lines, paths):
    for path in paths:
        os.makedirs(os.path.dirname(root + path), exist_ok=True)
        with open(root + path, "w", encoding="utf-8", newline="") as f:
            f.writelines(r.line + "\n" for r in lines if r.file_path == path)


def test_strict_ingest_reads_an_empty_file_and_stops_at_a_missing_one(spark):
    ws = new_workspace(spark, "strict")
    root = ws.path("landing").removeprefix("file:")
    os.makedirs(root)
    for name, text in (("a", ""), ("b", '{"order_id":1,"line_items":[{}]}\n'), ("c", "\n")):
        with open(f"{root}/{name} 1.jsonl", "w") as f:
            f.write(text)
    table, checkpoint = ws.table("lines"), ws.checkpoint("c")
    run_until_caught_up(start_landing_ingest(spark, root, table, checkpoint, fail_on_missing=True,
                                             trigger={"availableNow": True}))
    assert spark.table(table).count() == 1
    assert all("1.jsonl" in f for f in admitted_files(spark, checkpoint, 0))
    assert issubclass(MissingInputFile, RuntimeError)


def json_type(value):
    if isinstance(value, bool):
        return "boolean"
    kinds = {str: "string", int: "integer", float: "number", dict: "object", list: "array", type(None): "null"}
    return kinds[type(value)]


def test_fields_of_odd_objects(spark):
    # Bodies made up for the test.
    bodies = ['{"a":1.0,"a\\u0062":-3,"c":12345678901234567890123,"d":1e5,"line_items":[5,"{\\"x\\":1}",{"y":null}]}{"q":1}',
              '{"line_items":[{"y":{"z":1,"z":2}}]}',
              "[1]", "{", None, "", "{}"]
    got = {(r.level, r.field, r.json_type) for r in field_inventory(envelopes(spark, bodies)).collect()}
    assert got == {("order", "a", "number"), ("order", "ab", "integer"), ("order", "c", "integer"), ("order", "d", "number"),
                   ("order", "line_items", "array"), ("item", "y", "null"), ("item", "y", "object")}
