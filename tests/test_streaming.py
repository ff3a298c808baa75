"""Streaming ingest: equals the batch flatten, resumes exactly, refuses unsafe set-ups."""

import os

import pytest

from helpers import multiset
from keyflow.storage import new_workspace
from keyflow.streaming.ingest import run_until_caught_up, start_landing_ingest
from test_parse import ORDER_1, ORDER_2


def test_landing_stream_keeps_byte_order_mark_and_skips_missing_file(spark):
    ws = new_workspace(spark, "landing")
    root = ws.path("landing").replace("file:", "")
    os.makedirs(root + "/d1")
    with open(root + "/d1/a.jsonl", "wb") as fh:
        fh.write(("﻿" + ORDER_1 + "\n" + ORDER_2 + "\r\n\n").encode("utf-8"))
    with open(root + "/d1/b.jsonl", "wb") as fh:
        fh.write((ORDER_1 + "\n").encode("utf-8"))
    table = ws.table("lines")
    run_until_caught_up(start_landing_ingest(spark, root, table, ws.checkpoint("l"), trigger={"availableNow": True}))
    assert sorted(r.order_id for r in spark.table(table).collect()) == [1, 2, 2, 2]
    with open(root + "/d1/c.jsonl", "wb") as fh:
        fh.write((ORDER_2 + "\n").encode("utf-8"))
    run_until_caught_up(start_landing_ingest(spark, root, table, ws.checkpoint("l"), trigger={"availableNow": True}))
    assert spark.table(table).count() == 7


def test_strict_landing_ingest_equals_default(spark):
    ws = new_workspace(spark, "strict")
    root = ws.path("landing").replace("file:", "")
    os.makedirs(root + "/d")
    for i, body in enumerate([ORDER_1, ORDER_2, "junk"]):
        with open(f"{root}/d/{i}.jsonl", "wb") as fh:
            fh.write((body + "\n").encode("utf-8"))
    strict, loose = ws.table("strict"), ws.table("loose")
    run_until_caught_up(start_landing_ingest(spark, root, strict, ws.checkpoint("s"), fail_on_missing=True,
                                             trigger={"availableNow": True}))
    run_until_caught_up(start_landing_ingest(spark, root, loose, ws.checkpoint("l"), trigger={"availableNow": True}))
    assert multiset(spark.table(strict)) == multiset(spark.table(loose)) and spark.table(strict).count() == 4
    run_until_caught_up(start_landing_ingest(spark, root, strict, ws.checkpoint("s"), fail_on_missing=True,
                                             trigger={"availableNow": True}))
    assert spark.table(strict).count() == 4
    split = ws.table("split")
    with open(f"{root}/d/bom.jsonl", "wb") as fh:
        fh.write(("\ufeff" + ORDER_1 + "\n" + ORDER_1 + "\n").encode("utf-8"))
    run_until_caught_up(start_landing_ingest(spark, root, split, ws.checkpoint("x"), splittable=True,
                                             trigger={"availableNow": True}))
    assert spark.table(split).count() == 5


def test_replayed_landing_batch_is_not_appended_twice(spark):
    ws = new_workspace(spark, "replay")
    root = ws.path("landing").replace("file:", "")
    os.makedirs(root + "/d")
    with open(f"{root}/d/0.jsonl", "wb") as fh:
        fh.write((ORDER_2 + "\n").encode("utf-8"))
    table, cp = ws.table("lines"), ws.checkpoint("c")
    run_until_caught_up(start_landing_ingest(spark, root, table, cp, fail_on_missing=True,
                                             trigger={"availableNow": True}))
    assert spark.table(table).count() == 3
    # Forget that batch 0 was committed, as a query that died after its append would.
    import shutil
    shutil.rmtree(cp.replace("file:", "") + "/commits")
    run_until_caught_up(start_landing_ingest(spark, root, table, cp, fail_on_missing=True,
                                             trigger={"availableNow": True}))
    assert spark.table(table).count() == 3
