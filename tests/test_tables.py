"""Managed tables: create, append, growth, detail and the batch/stream guards."""

import time

import pytest
from pyspark.sql import functions as F

from helpers import multiset
from keyflow.plans import batch_tables
from keyflow.schemas import ORDER_LINE_SCHEMA
from keyflow.sinks.tables import (
    append_table,
    create_empty_table,
    create_table,
    preview,
    row_count,
    table_detail,
    table_detail_row,
)
from keyflow.storage import new_workspace


def test_create_then_append(spark):
    ws = new_workspace(spark, "t")
    name = ws.table("sample")
    create_table(spark.createDataFrame([(1, "A"), (2, "B")], ["id", "value"]).coalesce(1), name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "A"), (2, "B")]
    first = table_detail_row(spark, name)
    assert first["numFiles"] == 1 and first["format"] == "parquet" and first["partitionColumns"] == []
    with pytest.raises(Exception, match="ALREADY_EXISTS|already exists"):
        create_table(spark.createDataFrame([(9, "Z")], ["id", "value"]), name)
    time.sleep(0.01)
    append_table(spark.createDataFrame([(3, "A"), (4, "B")], ["id", "value"]).coalesce(1), name)
    second = table_detail_row(spark, name)
    assert spark.table(name).count() == 4
    assert second["numFiles"] == 2 and second["sizeInBytes"] > first["sizeInBytes"]
    assert second["createdAt"] == first["createdAt"]
    assert second["lastModified"] >= first["lastModified"] >= first["createdAt"]


def test_append_rejects_mismatched_columns(spark):
    ws = new_workspace(spark, "t")
    name = ws.table("sample")
    create_table(spark.createDataFrame([(1, "A")], "id bigint, value string"), name)
    for bad in ([(2,)], "id bigint"), ([(2, "B", 1)], "id bigint, value string, extra int"), ([("x", "B")], "id string, value string"):
        with pytest.raises(Exception):
            append_table(spark.createDataFrame(*bad), name)
    assert spark.table(name).count() == 1


def test_columns_matched_by_name(spark):
    ws = new_workspace(spark, "t")
    name = ws.table("sample")
    create_table(spark.createDataFrame([(1, "A")], "id bigint, value string"), name)
    append_table(spark.createDataFrame([("B", 2)], "value string, id bigint"), name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "A"), (2, "B")]


def test_batch_rounds_keep_every_row(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/batch_rows.parquet")
    got = batch_tables.append_batch_table(spark, odd_dir)
    assert multiset(got) == multiset(rows.select("id", "value"))
    created = batch_tables.create_batch_table(spark, odd_dir)
    assert multiset(created) == multiset(rows.where("write_round = 0").select("id", "value"))


def test_growth_and_detail_laws(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/batch_rows.parquet")
    growth = {r.write_round: r.rows_after for r in batch_tables.batch_table_growth(spark, odd_dir).collect()}
    per_round = {r.write_round: r["count"] for r in rows.groupBy("write_round").count().collect()}
    running = 0
    for r in sorted(per_round):
        running += per_round[r]
        assert growth[r] == running
    detail = batch_tables.batch_table_detail_after_writes(spark, odd_dir).orderBy("write_round").collect()
    assert len({d.createdAt for d in detail}) == 1
    for a, b in zip(detail, detail[1:]):
        assert b.numFiles > a.numFiles and b.sizeInBytes > a.sizeInBytes and b.lastModified >= a.lastModified
    assert all(d.lastModified >= d.createdAt for d in detail)


def test_count_preview_and_empty_table(spark):
    ws = new_workspace(spark, "t")
    name = ws.table("lines")
    assert create_empty_table(spark, name, ORDER_LINE_SCHEMA)
    assert not create_empty_table(spark, name, ORDER_LINE_SCHEMA)
    assert row_count(spark.table(name)).collect()[0].row_count == 0
    assert preview(spark.table(name)).count() == 0
    d = table_detail(spark, name).collect()[0]
    assert d.numFiles == len(spark.table(name).inputFiles()) and d.lastModified >= d.createdAt
    assert spark.table(name).columns == [f.name for f in ORDER_LINE_SCHEMA.fields]


def test_preview_is_a_sub_multiset(spark):
    df = spark.range(100).withColumn("v", F.col("id") % 7)
    got = preview(df, 5).collect()
    assert len(got) == 5 and all(0 <= r.id < 100 and r.v == r.id % 7 for r in got)


def test_detail_ignores_columns_named_like_facts(spark):
    ws = new_workspace(spark, "t")
    name = ws.table("odd_names")
    create_table(spark.createDataFrame([(1, "x")], "Location bigint, Provider string"), name)
    d = table_detail_row(spark, name)
    assert d["format"] == "parquet" and d["location"].endswith("odd_names") and d["numFiles"] >= 1
