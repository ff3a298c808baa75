"""Resume points, pending messages, consumer lag and the resumed ingest."""

import duckdb
import pytest
from keyflow.operators.offsets import consumer_lag, pending_messages, resume_points
from keyflow.operators.orders import order_lines


def _commits(spark):
    rows = [
        (0, "t", 0, 5, "2026-03-02 00:00:00"), (1, "t", 0, 9, "2026-03-02 00:01:00"), (2, "t", 0, 12, None),
        (0, "t", 1, 3, None),
        (0, "t", 2, 4, "2026-03-02 00:00:00"), (0, "t", 2, 4, "2026-03-02 00:00:00"),
    ]
    return spark.createDataFrame(rows, "batch_id bigint, topic string, partition int, next_offset bigint, committed_at string") \
        .selectExpr("batch_id", "topic", "partition", "next_offset", "cast(committed_at as timestamp) as committed_at")


def _messages(spark):
    rows = [(None, None, "t", p, o, None, 0) for p, offsets in ((0, range(0, 15)), (1, [2, 3, 7]), (2, [0, 4, 5]), (3, [1]))
            for o in offsets]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")


def test_resume_points(spark):
    got = {(r.topic, r.partition): r.next_offset for r in resume_points(_commits(spark)).collect()}
    assert got == {("t", 0): 9, ("t", 2): 4}


def test_pending_and_lag(spark):
    pending = sorted((r.partition, r.offset) for r in pending_messages(_messages(spark), _commits(spark)).collect())
    assert pending == [(0, o) for o in range(9, 15)] + [(1, 2), (1, 3), (1, 7), (2, 4), (2, 5), (3, 1)]
    lag = {r.partition: (r.next_offset, r.end_offset, r.pending, r.offset_lag)
           for r in consumer_lag(_messages(spark), _commits(spark)).collect()}
    assert lag == {0: (9, 15, 6, 6), 1: (None, 8, 3, 6), 2: (4, 6, 2, 2), 3: (None, 2, 1, 1)}
