"""Consumer progress: resume points, pending messages and lag per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.dimensions import broadcast_if_small

PARTITION_KEY = ["topic", "partition"]


def resume_points(commits: DataFrame) -> DataFrame:
    """Per (topic, partition): next_offset of the latest committed micro-batch.

    A batch with a null ``committed_at`` was planned but never committed and
    is run again; a partition without any committed batch has no row.
    """
    return commits.where(F.col("committed_at").isNotNull()).groupBy(*PARTITION_KEY).agg(
        F.max_by("next_offset", "batch_id").alias("next_offset"))


def pending_messages(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Messages at or after their partition's resume point; all of a partition with no commit.

    The resume table has one row per topic partition; it is broadcast after
    its size is checked, so messages are filtered where they are read and a
    hot partition is never gathered into one task by a shuffle join.
    """
    resume = broadcast_if_small(resume_points(commits))
    joined = messages.join(resume, PARTITION_KEY, "left")
    keep = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    return joined.where(keep).select(*messages.columns)


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per partition present in the topic: next_offset, end_offset, pending, offset_lag.

    end_offset is the largest offset plus one; pending counts messages at or
    after the resume point; offset_lag is end_offset minus the resume point
    (or minus the smallest offset without one) and exceeds pending when the
    partition has offset gaps.
    """
    resume = broadcast_if_small(resume_points(commits))
    joined = messages.select(*PARTITION_KEY, "offset").join(resume, PARTITION_KEY, "left")
    agg = joined.groupBy(*PARTITION_KEY).agg(
        F.first("next_offset", ignorenulls=True).alias("next_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.min("offset").alias("_first"),
        F.count_if(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).alias("pending"),
    )
    return agg.select(
        *PARTITION_KEY, "next_offset", "end_offset", F.col("pending").cast("bigint").alias("pending"),
        (F.col("end_offset") - F.coalesce(F.col("next_offset"), F.col("_first"))).alias("offset_lag"),
    )


def first_kept_offsets(messages: DataFrame, days: int) -> DataFrame:
    """Per partition: first_kept, the first offset that a topic keeping ``days`` days still has.

    The days count back from the topic's latest message. A log expires from
    its start, so whatever follows the first message young enough is kept,
    late stamps included. Null when all of a partition has expired.
    """
    latest = messages.agg(F.max("timestamp").alias("_latest"))
    young = F.col("timestamp") >= F.col("_latest") - F.expr(f"INTERVAL {int(days)} DAYS")
    # The latest time is one row.
    dated = messages.select(*PARTITION_KEY, "offset", "timestamp").join(F.broadcast(latest))
    return dated.groupBy(*PARTITION_KEY).agg(F.min(F.when(young, F.col("offset"))).alias("first_kept"))


def retention_gap(messages: DataFrame, commits: DataFrame, days: int) -> DataFrame:
    """Per partition: next_offset, first_kept_offset, and how many pending messages are lost and kept."""
    resume = broadcast_if_small(resume_points(commits))
    kept = broadcast_if_small(first_kept_offsets(messages, days))
    placed = messages.select(*PARTITION_KEY, "offset").join(resume, PARTITION_KEY, "left").join(kept, PARTITION_KEY)
    pending = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    has = F.coalesce(F.col("offset") >= F.col("first_kept"), F.lit(False))
    return placed.groupBy(*PARTITION_KEY).agg(
        F.first("next_offset", ignorenulls=True).alias("next_offset"),
        F.first("first_kept", ignorenulls=True).alias("first_kept_offset"),
        F.count_if(pending & ~has).alias("lost_messages"),
        F.count_if(pending & has).alias("appended_messages"),
    )
