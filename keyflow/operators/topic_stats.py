"""Statistics over the topic's message envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import decode_utf8


def messages_per_key(messages: DataFrame) -> DataFrame:
    """Messages and distinct partitions per key (decoded, compared exactly; null keys form one group).

    Counting is combined map-side, so a hot key costs one partial row per
    task; the distinct partitions are first reduced to (key, partition) pairs.
    """
    return messages.groupBy(decode_utf8("key").alias("key")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("partition").alias("partitions"),
    )


def partition_balance(messages: DataFrame) -> DataFrame:
    """Messages, bytes of keys and values, and the most frequent key of each topic partition.

    Of equally frequent keys the smallest in UTF-8 byte order is named; null
    keys count as messages but not as a key. Everything comes from counts
    per partition and key, combined where the messages are read.
    """
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    keys = messages.groupBy("topic", "partition", decode_utf8("key").alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(size.cast("bigint")).alias("bytes"))
    hottest = F.min(F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("less"), "key")))
    found = keys.groupBy("topic", "partition").agg(
        F.sum("n").alias("messages"), F.sum("bytes").alias("bytes"), hottest.alias("hottest"))
    count = F.coalesce(-F.col("hottest.less"), F.lit(0)).cast("bigint")
    return found.select("topic", "partition", "messages", "bytes", F.col("hottest.key").alias("hottest_key"),
                        count.alias("hottest_messages"), (count / F.col("messages")).alias("hottest_share"))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once: same topic, partition, key, value and producer time.

    One row per repeated message: its decoded key, first and last offset and
    number of copies. A resent landing file is not a redelivery (its
    messages carry new producer times), so it is not reported. Copies are
    counted map-side; groups are single messages, so no key is hot.
    """
    groups = messages.groupBy("topic", "partition", "key", "value", "timestamp").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return groups.where(F.col("copies") > 1).select(
        "topic", "partition", decode_utf8("key").alias("key"), "first_offset", "last_offset",
        F.col("copies").cast("bigint").alias("copies"))


def late_messages(messages: DataFrame, bucket_bits: int = 12) -> DataFrame:
    """Messages whose producer time is earlier than that of an earlier offset of their partition.

    late_by_micros is how far the time lies behind the latest earlier time.
    The running maximum is split by runs of ``2**bucket_bits`` offsets, so a
    hot partition is not ordered in one task.
    """
    from keyflow.operators.sequence import offset_bucket, running_max_before

    slim = messages.select("topic", "partition", "offset", "key", F.unix_micros("timestamp").alias("_t"))
    ranked = running_max_before(slim, ["topic", "partition"], "offset", "_t", offset_bucket("offset", bucket_bits),
                                name="_before")
    return ranked.where(F.col("_t") < F.col("_before")).select(
        "topic", "partition", "offset", decode_utf8("key").alias("key"),
        (F.col("_before") - F.col("_t")).cast("bigint").alias("late_by_micros"))
