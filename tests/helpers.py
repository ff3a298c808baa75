import re
from collections import Counter

from pyspark.sql import SparkSession

from keyflow.schemas import ENVELOPE_SCHEMA


def multiset(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def envelopes(spark: SparkSession, bodies, keys=None, topic="orders", partition=0):
    """Envelope rows for message bodies (str, bytes or None), at offsets 0, 1, ..."""
    rows = []
    for i, body in enumerate(bodies):
        value = body.encode("utf-8") if isinstance(body, str) else body
        key = None if keys is None else keys[i]
        key = key.encode("utf-8") if isinstance(key, str) else key
        rows.append((key, value, topic, partition, i, None, 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def body_parses(plan: str) -> int:
    """JSON parses that every body goes through.

    Parses of single items are left out: they run only for bodies of which the typed parse gave no items.
    """
    return len(re.findall(r"from_json\(StructField\((?!line_items,ArrayType|order_item_id)", plan))
