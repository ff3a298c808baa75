"""keyflow: keyed order messages to flat, queryable tables on Spark.

The library publishes JSON-lines landing files as keyed messages, reads a
topic (Kafka, or a Parquet archive of message envelopes) with Structured
Streaming, parses each body against a declared schema, expands the nested
line items into one row per item and appends the rows to a checkpointed
table. Batch create/append, previews, counts, table statistics, payload
classification, quarantine, delivery reconciliation and offset bookkeeping
sit alongside. Everything is expressed with DataFrame / Spark SQL operators.

The names below are the everyday entry points; the sub-packages hold the rest.
"""

from keyflow import schemas
from keyflow.operators.envelope import decode_envelope
from keyflow.operators.orders import flatten_orders, order_lines, parse_payload
from keyflow.sinks.tables import append_table, create_table, preview, row_count, table_detail
from keyflow.sources.topic import TopicSource, read_messages
from keyflow.streaming.ingest import start_landing_ingest, start_order_ingest, stream_to_table

__all__ = [
    "schemas",
    "decode_envelope",
    "flatten_orders",
    "order_lines",
    "parse_payload",
    "append_table",
    "create_table",
    "preview",
    "row_count",
    "TopicSource",
    "read_messages",
    "start_landing_ingest",
    "start_order_ingest",
    "stream_to_table",
]
