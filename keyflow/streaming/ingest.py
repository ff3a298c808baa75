"""Checkpointed ingest of order messages into the order-line table.

The stream is stateless - decode, parse, explode, flatten, append - so every
micro-batch is one stage without a shuffle and the checkpoint holds only
source progress. Delivery is exactly-once into the table: the sink commits a
batch's files before the checkpoint records the batch, and a restart on the
same checkpoint neither repeats nor skips input.

For file formats the stream refuses two set-ups in which committed rows
would silently disappear from readers:

* streaming into a table that already holds batch-written rows (readers of a
  streamed file table see only files in its ``_spark_metadata`` log);
* a new checkpoint on a table a stream has already written (batch ids would
  restart and collide with those in the log).
"""

from __future__ import annotations

import json
from typing import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.orders import flatten_orders, lifted_order_lines, lifted_orders, order_lines
from keyflow.schemas import LINEAGE_LINE_SCHEMA, ORDER_LINE_SCHEMA, POSITION_COLUMNS
from keyflow.sinks.tables import (
    FILE_FORMATS,
    TableGuardError,
    create_empty_table,
    describe,
    stream_log_entries,
    table_exists,
)
from keyflow.sources.landing import (
    qualified_path,
    read_landing_lines,
    restore_marks,
    text_lines,
    without_marked_line,
)
from keyflow.sources.topic import TopicSource, read_messages
from keyflow.storage import checkpoint_stream, path_exists, read_small_file, write_small_file
from keyflow.streaming.merged import mergeable_order_lines


def _stream_file(spark: SparkSession, name: str) -> str | None:
    """Where a file-format table keeps the id of the stream that writes it; readers skip such names."""
    info = describe(spark, name)
    return f"{info['Location']}/_stream_id" if info.get("Provider", "").lower() in FILE_FORMATS else None


def check_stream_target(spark: SparkSession, name: str, checkpoint: str) -> None:
    """Raise :class:`TableGuardError` when streaming into ``name`` would hide committed rows."""
    if not table_exists(spark, name):
        return
    info = describe(spark, name)
    if info.get("Provider", "").lower() not in FILE_FORMATS:
        return
    streamed = bool(stream_log_entries(spark, info["Location"]))
    if not streamed and spark.table(name).limit(1).count() > 0:
        raise TableGuardError(f"{name} holds batch-written rows; a stream would hide them")
    writer = _stream_file(spark, name)
    writer = read_small_file(spark, writer) if path_exists(spark, writer) else None
    own = checkpoint_stream(spark, checkpoint)
    if streamed and (own is None or writer not in (None, own)):
        raise TableGuardError(
            f"{name} was written by another stream; resume that stream's checkpoint instead of a new one")


def _apply_trigger(writer, trigger: Mapping[str, object] | None):
    return writer.trigger(**dict(trigger)) if trigger else writer


def stream_to_table(df: DataFrame, name: str, checkpoint: str, format: str = "parquet",
                    query_name: str | None = None,
                    trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Start an append-only, checkpointed stream into a table and hand back the running query.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` for a bounded catch-up, or
    ``{"processingTime": "30 seconds"}``); without it the query runs
    continuously and picks up new input as it arrives. The table is created
    by the first batch if it does not exist.
    """
    spark = df.sparkSession
    check_stream_target(spark, name, checkpoint)
    writer = df.writeStream.format(format).outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    query = _apply_trigger(writer, trigger).toTable(name)
    marker = _stream_file(spark, name)
    if marker:
        write_small_file(spark, marker, query.id)
    return query


def start_order_ingest(spark: SparkSession, source: TopicSource, table: str, checkpoint: str,
                       format: str = "parquet", query_name: str | None = None,
                       trigger: Mapping[str, object] | None = None,
                       parse_options: Mapping[str, str] | None = None,
                       lineage: bool = False) -> StreamingQuery:
    """Ingest the orders topic into the order-line table.

    The table is created empty, with its twelve columns, before the first
    message arrives. Key, topic, partition and offset do not reach it -
    unless ``lineage`` is set, which adds topic, partition, offset and the
    element's 0-based item_pos in front, so every row can be traced to its
    message.
    """
    messages = read_messages(spark, source, streaming=True)
    if lineage:
        create_empty_table(spark, table, LINEAGE_LINE_SCHEMA, format)
        lines = flatten_orders(messages, keep=POSITION_COLUMNS, position="item_pos", options=parse_options)
        lines = lines.select(*[f.name for f in LINEAGE_LINE_SCHEMA.fields])
    else:
        create_empty_table(spark, table, ORDER_LINE_SCHEMA, format)
        lines = order_lines(messages, options=parse_options)
    return stream_to_table(lines, table, checkpoint, format, query_name, trigger)


def share_tables(table: str, shares: int) -> list[str]:
    """The tables behind one that :func:`start_order_ingests` fills."""
    return [f"{table}_{k}" for k in range(shares)]


def start_order_ingests(spark: SparkSession, sources: Sequence[TopicSource], table: str, checkpoint: str,
                        **options) -> list[StreamingQuery]:
    """Ingest shares of the orders topic side by side into one order-line table.

    Small micro-batches take about the same time however few messages they
    hold, so several ingests work off a long backlog sooner than one. Each has
    one of ``sources``, its own folder below ``checkpoint`` and a table of its
    own; ``table`` is a view of them all, in which readers see the committed
    micro-batches of every ingest. A restart takes as many sources, in the
    same order. ``options`` go to :func:`start_order_ingest`.
    """
    names = share_tables(table, len(sources))
    ingests: list[StreamingQuery] = []
    try:
        for k, (source, name) in enumerate(zip(sources, names, strict=True)):
            ingests.append(start_order_ingest(spark, source, name, f"{checkpoint}/{k}", **options))
        spark.sql(f"CREATE VIEW IF NOT EXISTS {table} AS {' UNION ALL '.join(f'SELECT * FROM {n}' for n in names)}")
    except BaseException:
        for ingest in ingests:
            ingest.stop()
        raise
    return ingests


class MissingInputFile(RuntimeError):
    """A landing file the stream had admitted was gone when its micro-batch read it."""


def admitted_files(spark: SparkSession, checkpoint: str, batch_id: int) -> list[str]:
    """The files that the file source of a stream admitted to a micro-batch, from its checkpoint."""
    offset = json.loads(read_small_file(spark, f"{checkpoint}/offsets/{batch_id}").splitlines()[-1])["logOffset"]
    log = f"{checkpoint}/sources/0/{offset}"
    entries = read_small_file(spark, log if path_exists(spark, log) else f"{log}.compact").splitlines()[1:]
    return [e["path"] for e in map(json.loads, entries) if e["batchId"] == offset]


def start_landing_ingest(spark: SparkSession, landing_root: str, table: str, checkpoint: str,
                         glob: str | None = None,
                         max_files_per_batch: int | None = None, tolerate_missing: bool = False,
                         fail_on_missing: bool = False, query_name: str | None = None,
                         trigger: Mapping[str, object] | None = None, splittable: bool = True) -> StreamingQuery:
    """Ingest landing files straight into the order-line table, without a topic.

    Each line takes the place of a message body. The checkpoint records the
    files read, so a restart neither repeats nor skips a file; a micro-batch
    that runs again replaces its rows. The table can be merged like that of
    :func:`keyflow.streaming.merged.start_mergeable_ingest`.

    A file can vanish between the listing that admits it and the read.
    ``tolerate_missing`` skips it. Spark's file source also drops a file
    that vanished before its batch was planned, without an error, so
    ``fail_on_missing`` admits one file per micro-batch and fails the query
    on a batch that read nothing from a file that is gone. Large files are
    read in byte ranges by many tasks; without ``splittable`` one task reads a
    whole file, which is cheaper for small ones (see
    :mod:`keyflow.sources.landing`).
    """
    target = mergeable_order_lines(table)
    target.create(spark)
    options = {"glob": glob, "max_files_per_batch": 1 if fail_on_missing else max_files_per_batch,
               "tolerate_missing": tolerate_missing}
    qroot = qualified_path(spark, landing_root)
    read = text_lines if splittable else read_landing_lines
    lines = read(spark, landing_root, streaming=True, **options)
    one_file = options["max_files_per_batch"] == 1
    if one_file:
        # Batches are small and many: they are parsed in the stream's own plan, which is built once and not for each.
        facts = ["_block", "_size", "_bytes"] if splittable else []
        lines = lifted_orders(lines.withColumn("_bytes", F.octet_length("line") + 1), "line", keep=facts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if fail_on_missing and batch.isEmpty():
                gone = [f for f in admitted_files(spark, checkpoint, batch_id) if not path_exists(spark, unquote(f))]
                if gone:
                    raise MissingInputFile(f"micro-batch {batch_id} could not read {', '.join(gone)}")
            if one_file:
                found = lifted_order_lines(without_marked_line(batch) if splittable else batch)
            else:
                whole = restore_marks(batch, qroot) if splittable else batch
                found = order_lines(whole.select(whole["line"].alias("value")))
            target.write(spark, found, checkpoint, batch_id)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return _apply_trigger(writer, trigger).start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until the query has processed everything available, then stop it."""
    try:
        if query.isActive:
            query.processAllAvailable()
    finally:
        query.stop()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
