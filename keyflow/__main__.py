"""Command line: run the ingest, the publisher or a batch job on the current Spark cluster.

    python -m keyflow ingest --archive /shared/topic --table sales.order_lines \
        --checkpoint /shared/checkpoints/order_lines
    python -m keyflow ingest --kafka broker1:9092 --topic orders --option kafka.security.protocol=SASL_SSL \
        --max-per-batch 50 --table sales.order_lines --checkpoint /shared/checkpoints/order_lines
    python -m keyflow publish --landing /shared/landing --archive /shared/topic \
        --checkpoint /shared/checkpoints/publisher
    python -m keyflow run flatten_order_messages --data /shared/tables --output-table sales.flat_lines
    python -m keyflow detail sales.order_lines

Submit it with spark-submit (or run it where a session can be created);
cluster settings such as spark.checkpoint.dir come from the session.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from keyflow.plans import batch_tables, landing_jobs, shared_orders, stream_jobs, topic_jobs
from keyflow.sinks.tables import table_detail
from keyflow.sinks.topic import TopicSink
from keyflow.sources.topic import TopicSource
from keyflow.streaming.ingest import start_order_ingest
from keyflow.streaming.publish import start_landing_publisher

JOBS = {
    "flatten_order_messages": topic_jobs.flatten_order_messages,
    "decode_envelopes": topic_jobs.decode_envelopes,
    "parse_order_headers": topic_jobs.parse_order_headers,
    "explode_order_items": topic_jobs.explode_order_items,
    "order_lines_with_lineage": topic_jobs.ingest_with_lineage,
    "classify_message_payloads": topic_jobs.classify_message_payloads,
    "key_payload_mismatch": topic_jobs.key_payload_mismatch,
    "ingest_reconciliation": topic_jobs.ingest_reconciliation,
    "messages_per_key": topic_jobs.messages_per_key,
    "duplicate_deliveries": topic_jobs.duplicate_deliveries,
    "late_messages": topic_jobs.late_messages,
    "nest_order_lines_to_messages": topic_jobs.nest_order_lines_to_messages,
    "consumer_lag": topic_jobs.consumer_lag,
    "restart_from_committed_offsets": stream_jobs.restart_from_committed_offsets,
    "publish_landing_orders": landing_jobs.publish_landing_orders,
    "rejected_landing_lines": landing_jobs.rejected_landing_lines,
    "landing_line_keys": landing_jobs.landing_line_keys,
    "delivery_report": landing_jobs.delivery_report,
    "append_batch_table": batch_tables.append_batch_table,
    "order_lines_from_shared_tables": shared_orders.order_lines_from_tables,
    "order_messages_from_shared_tables": shared_orders.order_messages_from_tables,
    "shared_ingest_totals": shared_orders.shared_ingest_totals,
}


def _options(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"--option expects key=value, got {pair!r}")
        out[key] = value
    return out


def _source(args) -> TopicSource:
    if args.kafka:
        return TopicSource.kafka(args.topic, args.kafka, options=_options(args.option),
                                 starting_offsets=args.starting_offsets,
                                 max_messages_per_batch=args.max_per_batch, tolerate_loss=args.tolerate_loss)
    return TopicSource.archive(args.archive, file_glob=args.glob, options=_options(args.option),
                               max_files_per_batch=args.max_files_per_batch, tolerate_loss=args.tolerate_loss)


def _trigger(args):
    if args.available_now:
        return {"availableNow": True}
    if args.interval:
        return {"processingTime": args.interval}
    return None


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m keyflow")
    sub = p.add_subparsers(dest="command", required=True)

    ing = sub.add_parser("ingest", help="stream the orders topic into the order-line table")
    src = ing.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="bootstrap servers")
    src.add_argument("--archive", help="folder of envelope Parquet files")
    ing.add_argument("--topic", default="orders")
    ing.add_argument("--glob", help="archive file name pattern")
    ing.add_argument("--option", action="append", default=[], help="source option key=value (repeatable)")
    ing.add_argument("--starting-offsets", default="earliest")
    ing.add_argument("--max-per-batch", type=int, help="Kafka: messages per micro-batch")
    ing.add_argument("--max-files-per-batch", type=int, help="archive: files per micro-batch")
    ing.add_argument("--tolerate-loss", action="store_true")
    ing.add_argument("--table", required=True)
    ing.add_argument("--checkpoint", required=True)
    ing.add_argument("--format", default="parquet")
    ing.add_argument("--query-name")
    ing.add_argument("--lineage", action="store_true",
                     help="keep topic, partition, offset and item position in the table")
    ing.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    ing.add_argument("--interval", help="processing-time trigger, e.g. '30 seconds'")

    pub = sub.add_parser("publish", help="follow a landing folder and publish keyable lines")
    pub.add_argument("--landing", required=True)
    dst = pub.add_mutually_exclusive_group(required=True)
    dst.add_argument("--kafka", help="bootstrap servers")
    dst.add_argument("--archive", help="envelope archive folder")
    pub.add_argument("--topic", default="orders")
    pub.add_argument("--option", action="append", default=[], help="sink option key=value (repeatable)")
    pub.add_argument("--refused", help="folder for refused lines")
    pub.add_argument("--keep-key-order", action="store_true", help="send each key's lines to Kafka in landing order")
    pub.add_argument("--checkpoint", required=True)
    pub.add_argument("--available-now", action="store_true")
    pub.add_argument("--interval")

    run = sub.add_parser("run", help="run a batch job over a folder of input tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    out = run.add_mutually_exclusive_group(required=True)
    out.add_argument("--output-table")
    out.add_argument("--output-path")
    run.add_argument("--format", default="parquet")

    det = sub.add_parser("detail", help="print a table's storage facts")
    det.add_argument("table")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"keyflow-{args.command}").getOrCreate()
    if args.command == "ingest":
        query = start_order_ingest(spark, _source(args), args.table, args.checkpoint, args.format,
                                   args.query_name, _trigger(args), lineage=args.lineage)
        query.awaitTermination()
    elif args.command == "publish":
        if args.kafka:
            sink = TopicSink.kafka(args.kafka, args.topic, options=_options(args.option))
        else:
            sink = TopicSink.archive(args.archive, args.topic)
        query = start_landing_publisher(spark, args.landing, sink, args.checkpoint, refused_root=args.refused,
                                        trigger=_trigger(args), keep_key_order=args.keep_key_order)
        query.awaitTermination()
    elif args.command == "run":
        result = JOBS[args.job](spark, args.data)
        writer = result.write.format(args.format).mode("errorifexists")
        if args.output_table:
            writer.saveAsTable(args.output_table)
        else:
            writer.save(args.output_path)
    elif args.command == "detail":
        table_detail(spark, args.table).show(truncate=False, vertical=True)
    return 0


if __name__ == "__main__":
    sys.exit(main())
