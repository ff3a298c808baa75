"""Jobs: sources, operators and sinks composed into runnable pipelines.

Each job takes the Spark session and the folder holding its input tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs that write tables do so in a fresh workspace below the session's
``spark.checkpoint.dir``; the returned DataFrame reads what was written.

* ``topic_jobs`` - batch work over the topic archive: flatten, decode,
  headers, items, lineage, classification, mismatches, reconciliation, key
  counts, redeliveries, late messages, nesting, consumer lag.
* ``stream_jobs`` - checkpointed streams over the topic: the order-line
  ingest and its count, preview and detail, lineage ingest, archive,
  quarantine, strict ingest, and resuming from a progress log.
* ``landing_jobs`` - publishing landing lines, refusals, keys, per-key
  order, delivery report and the publish-then-ingest round trip.
* ``batch_tables`` - create and append round by round, with growth and detail.
* ``shared_orders`` - stand-in order traffic from the shared tables.
"""
