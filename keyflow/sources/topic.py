"""Reading the orders topic as message envelopes, batch or streaming.

Two backends give the same seven envelope columns:

* ``kafka`` - Spark's Kafka source. Connection and security options are
  passed through unchanged, so credentials stay with the caller.
* ``archive`` - a folder of Parquet files holding envelopes, such as the one
  :func:`keyflow.streaming.archive.start_topic_archive` writes. The file
  stream source follows it; the admission unit is a file, so a cap on
  messages per micro-batch is honoured by writing archive files of at most
  that many messages.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession

from keyflow.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA


@dataclass(frozen=True)
class TopicSource:
    """Where messages are read from and how a stream admits them.

    ``starting_offsets`` - "earliest" replays everything retained; a
    checkpoint, once it exists, takes precedence.
    ``max_messages_per_batch`` - Kafka admission control (``maxOffsetsPerTrigger``).
    ``max_files_per_batch`` - archive admission control (``maxFilesPerTrigger``).
    ``tolerate_loss`` - carry on when input vanished before it was read
    (``failOnDataLoss=false`` for Kafka, ``ignoreMissingFiles`` for files).
    ``min_partitions`` - Kafka: split offset ranges into at least this many
    tasks (``minPartitions``), so a hot topic partition is parsed by several
    cores without a shuffle.
    """

    backend: str
    topic: str | None = None
    path: str | None = None
    file_glob: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    starting_offsets: str = "earliest"
    max_messages_per_batch: int | None = None
    max_files_per_batch: int | None = None
    tolerate_loss: bool = False
    min_partitions: int | None = None

    @classmethod
    def kafka(cls, topic: str, bootstrap_servers: str, **kwargs) -> "TopicSource":
        options = dict(kwargs.pop("options", {}) or {})
        options["kafka.bootstrap.servers"] = bootstrap_servers
        return cls(backend="kafka", topic=topic, options=options, **kwargs)

    @classmethod
    def archive(cls, path: str, file_glob: str | None = None, **kwargs) -> "TopicSource":
        return cls(backend="archive", path=path, file_glob=file_glob, **kwargs)


def reader_options(source: TopicSource, streaming: bool = True) -> dict[str, str]:
    """The data source options a source turns into, for its backend."""
    opts = {k: str(v) for k, v in dict(source.options).items()}
    if source.backend == "kafka":
        opts["subscribe"] = source.topic
        opts["startingOffsets"] = source.starting_offsets
        opts["failOnDataLoss"] = "false" if source.tolerate_loss else "true"
        if streaming and source.max_messages_per_batch:
            opts["maxOffsetsPerTrigger"] = str(source.max_messages_per_batch)
        if source.min_partitions:
            opts["minPartitions"] = str(source.min_partitions)
        return opts
    if source.backend == "archive":
        if source.starting_offsets != "earliest":
            raise ValueError("an archive stream always starts from its earliest file; "
                             "a checkpoint is what makes a restart resume")
        # Archive folders (batch_id=<n>) may appear after the stream starts; recursive
        # listing keeps the schema fixed instead of inferring them as a column.
        opts["recursiveFileLookup"] = "true"
        if source.file_glob:
            opts["pathGlobFilter"] = source.file_glob
        if source.tolerate_loss:
            opts["ignoreMissingFiles"] = "true"
        if streaming and source.max_files_per_batch:
            opts["maxFilesPerTrigger"] = str(source.max_files_per_batch)
        return opts
    raise ValueError(f"unknown topic backend {source.backend!r}")


def read_messages(spark: SparkSession, source: TopicSource, streaming: bool = True) -> DataFrame:
    """Message envelopes of the topic: key, value, topic, partition, offset, timestamp, timestampType."""
    reader = spark.readStream if streaming else spark.read
    opts = reader_options(source, streaming)
    if source.backend == "kafka":
        return reader.format("kafka").options(**opts).load().select(*ENVELOPE_COLUMNS)
    return reader.schema(ENVELOPE_SCHEMA).format("parquet").options(**opts).load(source.path).select(*ENVELOPE_COLUMNS)
