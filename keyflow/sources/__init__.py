"""Sources: the topic, landing files, file listings and named input tables."""

from keyflow.sources.inputs import read_input
from keyflow.sources.topic import TopicSource, read_messages, reader_options

__all__ = [
    "read_input",
    "TopicSource",
    "read_messages",
    "reader_options",
]
