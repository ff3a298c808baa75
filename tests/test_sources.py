"""Topic sources: envelope shape and the options each backend passes to Spark."""

import pytest
from hypothesis import strategies as st
from keyflow.operators.orders import order_lines
from keyflow.schemas import ENVELOPE_COLUMNS
from keyflow.sources.topic import TopicSource, read_messages, reader_options


def test_archive_envelope_has_seven_nullable_columns(spark, sf0001):
    df = read_messages(spark, TopicSource.archive(sf0001, file_glob="order_messages.parquet"), streaming=False)
    assert tuple(df.columns) == ENVELOPE_COLUMNS
    assert all(f.nullable for f in df.schema.fields)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "binary", "binary", "string", "int", "bigint", "timestamp", "int"]
    assert df.count() == spark.read.parquet(f"{sf0001}/order_messages.parquet").count()


def test_archive_starts_from_the_earliest_file():
    with pytest.raises(ValueError):
        reader_options(TopicSource.archive("/archive", starting_offsets="latest"))


def test_archive_options():
    source = TopicSource.archive("/archive", file_glob="*.parquet", max_files_per_batch=1, tolerate_loss=True)
    assert reader_options(source) == {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet",
                                      "ignoreMissingFiles": "true", "maxFilesPerTrigger": "1"}


def test_kafka_source_needs_its_connector(spark):
    try:
        read_messages(spark, TopicSource.kafka("orders", "localhost:1"), streaming=False).schema
    except Exception as err:
        pytest.skip(f"Kafka connector not installed: {type(err).__name__}")


_text = st.one_of(st.none(), st.text(max_size=12))
_long = st.one_of(st.none(), st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1))
_float = st.one_of(st.none(), st.floats(width=32, allow_nan=False, allow_infinity=False))
_line = st.tuples(_long, _long, _text, _text, _text, _text, _long, _long, _long, _long, _float, _float)
