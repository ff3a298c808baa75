"""Named Parquet input tables kept side by side in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Batch read of ``<data_dir>/<name>.parquet``; filters and projections reach the scan.

    A file written as a single row group is read by one task. For such a
    file, ``partitions`` deals the rows out before they are parsed, at the
    price of a shuffle.
    """
    rows = spark.read.parquet(input_path(data_dir, name))
    return rows.repartition(partitions) if partitions else rows
