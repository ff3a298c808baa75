"""Batch table writes: a managed table created once and appended to round by round.

The input rows carry the write they belong to (``write_round``: 0 creates
the table, 1..n are appends, in order). Each write is a Spark job over the
rows of its round only - the round filter reaches the Parquet scan - and the
table's state is recorded right after each write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sinks.tables import (
    append_table,
    create_table,
    read_table,
    table_detail_row,
)
from keyflow.sources.inputs import read_input
from keyflow.storage import new_workspace

ROWS = "batch_rows"
TABLE = "batch_table"


def rounds(rows: DataFrame) -> list[int]:
    """The distinct write rounds present, in order (one small aggregate)."""
    return [r[0] for r in rows.select("write_round").distinct().orderBy("write_round").collect()]


def round_rows(rows: DataFrame, write_round: int) -> DataFrame:
    return rows.where(F.col("write_round") == write_round).select(
        F.col("id").cast("bigint").alias("id"), F.col("value").cast("string").alias("value"))


def write_rounds(spark: SparkSession, rows: DataFrame, table: str, format: str = "parquet",
                 after_write=None) -> None:
    """Create ``table`` from round 0, append each later round; call ``after_write(round)`` after each."""
    for r in rounds(rows):
        if r == 0:
            create_table(round_rows(rows, r), table, format)
        else:
            append_table(round_rows(rows, r), table)
        if after_write is not None:
            after_write(r)


def create_batch_table(spark: SparkSession, data_dir: str, format: str = "parquet") -> DataFrame:
    """A managed table holding exactly the create round's rows; a second create fails."""
    ws = new_workspace(spark, "create")
    table = ws.table(TABLE)
    rows = read_input(spark, data_dir, ROWS)
    create_table(round_rows(rows, 0), table, format)
    try:
        create_table(round_rows(rows, 0), table, format)
    except Exception as err:
        if "ALREADY_EXISTS" not in str(err) and "already exists" not in str(err):
            raise
    else:
        raise RuntimeError(f"creating {table} a second time did not fail")
    return read_table(spark, table)


def append_batch_table(spark: SparkSession, data_dir: str, format: str = "parquet") -> DataFrame:
    """The table after the create and every append, read back whole."""
    ws = new_workspace(spark, "append")
    table = ws.table(TABLE)
    write_rounds(spark, read_input(spark, data_dir, ROWS), table, format)
    return read_table(spark, table)


def batch_table_growth(spark: SparkSession, data_dir: str, format: str = "parquet") -> DataFrame:
    """The table's row count right after each write."""
    ws = new_workspace(spark, "growth")
    table = ws.table(TABLE)
    counts: list[tuple[int, int]] = []
    write_rounds(spark, read_input(spark, data_dir, ROWS), table, format,
                 after_write=lambda r: counts.append((r, read_table(spark, table).count())))
    return spark.createDataFrame(counts, "write_round int, rows_after bigint")


def batch_table_detail_after_writes(spark: SparkSession, data_dir: str, format: str = "parquet") -> DataFrame:
    """File count, bytes, creation and last-change time right after each write."""
    ws = new_workspace(spark, "detail")
    table = ws.table(TABLE)
    details: list[tuple] = []

    def record(r: int) -> None:
        d = table_detail_row(spark, table)
        details.append((r, d["numFiles"], d["sizeInBytes"], d["createdAt"], d["lastModified"]))

    write_rounds(spark, read_input(spark, data_dir, ROWS), table, format, after_write=record)
    return spark.createDataFrame(
        details, "write_round int, numFiles bigint, sizeInBytes bigint, createdAt timestamp, lastModified timestamp")


# Rows of the create round.
CREATE_ROUND_SQL = "SELECT id, value FROM batch_rows WHERE write_round = 0"

# Every row of every round: the table after all appends.
ALL_ROUNDS_SQL = "SELECT id, value FROM batch_rows"

# Row count after each write: rows of all rounds up to it.
GROWTH_SQL = """
SELECT r.write_round,
       CAST((SELECT count(*) FROM batch_rows b WHERE b.write_round <= r.write_round) AS BIGINT) AS rows_after
FROM (SELECT DISTINCT write_round FROM batch_rows) r
"""
