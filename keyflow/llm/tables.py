"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.storage import work_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The input table ``name`` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_path(spark: SparkSession, label: str) -> str:
    """A path below the shared work folder that nothing has used yet."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared work folder and read it back.

    The result has no lineage: a lost executor costs a re-read of files, not
    a recomputation, and every later pass sees the same rows.
    """
    spark = df.sparkSession
    path = new_path(spark, label)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Rows of a few numbers that every executor can hold: about 200 MB.
FEW_ROWS = 2_000_000


def broadcast_if_few(rows: DataFrame) -> DataFrame:
    """``rows``, of a written table with a few numbers in each, marked for broadcast if they are at most FEW_ROWS.

    Otherwise they stay unmarked, and Spark joins them by a shuffle.
    """
    return F.broadcast(rows) if rows.count() <= FEW_ROWS else rows


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows of ``gone`` (doc_id, text_key).

    Rows may share an id or have none, so the hash of the text must match, too.
    """
    gone = materialise(gone.select(F.col("doc_id").alias("_gone"), F.col("text_key").alias("_key")).distinct(), "gone")
    same = docs["doc_id"].cast("long").eqNullSafe(gone["_gone"]) & (F.xxhash64(docs["text"]) == gone["_key"])
    return docs.join(broadcast_if_few(gone), same, "left_anti")
