"""Exact duplicates by two passes over hashes, with a Bloom filter of what may repeat.

The first pass marks the filter's bits that more than one row would set. In
the second, a row with an unmarked bit has no equal: it passes straight
through. Only the others meet in a shuffle, as digests without their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import broadcast_if_few, materialise

# Bits a row sets, and filter bits for each row up to MOST_BITS (64 MB). A table of more than
# MOST_BITS / BITS_A_ROW rows gives more false alarms, which cost shuffling, never a wrong result.
PROBES = 2
BITS_A_ROW = 16
MOST_BITS = 1 << 29
_CHUNK = 8 * 4096


def _positions(digest: str, bits: int) -> list:
    return [F.pmod(F.xxhash64(digest, F.lit(k)), F.lit(bits)) for k in range(PROBES)]


def repeated_bits(hashed: DataFrame, digest: str, rows: int) -> np.ndarray:
    """The filter as bytes: the bits that at least two rows of ``hashed`` set."""
    bits = min(MOST_BITS, max(_CHUNK, 1 << (rows * BITS_A_ROW - 1).bit_length()))
    marked = (
        hashed.select(F.explode(F.array(*_positions(digest, bits))).alias("bit"))
        .groupBy("bit")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
    )
    # Spark's bitmap buckets count from 1, for values from 1.
    value = F.col("bit") + 1
    chunks = marked.groupBy(F.bitmap_bucket_number(value).alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bitmap")
    )
    # Bitmaps of 4096 bytes each, MOST_BITS / 8 bytes in all at most.
    out = np.zeros(bits // 8, np.uint8)
    for chunk, bitmap in chunks.toLocalIterator():
        out[(chunk - 1) * 4096 : chunk * 4096] = np.frombuffer(bytes(bitmap), np.uint8)
    return out


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find the equal texts of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per document: ``doc_id``, ``keep_id`` (the largest doc_id
    of the equal texts), ``group_size``, ``kept`` (whether the two ids are
    the same) and ``text_sha256``. Texts are compared unchanged; null counts
    as empty. A null doc_id stays only if all ids of its group are null.
    Rows repeated with their id are all kept; see :func:`drop_exact_duplicates`.
    An empty table gives an empty result.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    hashed = materialise(docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest.alias("text_sha256")), "digests")
    rows = hashed.count()
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_bits(hashed, "text_sha256", max(rows, 1)))
    size = len(repeated.value) * 8

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = repeated.value
        for batch in batches:
            hit = np.ones(batch.num_rows, bool)
            for k in range(PROBES):
                bit = batch.column(f"bit{k}").to_numpy()
                hit &= (marks[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(hit)], names=["doc_id", "text_sha256", "again"])

    probes = [p.alias(f"bit{k}") for k, p in enumerate(_positions("text_sha256", size))]
    tested = hashed.select("doc_id", "text_sha256", *probes)
    tested = materialise(tested.mapInArrow(test, "doc_id long, text_sha256 string, again boolean"), "tested")
    suspects = tested.where("again").select("doc_id", "text_sha256")
    groups = suspects.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Written first, so that both sides of the join are plain scans and a hot text can be split.
    groups = materialise(groups.where("group_size > 1"), "groups")
    found = suspects.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        "text_sha256",
    )
    single = tested.where("not again").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    return found.union(single).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and one row of each text, that with the largest doc_id."""
    found = materialise(exact_duplicates(docs).where("group_size > 1"), "copies")
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")).cast("binary"), 256)
    ids = [F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_text")]

    def same(rows: DataFrame):
        return docs["doc_id"].cast("long").eqNullSafe(rows["_id"]) & (digest == rows["_text"])

    gone = materialise(found.where("not kept").select(*ids).distinct(), "gone")
    left = docs.join(broadcast_if_few(gone), same(gone), "left_anti")
    # The row that stays may itself be there several times.
    twins = materialise(found.where("kept").groupBy(*ids).agg(F.count("*").alias("n")).where("n > 1"), "twins")
    if twins.isEmpty():
        return left
    again = left.join(broadcast_if_few(twins), same(twins), "left_semi")
    return left.join(broadcast_if_few(twins), same(twins), "left_anti").union(again.dropDuplicates(["doc_id", "text"]))
