"""Token files: documents' token ids in Simple-8b words, in ascending document order.

A 64-bit word holds a 4-bit selector and as many ids as fit its 60 bits at
the selector's width (Anh and Moffat, 2010). An id too wide for any of them
follows an escape word as it is. A file row is one block: the ids of some
neighbouring documents with the offset of each, decoded all at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.encoder import encoder
from keyflow.llm.words import few_rows, slices, text_bytes

# Ids in a word and bits for each, by selector; selector 0 is the escape: the next word is one raw id.
PER_WORD = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTH = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_BLOCKS = "part int, block int, ids_before long, doc_ids array<long>, ends array<long>, words binary"


def pack(ids: np.ndarray) -> np.ndarray:
    """The words of ``ids`` (unsigned 64-bit)."""
    n = len(ids)
    # The most ids a word starting at each position could take.
    selector = np.zeros(n, np.int64)
    for s in range(len(WIDTH) - 1, 0, -1):
        fits = np.ones(n + int(PER_WORD[s]), bool)
        fits[:n] = ids < np.uint64(1 << int(WIDTH[s]))
        if not fits[:n].any():
            break
        span = 1
        while span < PER_WORD[s]:
            step = min(span, int(PER_WORD[s]) - span)
            fits[: len(fits) - step] &= fits[step:]
            span += step
        selector[fits[:n]] = s
    taken = PER_WORD[selector].tolist()
    starts = []
    at = 0
    while at < n:
        starts.append(at)
        at += taken[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    place = np.arange(len(starts)) + np.cumsum(chosen == 0) - (chosen == 0)
    words = np.zeros(len(starts) + int((chosen == 0).sum()), np.uint64)
    padded = np.concatenate([ids, np.zeros(60, np.uint64)])
    words[place[chosen == 0] + 1] = ids[starts[chosen == 0]]
    for s in np.unique(chosen[chosen > 0]).tolist():
        own = starts[chosen == s]
        word = np.full(len(own), s << 60, np.uint64)
        for k in range(PER_WORD[s]):
            word |= padded[own + k] << np.uint64(k * WIDTH[s])
        words[place[chosen == s]] = word
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of ``words``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selector == 0).tolist():
        # A raw id may look like an escape itself.
        if not raw[at]:
            raw[at + 1] = True
    escapes = (selector == 0) & ~raw
    count = np.where(raw, 1, np.where(escapes, 0, PER_WORD[selector.clip(0, len(WIDTH) - 1)]))
    first = np.cumsum(count) - count
    out = np.zeros(int(count.sum()), np.uint64)
    out[first[raw]] = words[raw]
    packed = ~raw & ~escapes
    for s in np.unique(selector[packed]).tolist():
        own = packed & (selector == s)
        at, word = first[own], words[own]
        mask = np.uint64((1 << int(WIDTH[s])) - 1)
        for k in range(PER_WORD[s]):
            out[at + k] = (word >> np.uint64(k * WIDTH[s])) & mask
    return out[:n]


def _blocks(path: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before = TaskContext.get().partitionId(), 0, 0
        for batch in few_rows(batches):
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets, 1 << 20):
                ids, counts = encoder(path).encode_bytes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                ids = np.insert(ids.astype(np.uint64), np.cumsum(counts), end)
                ends = np.cumsum(counts + 1)
                row = [part, block, before, batch.column("doc_id")[a:b].to_pylist(), ends.tolist(), pack(ids).tobytes()]
                types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], t) for x, t in zip(row, types, strict=True)],
                    names=["part", "block", "ids_before", "doc_ids", "ends", "words"],
                )
                block, before = block + 1, before + len(ids)

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = 2) -> None:
    """Write the ids of ``docs`` (doc_id, text; other columns are ignored), each text followed by ``end``.

    Files and their rows are in ascending order of ``doc_id``, null first;
    rows with equal ids are in the order of their texts. A null text is
    empty. ``path`` is a new folder.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_blocks(tokenizer, end), _BLOCKS).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = np.array(row["ends"], np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            ids = unpack(np.frombuffer(row["words"], np.uint64), int(ends[-1])).astype(np.uint32)
            data = memoryview(ids).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["start"]),
                    pa.array(ends - starts),
                    pa.array(sums, pa.int64()),
                ],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_files(files: DataFrame) -> DataFrame:
    """Describe each document of token files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is
    the checksum of its decoded ids as little-endian unsigned 32-bit
    integers. Files without rows give an empty result.
    """
    # One row for each written file: what precedes it is a running total over those.
    totals = files.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("n"))
    before = totals.select("part", F.expr("sum(n) over (order by part) - n").alias("parts_before"))
    placed = files.join(F.broadcast(before), "part").withColumn("start", F.col("parts_before") + F.col("ids_before"))
    return placed.select("start", "doc_ids", "ends", "words").mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
