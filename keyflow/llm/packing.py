"""Packing documents into sequences of a fixed length by best-two-fit.

Only lengths decide where a piece can go, so the packing is worked out on
the number of pieces of each length, a table no longer than a sequence. A
sequence is filled greedily with the longest pieces that fit; then its
smallest piece gives way to two that fill the widened gap more tightly. Each
such pattern is used as often as the pieces last. The pieces themselves are
numbered by length on Spark and look up their place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.encoder import encoder
from keyflow.llm.tables import broadcast_if_few, materialise
from keyflow.llm.words import few_rows, slices, text_bytes

# The ids of a piece are kept as bytes until it has its place: Spark copies those at once, and lists number by number.
_PIECES = "doc_id long, piece int, start long, length long, ids binary, task int, nth long"


def best_two_fit(counts: dict[int, int], room: int) -> list[tuple[int, list[int]]]:
    """Patterns as (times used, lengths in order) that use up ``counts`` pieces of each length."""
    left = np.zeros(room + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns = []
    longest = room
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return patterns
        lengths: list[int] = []
        gap = room
        while gap:
            fitting = np.flatnonzero(left[1 : gap + 1])
            if not len(fitting):
                break
            lengths.append(int(fitting[-1]) + 1)
            left[lengths[-1]] -= 1
            gap -= lengths[-1]
        if gap and len(lengths) > 1:
            # Two pieces a <= b in place of the smallest, as close to the widened gap as there are.
            wide = gap + lengths[-1]
            a = np.flatnonzero(left[: wide // 2 + 1])
            best = (lengths[-1], 0, 0)
            below = np.maximum.accumulate(np.where(left[: wide + 1] > 0, np.arange(wide + 1), 0))
            b = below[wide - a]
            b = np.where((b == a) & (left[a] < 2), np.where(a > 0, below[np.maximum(a - 1, 0)], 0), b)
            total = np.where(b > 0, a + b, 0)
            if len(total) and total.max() > best[0]:
                k = int(total.argmax())
                left[lengths.pop()] += 1
                for length in (int(b[k]), int(a[k])):
                    left[length] -= 1
                    lengths.append(length)
        kinds, each = np.unique(lengths, return_counts=True)
        more = int((left[kinds] // each).min())
        left[kinds] -= more * each
        patterns.append((more + 1, lengths))


def numbered(length: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How many pieces of the same length came before each; ``seen`` counts those of earlier calls and is updated."""
    order = np.argsort(length, kind="stable")
    own = length[order]
    first = np.searchsorted(own, own)
    out = np.empty(len(length), np.int64)
    out[order] = np.arange(len(length)) - first + seen[own]
    seen += np.bincount(length, minlength=len(seen))
    return out


def packed_ids(ids: np.ndarray, lengths: np.ndarray, width: int) -> pa.Array:
    """Runs of ids as little-endian unsigned integers of ``width`` bytes, one binary value for each of ``lengths``."""
    bounds = np.append(0, np.cumsum(lengths) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype(f"<u{width}"))])


def listed_ids(packed: pa.Array, lengths: np.ndarray) -> pa.Array:
    """The lists of ids that :func:`packed_ids` made binary."""
    ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]
    bounds = np.append(0, np.cumsum(lengths)).astype(np.int32)
    width = int(ends[-1] - ends[0]) // max(int(bounds[-1]), 1) or 4
    ids = np.frombuffer(packed.buffers()[2] or b"", f"<u{width}", int(bounds[-1]), int(ends[0]))
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.astype(np.int32)))


def _encoded(path: str, room: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(room + 1, np.int64)
        width = 2 if max(end, *encoder(path).tokenizer.get_vocab().values()) < 1 << 16 else 4
        for batch in few_rows(batches):
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets):
                ids, counts = encoder(path).encode_bytes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                # The pieces in order are the ids of all documents in order.
                ids = np.insert(ids, np.cumsum(counts), end)
                sizes = counts + 1
                pieces = -(-sizes // room)
                doc = np.repeat(np.arange(b - a), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                # All pieces are full but the first, which takes the rest.
                first = sizes - (pieces - 1) * room
                length = np.where(piece == 0, first[doc], room)
                start = np.where(piece == 0, 0, first[doc] + (piece - 1) * room)
                nth = numbered(length, seen)
                columns = [
                    batch.column("doc_id")[a:b].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start),
                    pa.array(length), packed_ids(ids, length, width),
                    pa.array(np.full(len(doc), task), pa.int32()), pa.array(nth),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids", "task", "nth"])

    return run


def packed_documents(docs: DataFrame, tokenizer: str, room: int = 1024, end: int = 2) -> DataFrame:
    """Pack ``docs`` (doc_id, text; other columns are ignored) into sequences of ``room`` tokens.

    A document is the ids of its text by the tokenizer file, then ``end``;
    a null or empty text is the end id alone. Longer ones are cut into full
    pieces, of which the first may be shorter. Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids``, ``sequence_id`` and ``offset`` (its
    place there, gapless from 0). Repeated rows are packed as often as they
    occur. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = materialise(texts.mapInArrow(_encoded(tokenizer, room, end), _PIECES), "pieces")
    # One row for each task and length, never for each piece; running totals make the numbering gapless.
    totals = materialise(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "lengths")
    before = F.expr("sum(n) over (partition by length order by task) - n")
    firsts = materialise(totals.select("length", "task", before.alias("first")), "firsts")
    counts = {r["length"]: r["n"] for r in totals.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # The places of each length: runs of sequences that hold it at the same offset.
    runs: dict[int, list[tuple[int, int, int]]] = {length: [] for length in counts}
    used = dict.fromkeys(counts, 0)
    sequence = 0
    for times, lengths in best_two_fit(counts, room):
        offset = 0
        for length in lengths:
            runs[length].append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    places = {length: tuple(np.array(x, np.int64) for x in zip(*own, strict=True)) for length, own in runs.items()}
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            order = np.argsort(length, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
                if len(own):
                    first, at, to = shared.value[int(length[own[0]])]
                    run = np.searchsorted(first, number[own], "right") - 1
                    sequence[own] = at[run] + number[own] - first[run]
                    offset[own] = to[run]
            kept = [c for c in batch.schema.names if c != "number"]
            found = [listed_ids(batch.column(c), length) if c == "ids" else batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*found, pa.array(sequence), pa.array(offset)], names=[*kept, "sequence_id", "offset"]
            )

    # At most ``room`` rows for each task: while they are few enough, the ids are not shuffled.
    found = pieces.join(broadcast_if_few(firsts), ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids", (F.col("first") + F.col("nth")).alias("number")
    )
    return found.mapInArrow(
        placed, "doc_id long, piece int, start long, length long, ids array<int>, sequence_id long, offset long"
    )
