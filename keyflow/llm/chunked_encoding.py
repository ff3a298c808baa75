"""Byte-pair encoding and decoding with content-defined chunks that documents share.

A rolling hash of the last bytes cuts texts into chunks, so equal passages
are cut alike wherever they stand. The inside of a chunk is encoded once by
each worker. Around a join, where a chunk on its own would be encoded
otherwise, the text is encoded anew from the last certain token boundary of
one chunk to the first of the next, through further chunks if one has none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.encoder import SPECIAL, Encoder, encoder, pieces_of
from keyflow.llm.words import slices, text_bytes

# A chunk has about 2 ** 8 bytes: its last 16 decide where it ends.
_MASK = np.uint32(0xFF << 24)
_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)
# Chunks remembered by one Python worker (about 1 KB each) before it starts afresh.
REMEMBERED = 100_000


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where chunks end: between two ASCII letters, as the bytes before decide."""
    h = _GEAR[data]
    for span in (1, 2, 4, 8):
        h[span:] = h[span:] + (h[:-span] << np.uint32(span))
    letter = (data | 32) - np.uint8(97) < 26
    return np.flatnonzero((h[:-1] & _MASK == 0) & letter[:-1] & letter[1:]) + 1


class ChunkEncoder:
    """Encodes with the chunks remembered so far."""

    def __init__(self, pieces: Encoder):
        self.pieces = pieces
        self.known: dict[bytes, tuple[str, bytes | None, str]] = {}

    def _learn(self, chunks: list[bytes]) -> None:
        """Remember each chunk's open start, the ids of its inside (None: it has none) and its open end."""
        split = [pieces_of(c.decode()) for c in chunks]
        inside, ends = [], [0]
        for own in split:
            inside += own[1:-1]
            ends.append(len(inside))
        ids = self.pieces.encode(inside)
        for chunk, own, a, b in zip(chunks, split, ends[:-1], ends[1:], strict=True):
            self.known[chunk] = (own[0], b"".join(ids[a:b]), own[-1]) if len(own) > 1 else (own[0] if own else "", None, "")

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The ids of each row of UTF-8 text as little-endian unsigned 32-bit integers."""
        cuts = np.union1d(chunk_ends(data), offsets) if len(data) else offsets[:1]
        first = np.searchsorted(cuts, offsets).tolist()
        whole = data.tobytes()
        at = cuts.tolist()
        chunks = [whole[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        if len(self.known) > REMEMBERED:
            self.known = {}
        self._learn([c for c in dict.fromkeys(chunks) if c not in self.known])
        joins: list[str] = []
        rows: list[tuple[int, list[bytes]]] = []
        for a, b in zip(first[:-1], first[1:], strict=True):
            start, insides, open_text = len(joins), [], ""
            for chunk in chunks[a:b]:
                head, inside, tail = self.known[chunk]
                open_text += head
                if inside is not None:
                    joins.append(open_text)
                    insides.append(inside)
                    open_text = tail
            joins.append(open_text)
            rows.append((start, insides))
        repaired = self.pieces.encode(joins)
        out = []
        for start, insides in rows:
            parts = [repaired[start]]
            for k, inside in enumerate(insides, start + 1):
                parts += (inside, repaired[k])
            out.append(b"".join(parts))
        # A special token also decides what happens to the white space before it, across any join.
        special = [k for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
                   if whole.find(SPECIAL, a, b) >= 0]
        for k, ids in zip(special, self.pieces.encode([whole[offsets[k] : offsets[k + 1]].decode() for k in special]), strict=True):
            out[k] = ids
        return out


@cache
def _worker(path: str) -> ChunkEncoder:
    return ChunkEncoder(encoder(path))


@cache
def token_bytes(path: str) -> list[bytes]:
    """The bytes that each id of a byte-level tokenizer file stands for."""
    # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
    tokenizer = encoder(path).tokenizer
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
    return [bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode() for name in names]


def decode(ids: bytes, path: str) -> str:
    """The text of ids, special tokens included."""
    return b"".join(map(token_bytes(path).__getitem__, np.frombuffer(ids, np.uint32).tolist())).decode("utf-8", "replace")


def _coded(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets):
                coded = _worker(path).encode(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[a:b],
                        pa.array([len(x) // 4 for x in coded], pa.int64()),
                        pa.array([hashlib.sha256(x).hexdigest() for x in coded]),
                        pa.array([hashlib.sha256(decode(x, path).encode()).hexdigest() for x in coded]),
                    ],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return run


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode ``docs`` (doc_id, text; other columns are ignored) with a byte-level tokenizer file.

    Returns one row per document: ``doc_id``, ``n_tokens``, ``ids_sha256``
    (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (of the decoded text in UTF-8). A null or empty text
    has no ids. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_coded(tokenizer), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
