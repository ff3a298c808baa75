"""Words and word shingles of whole texts as 64-bit hashes, computed on byte arrays.

A word is a run of bytes other than ASCII white space; A-Z are lower-cased.
Everything works on the UTF-8 bytes of an Arrow text column, so no Python
object is made for a word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed in one go; a text may be longer, a single word that is gets a digest instead.
SPAN = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_SPACES = [9, 10, 11, 12, 13, 32]


def _powers(base: int) -> np.ndarray:
    out = np.full(SPAN, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW = _powers(_BASE)
_INV = _powers(pow(_BASE, -1, 1 << 64))
_VALUE = np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
_VALUE[65:91] = _VALUE[97:123]
_VALUE[_SPACES] = 0
_IS_WORD = np.ones(256, bool)
_IS_WORD[_SPACES] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column (null: empty) and the offsets of its rows."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the position of each row's first word."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = _IS_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    bounds = np.append(starts, len(data))
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = bounds[at]
        to = int(np.searchsorted(bounds, low + SPAN, "right")) - 1
        if to <= at:
            word = data[low : bounds[at + 1]].tobytes().rstrip(bytes(_SPACES)).lower()
            out[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            at += 1
            continue
        part = _VALUE[data[low : bounds[to]]]
        part *= _POW[: len(part)]
        own = starts[at:to] - low
        out[at:to] = np.add.reduceat(part, own) * _INV[own]
        at = to
    return mix(out), np.searchsorted(starts, offsets)


_BYTE = np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def hash_runs(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash, never 0, of each run of bytes between neighbouring ``starts``, case and white space included."""
    bounds = np.append(starts, len(data))
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = bounds[at]
        to = int(np.searchsorted(bounds, low + SPAN, "right")) - 1
        if to <= at:
            digest = hashlib.blake2b(data[low : bounds[at + 1]].tobytes(), digest_size=8).digest()
            out[at] = int.from_bytes(digest, "little")
            at += 1
            continue
        part = _BYTE[data[low : bounds[to]]]
        part *= _POW[: len(part)]
        own = starts[at:to] - low
        out[at:to] = np.add.reduceat(part, own) * _INV[own]
        at = to
    return mix(out) | np.uint64(1)


def shingles(words: np.ndarray, rows: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each row's runs of ``size`` words.

    A row with fewer words has the hash of its whole sequence; one without
    words has none.
    """
    factors = [np.uint64(pow(0xC2B2AE3D27D4EB4F, k + 1, 1 << 64)) for k in range(size)]
    n = max(len(words) - size + 1, 0)
    runs = np.zeros(n, np.uint64)
    for k, factor in enumerate(factors):
        runs += words[k : n + k] * factor
    runs = mix(runs)
    out = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if b - a >= size:
            own = np.sort(runs[a : b - size + 1])
            keep = np.empty(len(own), bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        elif b > a:
            whole = np.uint64(b - a)
            for word, factor in zip(words[a:b], factors, strict=False):
                whole = np.uint64((int(whole) * 31 + int(word) * int(factor)) & _MASK)
            out.append(mix(np.array([whole], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def few_rows(batches: Iterator[pa.RecordBatch], n: int = 1024) -> Iterator[pa.RecordBatch]:
    """The batches in parts of ``n`` rows, so that copies of their columns stay small."""
    for batch in batches:
        for at in range(0, batch.num_rows, n):
            yield batch.slice(at, n)


def slices(offsets: np.ndarray, most: int = 1 << 20):
    """Ranges of rows that hold about ``most`` bytes, or one longer row."""
    a, n = 0, len(offsets) - 1
    while a < n:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most, "right")) - 1)
        yield a, min(b, n)
        a = b
