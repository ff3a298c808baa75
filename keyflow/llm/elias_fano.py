"""Monotone sequences in Elias-Fano form, searched for many values at once.

Each value is parted: its low bits are stored as they are, in whole bytes; its
high bits say in which bucket it lies, and the buckets are written one after the
other as one bit for each value and a zero behind each bucket (Elias, 1974; Fano,
1971). That takes little more than the logarithm of the mean gap for each value.
"""

from __future__ import annotations

import numpy as np

class EliasFano:
    """A sequence of unsigned 64-bit values that never decrease, over three arrays."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ones: np.ndarray):
        # Bytes of low bits for each value; words of bucket bits; how many ones come before each word.
        self.low, self.high, self.ones = low, high, ones
        self.bits = np.uint64(8 * low.shape[1])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        gap = int(values[-1]) // n if n else 0
        size = (gap.bit_length() + 7) // 8
        low = np.ascontiguousarray(values).view(np.uint8).reshape(n, 8)[:, :size]
        # A shift by 64 bits is undefined; then there is one bucket.
        buckets = (values >> np.uint64(8 * size) if size < 8 else np.zeros(n, np.uint64)).astype(np.int64)
        last = int(buckets[-1]) if n else 0
        words = (n + last + 1) // 64 + 1
        bits = np.zeros(words * 64, np.uint8)
        bits[buckets + np.arange(n)] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        return cls(np.ascontiguousarray(low), high, np.append(0, ones)[:-1].astype(np.uint32))

    def _select(self, words: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The place in each word of its one number ``rank``."""
        at = np.zeros(len(words), np.uint64)
        words, rank = words.copy(), rank.copy()
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(words & np.uint64((1 << half) - 1)).astype(np.int64)
            beyond = rank >= below
            rank -= below * beyond
            step = beyond * np.uint64(half)
            at += step
            words >>= step
        return at.astype(np.int64)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The values at some places."""
        word = np.searchsorted(self.ones, index, "right") - 1
        place = word * 64 + self._select(self.high[word], index - self.ones[word])
        return self._joined(place - index, index)

    def _joined(self, bucket: np.ndarray, index: np.ndarray) -> np.ndarray:
        out = np.zeros((len(index), 8), np.uint8)
        out[:, : self.low.shape[1]] = self.low[index]
        return out.view(np.uint64)[:, 0] | (bucket.astype(np.uint64) << self.bits if self.bits < 64 else np.uint64(0))

    def _bucket_end(self, bucket: np.ndarray, zeros: np.ndarray) -> np.ndarray:
        """The place behind the last value of each bucket; ``zeros`` come before each word."""
        word = np.searchsorted(zeros, bucket, "right") - 1
        return word * 64 + self._select(~self.high[word], bucket - zeros[word]) - bucket

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, -1 where the sequence does not have it."""
        out = np.full(len(values), -1, np.int64)
        if not len(self.low):
            return out
        bucket = (values >> self.bits if self.bits < 64 else np.zeros_like(values)).astype(np.int64)
        zeros = np.arange(len(self.ones)) * 64 - self.ones
        asked = np.flatnonzero(bucket < len(self.high) * 64 - len(self.low))
        bucket, wanted = bucket[asked], values[asked]
        end = self._bucket_end(bucket, zeros)
        start = np.zeros_like(end)
        start[bucket > 0] = self._bucket_end(bucket[bucket > 0] - 1, zeros)
        # A bucket may hold very many values: halve what is left of it.
        left = np.flatnonzero(start < end)
        while len(left):
            middle = (start[left] + end[left]) >> 1
            found = self._joined(bucket[left], middle)
            out[asked[left[found == wanted[left]]]] = middle[found == wanted[left]]
            less = found < wanted[left]
            start[left[less]] = middle[less] + 1
            end[left[~less]] = middle[~less]
            left = left[(start[left] < end[left]) & (found != wanted[left])]
        return out

    def arrays(self) -> list[np.ndarray]:
        return [self.low, self.high, self.ones]
