"""Language of documents by a linear-chain conditional random field over their words.

A word's features are hashed byte n-grams, its affixes and the word itself;
learned transitions tie neighbours together. Forward-backward gives each
word's probability of every language, also where a text switches between
them, and a document gets the language that most of its words have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.words import mix, slices, text_bytes

# Training reads at most so many documents of each language, and a stretch of so many characters of each.
SAMPLE = 1500
STRETCH = 500
EPOCHS = 4
_TABLE = 1 << 17
_STEPS = 64
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = _IS_LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[~_IS_LETTER] = 32


@dataclass
class Words:
    """Features of the words of some rows: ``flat[first[i]:first[i + 1]]`` are those of word ``i``."""

    flat: np.ndarray
    first: np.ndarray
    rows: np.ndarray


def features(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of each row of UTF-8 text, runs of ASCII letters and non-ASCII bytes."""
    # A blank between rows keeps their words apart.
    n = len(offsets) - 1
    spaced = np.full(len(data) + n + 5, 32, np.uint32)
    sizes = np.diff(offsets)
    at = np.arange(len(data)) + np.repeat(np.arange(n), sizes) + 1
    spaced[at] = _LOWER[data]
    inside = spaced != 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    rows = np.searchsorted(starts, np.append(offsets[:-1] + np.arange(n), len(spaced)))
    letters = np.flatnonzero(inside)
    three = spaced[letters - 1] | spaced[letters] << np.uint32(8) | spaced[letters + 1] << np.uint32(16)
    salted = [(three.astype(np.uint64), 1)]
    if len(starts):
        start = sum(spaced[starts + k].astype(np.uint64) << np.uint64(8 * k) for k in range(4))
        end = sum(spaced[np.maximum(ends - 1 - k, 0)].astype(np.uint64) << np.uint64(8 * k) for k in range(4))
        spread = mix((spaced[letters].astype(np.uint64) << np.uint64(32)) + (letters - np.repeat(starts, ends - starts)).astype(np.uint64))
        whole = np.add.reduceat(spread, np.cumsum(ends - starts) - (ends - starts))
        salted += [(start, 2), (end, 3), (whole, 4)]
    hashed = [(mix(h + np.uint64(salt << 56)) % np.uint64(_TABLE)).astype(np.int64) for h, salt in salted]
    # Each word's n-grams, then its affixes and itself.
    size = ends - starts
    first = np.append(0, np.cumsum(size + 3))
    flat = np.empty(int(first[-1]), np.int64)
    flat[np.arange(len(letters)) + 3 * np.repeat(np.arange(len(starts)), size)] = hashed[0]
    for k, own in enumerate(hashed[1:]):
        flat[first[:-1] + size + k] = own
    return Words(flat, first, rows)


def marginals(emissions: np.ndarray, rows: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities, and the expected number of each transition.

    Sequences are cut into blocks that run side by side. A first pass finds
    how each block as a whole maps label weights, so that the second starts
    every block with what the words before and after it say: the result is
    that of one long forward-backward pass.
    """
    n, labels = emissions.shape
    if not n:
        return emissions, np.zeros((labels, labels))
    near = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    step = np.exp(transitions - transitions.max())
    sizes = np.diff(rows)
    blocks = -(-sizes // _STEPS)
    first_block = np.cumsum(blocks) - blocks
    word = np.arange(n) - np.repeat(rows[:-1], sizes)
    block = np.repeat(first_block, sizes) + word // _STEPS
    total = int(blocks.sum())
    grid = np.ones((_STEPS, total, labels))
    real = np.zeros((_STEPS, total), bool)
    grid[word % _STEPS, block] = near
    real[word % _STEPS, block] = True

    through = np.broadcast_to(np.eye(labels), (total, labels, labels)).copy()
    for t in range(_STEPS):
        own = slice(None) if real[t].all() else np.flatnonzero(real[t])
        new = (through[own].reshape(-1, labels) @ step).reshape(-1, labels, labels) * grid[t, own][:, None]
        through[own] = new / new.max(axis=(1, 2), keepdims=True)
    before = np.full((total, labels), 1 / labels)
    after = np.ones((total, labels))
    for k in range(1, int(blocks.max())):
        own = first_block[blocks > k] + k
        value = np.einsum("bi,bij->bj", before[own - 1], through[own - 1])
        before[own] = value / value.sum(axis=1, keepdims=True)
        own = (first_block + blocks)[blocks > k] - 1 - k
        value = np.einsum("bij,bj->bi", through[own + 1], after[own + 1])
        after[own] = value / value.sum(axis=1, keepdims=True)

    forward, backward = np.empty_like(grid), np.empty_like(grid)
    came = np.empty_like(grid)
    for t in range(_STEPS):
        came[t] = before
        value = (before @ step) * grid[t]
        before = np.where(real[t][:, None], value / value.sum(axis=1, keepdims=True), before)
        forward[t] = before
    for t in range(_STEPS - 1, -1, -1):
        backward[t] = after
        value = (grid[t] * after) @ step.T
        after = np.where(real[t][:, None], value / value.sum(axis=1, keepdims=True), after)
    here = forward * backward
    here /= here.sum(axis=2, keepdims=True)
    left, right = came[real], (grid * backward)[real]
    joint = left @ step * right
    expected = (left / joint.sum(axis=1, keepdims=True)).T @ right * step
    return here[word % _STEPS, block], expected


@dataclass
class Model:
    """Feature weights by label, transition weights, and the labels' names."""

    weights: np.ndarray
    transitions: np.ndarray
    labels: list[str]

    def emissions(self, words: Words) -> np.ndarray:
        if len(words.first) == 1:
            return np.zeros((0, len(self.labels)))
        return np.add.reduceat(self.weights[words.flat], words.first[:-1], axis=0)


def fit(stretches: list[tuple[str, str]], seed: int = 5) -> Model:
    """Learn from stretches of text and their languages by maximum likelihood.

    Some neighbouring stretches make one sequence, so that the transitions
    learn how often a text stays in its language.
    """
    labels = sorted({lang for _, lang in stretches})
    rng = np.random.default_rng(seed)
    stretches = [stretches[i] for i in rng.permutation(len(stretches))]
    model = Model(np.zeros((_TABLE, len(labels))), np.zeros((len(labels), len(labels))), labels)
    squares = [np.full_like(model.weights, 1e-2), np.full_like(model.transitions, 1.0)]
    batches = []
    for at in range(0, len(stretches), 256):
        some = stretches[at : at + 256]
        words = features(*text_bytes(pa.array([text for text, _ in some])))
        gold = np.repeat([labels.index(lang) for _, lang in some], np.diff(words.rows))
        batches.append((words, gold))
    for _ in range(EPOCHS):
        for words, gold in batches:
            if not len(gold):
                continue
            joined = int(rng.integers(2, 7))
            rows = np.unique(np.append(words.rows[::joined], words.rows[-1]))
            found, expected = marginals(model.emissions(words), rows, model.transitions)
            error = -found
            error[np.arange(len(gold)), gold] += 1
            used, place = np.unique(words.flat, return_inverse=True)
            spread = np.repeat(error, np.diff(words.first), axis=0)
            slope = np.stack([np.bincount(place, spread[:, k], len(used)) for k in range(len(labels))], axis=1)
            slope -= 1e-3 * model.weights[used]
            squares[0][used] += slope**2
            model.weights[used] += 0.2 * slope / np.sqrt(squares[0][used])
            seen = np.zeros_like(expected)
            inner = np.setdiff1d(np.arange(1, len(gold)), rows)
            np.add.at(seen, (gold[inner - 1], gold[inner]), 1)
            # A sequence's first word follows no known label: each counts alike.
            np.add.at(seen.T, gold[rows[:-1]], 1 / len(labels))
            squares[1] += (seen - expected) ** 2
            model.transitions += 0.5 * (seen - expected) / np.sqrt(squares[1])
    model.weights = model.weights.astype(np.float32)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame) -> Model | None:
    """Fit on a sample of the labelled documents that are not held out; None if there are none."""
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - STRETCH, F.lit(1))) + 1
    labelled = docs.where("lang is not null and text is not null").where(~held_out()).select(
        "lang", F.col("text").substr(start.cast("int"), F.lit(STRETCH)).alias("stretch"), F.xxhash64("doc_id").alias("draw")
    )
    # A language may have any number of documents: about twice the sample are drawn by their hashes, and only those ranked.
    sizes = docs.where("lang is not null").where(~held_out()).groupBy("lang").agg(F.count("*").alias("size"))
    place = F.col("draw").cast("double") / 2.0**64 + 0.5
    few = labelled.join(F.broadcast(sizes), "lang").where(place * F.col("size") <= 2 * SAMPLE)
    drawn = few.withColumn("n", F.expr("row_number() over (partition by lang order by draw)")).where(F.col("n") <= SAMPLE)
    rows = [(r["stretch"], r["lang"]) for r in drawn.select("stretch", "lang").collect()]
    return fit(rows) if rows else None


def _predicted(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array(model.labels, object)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets):
                words = features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                found, _ = marginals(model.emissions(words), words.rows, model.transitions)
                sums = np.concatenate([np.zeros((1, len(names))), found.cumsum(axis=0)])
                share = (sums[words.rows[1:]] - sums[words.rows[:-1]]) / np.maximum(np.diff(words.rows), 1)[:, None]
                part = batch.slice(a, b - a)
                letters = part.column("has_letter").to_numpy(zero_copy_only=False)
                label = np.where(letters, names[share.argmax(axis=1)], "und")
                score = np.where(letters, share.max(axis=1).clip(0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(label, pa.string()), pa.array(score), *part.columns[4:]],
                    names=["doc_id", "held_out", "lang_pred", "score", *part.schema.names[4:]],
                )

    return run


def document_languages(docs: DataFrame, with_key: bool = False) -> DataFrame:
    """Predict the language of each text of ``docs`` (doc_id, text, lang; other columns are ignored).

    Learns from a bounded sample of documents with a ``lang``, never from
    those held out. Returns ``doc_id``, ``held_out``, ``lang_pred`` (``und``
    for texts that are null or have no letter) and ``score``, the mean
    probability of that language over the words. Without any labelled
    document every prediction is ``und``. Repeated rows are predicted each;
    an empty table gives an empty result. ``with_key`` adds ``text_key``, the xxhash64 of the text, which
    tells rows with the same doc_id apart.
    """
    model = train(docs)
    key = [F.xxhash64("text").alias("text_key")] if with_key else []
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        held_out().alias("held_out"),
        "text",
        F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("has_letter"),
        *key,
    )
    if model is None:
        return texts.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), *texts.columns[4:])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(_predicted(shared), "doc_id long, held_out boolean, lang_pred string, score double" + ", text_key long" * with_key)
