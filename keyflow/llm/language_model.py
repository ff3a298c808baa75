"""A bigram language model of a corpus as a trie in Elias-Fano form, and the scores of texts by it.

The trie's first level holds every training word, its second the words that
follow each of them with their discounted probabilities in one byte. Spark
counts words and pairs and writes both levels in shards; workers map the
shards' files into memory, so a model takes as much of it as its queries touch.
A pair is looked up among the successors of its first word (Pibiri and
Venturini, "Efficient Data Structures for Massive N-Gram Datasets", 2017).

The probability of a word w after v is that of absolute discounting:
max(n(v, w) - D, 0) / n(v) + D * successors(v) / n(v) * p(w), where p(w) is
(n(w) + 1) / (N + V + 1), which also serves after unknown words.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.elias_fano import EliasFano
from keyflow.llm.tables import materialise, new_path
from keyflow.llm.words import few_rows, slices, text_bytes, word_hashes

DISCOUNT = 0.75
# The end of a text counts as a word, and as what comes before the first one.
END = np.uint64(0x9E6C63D0876A9A47)
# Words or pairs in a shard: some 5 MB. A task builds one at a time, in about twenty times that.
SHARD = 1 << 20
# Probabilities are kept as one of 256 steps of their logarithm, down to 10 ** -10.2.
STEP = 0.04
_MAGIC = b"keyflow trie level\0\0\0\0\0\0"
_LEVEL = "shard int, first long, size long, data binary"


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of each text and its end, and where each text starts among them."""
    hashes, rows = word_hashes(data, offsets)
    return np.insert(hashes, rows[1:], END), rows + np.arange(len(rows))


def pairs_of(tokens: np.ndarray, rows: np.ndarray, end) -> np.ndarray:
    """What comes before each token: the one before it in its text, or an end."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[rows[:-1]] = end
    return before


def _packed(*arrays: np.ndarray) -> bytes:
    """Arrays as bytes that :func:`_unpacked` reads without copying them."""
    parts = [_MAGIC, np.array([len(arrays)], np.int64).tobytes()]
    for array in arrays:
        shape = [*array.shape, 1][:2]
        parts += [np.array([array.dtype.num, *shape], np.int64).tobytes(), array.tobytes()]
    return b"".join(parts)


def _unpacked(data: np.ndarray) -> list[np.ndarray]:
    types = {np.dtype(t).num: np.dtype(t) for t in (np.uint8, np.uint32, np.uint64)}
    at = len(_MAGIC)

    def take(dtype, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, np.uint8, n * np.dtype(dtype).itemsize, at).view(dtype)
        at += found.nbytes
        return found

    out = []
    for _ in range(int(take(np.int64, 1)[0])):
        kind, rows, width = take(np.int64, 3).tolist()
        array = take(types[kind], rows * width)
        out.append(array.reshape(rows, width) if types[kind] == np.uint8 else array)
    return out


class Level:
    """The shards of a written level, mapped into memory."""

    def __init__(self, shards: list[tuple[int, str]]):
        self.first = np.array([first for first, _ in shards], np.int64)
        self.shards = []
        for _, uri in shards:
            # A folder that all machines share is mapped where it is, anything else where Spark fetched it to.
            path = unquote(urlparse(uri).path)
            data = np.memmap(path if os.path.exists(path) else SparkFiles.get(os.path.basename(path)), np.uint8, "r")
            # The file stores the shard's bytes as they are, behind a header of less than a page.
            self.shards.append(_unpacked(data[data[: 1 << 16].tobytes().index(_MAGIC) :]))

    def each(self, shard: np.ndarray, run: Callable[[int, np.ndarray], None]) -> None:
        """Call ``run`` with every shard that is asked for and the places of its queries."""
        if not self.shards:
            return
        order = np.argsort(shard, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            if len(own):
                run(int(shard[own[0]]), own)


class Words(Level):
    """The first level: hashes in order, whose places are the words' ids, and running totals of their counts."""

    def __init__(self, shards: list[tuple[int, str]]):
        super().__init__(shards)
        self.parts = [(EliasFano(*s[:3]), EliasFano(*s[3:])) for s in self.shards]
        self.bits = np.uint64(64 - (len(shards) - 1).bit_length()) if len(shards) > 1 else None

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The id and the count of each word; -1 and 0 for an unknown one."""
        ids, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)

        def run(k: int, own: np.ndarray) -> None:
            words, totals = self.parts[k]
            at = words.find(hashes[own])
            own, at = own[at >= 0], at[at >= 0]
            ids[own] = at + self.first[k]
            counts[own] = (totals[at + 1] - totals[at]).astype(np.int64)

        self.each(np.zeros(len(hashes), np.int64) if self.bits is None else (hashes >> self.bits).astype(np.int64), run)
        return ids, counts


class Successors(Level):
    """The second level: where the successors of each word start, their ids and their probabilities."""

    def __init__(self, shards: list[tuple[int, str]], words: int):
        super().__init__(shards)
        self.words = np.uint64(words)
        self.parts = [(EliasFano(*s[:3]), EliasFano(*s[3:6]), s[6][:, 0]) for s in self.shards]

    def look_up(self, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many successors the first word of each pair has, and the discounted probability of the second, 0 if new."""
        n, p = np.zeros(len(before), np.int64), np.zeros(len(before))

        def run(k: int, own: np.ndarray) -> None:
            starts, successors, steps = self.parts[k]
            context = before[own] - self.first[k]
            n[own] = (starts[context + 1] - starts[context]).astype(np.int64)
            asked = own[word[own] >= 0]
            # Ids are relative to their context, so the whole level is one rising sequence.
            at = successors.find((before[asked] - self.first[k]).astype(np.uint64) * self.words + word[asked].astype(np.uint64))
            p[asked[at >= 0]] = 10.0 ** (-STEP * steps[at[at >= 0]])

        self.each(np.searchsorted(self.first, before, "right") - 1, run)
        return n, p


@dataclass(frozen=True)
class Model:
    """Where the levels are, and the numbers of training tokens and of distinct ones."""

    words: tuple[tuple[int, str], ...]
    successors: tuple[tuple[int, str], ...]
    tokens: int
    distinct: int


# A worker keeps the levels of its latest model open.
@lru_cache(maxsize=1)
def _words(shards: tuple[tuple[int, str], ...]) -> Words:
    return Words(list(shards))


@lru_cache(maxsize=1)
def _successors(shards: tuple[tuple[int, str], ...], words: int) -> Successors:
    return Successors(list(shards), words)


def _written(level: DataFrame, label: str) -> tuple[tuple[int, str], ...]:
    """Write a level with one shard in each file, uncompressed, and say where each is and with which id it begins."""
    spark = level.sparkSession
    path = new_path(spark, label)
    (level.write.option("compression", "none").option("parquet.enable.dictionary", "false")
     .option("maxRecordsPerFile", 1).parquet(path))
    rows = spark.read.parquet(path).select("shard", "first", F.col("_metadata.file_path").alias("path")).orderBy("shard").collect()
    for row in rows:
        if urlparse(row["path"]).scheme != "file":
            spark.sparkContext.addFile(row["path"])
    return tuple((row["first"], row["path"]) for row in rows)


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        data, offsets = text_bytes(batch.column("text"))
        for a, b in slices(offsets, 1 << 22):
            tokens, _ = words_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            words, n = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])


def _shards_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """The columns of each shard, of rows that come in the order of their shards."""
    now, parts = None, []

    def whole() -> dict[str, np.ndarray]:
        return {c: np.concatenate([p[c] for p in parts]) for c in parts[0]}

    for batch in batches:
        columns = {c: batch.column(c).to_numpy() for c in batch.schema.names}
        cuts = np.flatnonzero(np.diff(columns["shard"])) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if a == b:
                continue
            if columns["shard"][a] != now and parts:
                yield now, whole()
                parts = []
            now = int(columns["shard"][a])
            parts.append({c: v[a:b] for c, v in columns.items()})
    if parts:
        yield now, whole()


def _row(shard: int, first: int, size: int, *arrays: np.ndarray) -> pa.RecordBatch:
    values = [pa.array([shard], pa.int32()), pa.array([first]), pa.array([size]), pa.array([_packed(*arrays)], pa.binary())]
    return pa.RecordBatch.from_arrays(values, names=["shard", "first", "size", "data"])


def _word_level(firsts: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, columns in _shards_of(batches):
            order = np.argsort(columns["word"].view(np.uint64))
            words, n = columns["word"].view(np.uint64)[order], columns["n"][order]
            totals = EliasFano.of(np.append(0, np.cumsum(n)))
            yield _row(shard, firsts[shard], len(words), *EliasFano.of(words).arrays(), *totals.arrays())

    return run


def _counted_pairs(words: tuple[tuple[int, str], ...], distinct: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets, 1 << 22):
                tokens, rows = words_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                known, place = np.unique(np.append(tokens, END), return_inverse=True)
                ids = _words(words).look_up(known)[0][place]
                pairs, n = np.unique(pairs_of(ids[:-1], rows, ids[-1]) * distinct + ids[:-1], return_counts=True)
                shard = pa.array((pairs // distinct // width).astype(np.int32))
                yield pa.RecordBatch.from_arrays([shard, pa.array(pairs), pa.array(n)], names=["shard", "pair", "n"])

    return run


def _successor_level(distinct: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, columns in _shards_of(batches):
            first = shard * width
            pairs, n = columns["pair"] - first * distinct, columns["n"]
            starts = np.searchsorted(pairs, np.arange(min(width, distinct - first) + 1) * distinct)
            # Every token but the last of a text has a successor, and so has the end before the first.
            total = np.add.reduceat(n, starts[:-1][np.diff(starts) > 0])
            p = (n - DISCOUNT) / np.repeat(total, np.diff(starts)[np.diff(starts) > 0])
            steps = np.clip(np.rint(np.log10(p) / -STEP), 0, 255).astype(np.uint8).reshape(-1, 1)
            yield _row(shard, first, len(pairs), *EliasFano.of(starts).arrays(), *EliasFano.of(pairs).arrays(), steps)

    return run


def train(docs: DataFrame) -> Model | None:
    """Count the words and pairs of the texts of ``docs`` and write the model's levels; None without a text."""
    texts = docs.select("text")
    counts = texts.mapInArrow(_counted_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialise(counts, "words")
    distinct, tokens = counts.agg(F.count("*"), F.sum("n")).first()
    if not distinct:
        return None
    # Hashes are spread evenly: their first bits deal them out, in order.
    bits = (-(-distinct // SHARD) - 1).bit_length()
    shard = F.shiftrightunsigned("word", 64 - bits).cast("int") if bits else F.lit(0)
    counts = counts.select(shard.alias("shard"), "word", "n")
    sizes = {r["shard"]: r["count"] for r in counts.groupBy("shard").count().collect()}
    firsts = {k: sum(n for j, n in sizes.items() if j < k) for k in range(1 << bits)}
    level = counts.repartition(1 << bits, "shard").sortWithinPartitions("shard").mapInArrow(_word_level(firsts), _LEVEL)
    words = _written(level, "word-level")

    width = max(1, -(-distinct * SHARD // tokens))
    pairs = texts.mapInArrow(_counted_pairs(words, distinct, width), "shard int, pair long, n long")
    pairs = pairs.repartition(-(-distinct // width), "shard").groupBy("shard", "pair").agg(F.sum("n").alias("n"))
    level = pairs.sortWithinPartitions("shard", "pair").mapInArrow(_successor_level(distinct, width), _LEVEL)
    return Model(words, _written(level, "successor-level"), tokens, distinct)


def log_probabilities(model: Model, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token its count, its log10 probability on its own, and that after the token before it."""
    known, place = np.unique(np.append(hashes, END), return_inverse=True)
    ids, counts = _words(model.words).look_up(known)
    alone = np.log10((counts + 1) / (model.tokens + model.distinct + 1))
    before = pairs_of(place[:-1], rows, place[-1])
    pairs, at = np.unique(before * len(known) + place[:-1], return_inverse=True)
    first, second = pairs // len(known), pairs % len(known)
    p = 10.0 ** alone[second]
    seen = np.flatnonzero(ids[first] >= 0)
    n, own = _successors(model.successors, model.distinct).look_up(ids[first[seen]], ids[second[seen]])
    p[seen] = own + DISCOUNT * n / counts[first[seen]] * p[seen]
    return counts[place[:-1]], alone[place[:-1]], np.log10(p)[at]


def _scored(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets, 1 << 22):
                hashes, rows = words_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                count, alone, after = log_probabilities(model, hashes, rows)
                sums = [np.add.reduceat(x, rows[:-1]) for x in ((count > 0).astype(np.int64), alone, after)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], batch.column("held_out")[a:b], pa.array(np.diff(rows)), pa.array(sums[0]),
                     pa.array(np.full(b - a, model.tokens)), pa.array(sums[1]), pa.array(sums[2])],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run


def language_model_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score the texts of ``docs`` (doc_id, text; others are ignored) by a model of those that are not ``held_out``.

    Words are runs of bytes without white space, A-Z lower-cased; the end of
    each text counts as one more. Returns one row per document: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability of the tokens on their
    own) and ``score`` (that by the model). A null or empty text is an end
    alone. Repeated rows count and come back as often. An empty table gives an
    empty result; if all texts are held out, nothing is known and every token
    has probability 1.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
    model = train(texts.where(~F.col("held_out"))) or Model((), (), 0, 0)
    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.mapInArrow(_scored(model), result)
