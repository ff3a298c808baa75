"""How the tokens of two tokenizers line up in the same texts.

Both token lists of a text spell the same bytes. Where a token of each ends at
the same byte, the lists can be cut: dictionaries from end to index give the
common ends, and these, in order, slice both lists into groups. The two tokens
that end a group together are linked.

Pairs of ids that can be linked are few whatever the corpus: one token's bytes
are the end of the other's, so there are no more pairs than bytes in both
vocabularies, times the ids that spell the same bytes. Their counts are
therefore shared with every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from keyflow.llm.chunked_encoding import token_bytes
from keyflow.llm.encoder import PieceEncoder, encoder, gather
from keyflow.llm.tables import materialise
from keyflow.llm.words import few_rows, slices, text_bytes

_ALIGNED = "doc_id long, tokens_a binary, tokens_b binary"
# A token is its id, with this bit set if it ends a group.
GROUP_END = np.uint32(1 << 31)
# Few rows are read at once where each holds whole documents: row groups of 8 MB.
_SMALL_GROUPS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}


class SentenceEncoder(PieceEncoder):
    """Encodes texts that begin with a space by a sentencepiece model, which would add that space itself.

    None of its tokens goes on after a space, so texts are cut before spaces.
    """

    def __init__(self, path: str):
        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError(f"{path} has tokens that go on after a space")
        self.spelled = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        space = data == 32
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[offsets[:-1]] = True
        return np.flatnonzero(cut)

    def learn(self, pieces: list[str]) -> list[bytes]:
        # The model has no ids for an empty text; behind other pieces it is a single space.
        blank = [self.model.piece_to_id("▁")]
        found = self.model.encode([p[1:] for p in pieces], num_threads=1)
        return [np.array(ids or blank, np.uint32).tobytes() for ids in found]


class Spelling:
    """The bytes of a vocabulary's tokens, as one array."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spells(self, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether the tokens of each text, joined, are its bytes."""
        joined = gather(self.data, self.start[ids], self.length[ids]).tobytes()
        ends = np.append(0, np.cumsum(self.length[ids]))[np.append(0, np.cumsum(counts))].tolist()
        whole, at = data.tobytes(), offsets.tolist()
        return np.array([joined[a:b] == whole[x:y] for a, b, x, y in zip(ends[:-1], ends[1:], at[:-1], at[1:], strict=True)], bool)


@cache
def _tools(path_a: str, path_b: str):
    b = SentenceEncoder(path_b)
    return encoder(path_a, plain=True), b, Spelling(token_bytes(path_a)), Spelling(b.spelled)


def common_cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the ends that both lists have, in order, the index in each list behind the token that ends there."""
    at_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1), strict=True))
    at_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1), strict=True))
    common = sorted(at_a.keys() & at_b.keys())
    cuts_a, cuts_b = (np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (at_a, at_b))
    return cuts_a, cuts_b


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The list of each row as the bytes of its 32-bit integers, which pass through Spark unread."""
    ends = np.append(0, np.cumsum(counts) * 4).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(values.astype(np.uint32))])


def _align(path_a: str, path_b: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, encode_b, spelling_a, spelling_b = _tools(path_a, path_b)
        for batch in few_rows(batches):
            every, bounds = text_bytes(batch.column("text"))
            # Dictionaries of a few ten thousand ends stay in the processor's cache.
            for a, b in slices(bounds, 1 << 18):
                own = bounds[a : b + 1] - bounds[a]
                # Every text gets the space in front that the second tokenizer adds.
                data = np.insert(every[bounds[a] : bounds[b]], own[:-1], 32)
                offsets = own + np.arange(b - a + 1)
                (ids_a, n_a), (ids_b, n_b) = encode_a.encode_bytes(data, offsets), encode_b.encode_bytes(data, offsets)
                good = np.diff(own) > 0
                good &= spelling_a.spells(ids_a, n_a, data, offsets) & spelling_b.spells(ids_b, n_b, data, offsets)
                ids_a, ids_b = ids_a[np.repeat(good, n_a)], ids_b[np.repeat(good, n_b)]
                n_a, n_b = n_a * good, n_b * good
                cuts_a, cuts_b = common_cuts(np.cumsum(spelling_a.length[ids_a]), np.cumsum(spelling_b.length[ids_b]))
                ids_a[cuts_a - 1] |= GROUP_END
                ids_b[cuts_b - 1] |= GROUP_END
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], _lists(ids_a, n_a), _lists(ids_b, n_b)], names=["doc_id", "tokens_a", "tokens_b"])

    return run


def aligned_tokens(docs: DataFrame, byte_level: str, sentencepiece: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text; other columns are ignored) with two tokenizers and group their tokens.

    ``byte_level`` is a tokenizers file whose tokens spell bytes, in which
    the strings of special tokens count as text; ``sentencepiece`` is a model
    that puts a space before each text, which the first gets to see, too.
    Returns, written as a table, one row per document: ``doc_id`` and its
    tokens by each, ``tokens_a`` and ``tokens_b``, as little-endian unsigned
    32-bit integers: the id, with the bit GROUP_END set in the last token of
    each group. Null and empty texts, and those that a tokenizer does not
    spell exactly, have no tokens. Repeated rows come back as often. An empty
    table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return materialise(texts.mapInArrow(_align(byte_level, sentencepiece), _ALIGNED), "aligned", **_SMALL_GROUPS)


def list_lengths(column: pa.Array) -> pa.Array:
    """How many integers each list has."""
    return pa.array(pc.binary_length(column).to_numpy().astype(np.int64) // 4)


def _side(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows, one after the other, and whether each ends a group."""
    tokens = np.frombuffer(b"".join(column.to_pylist()), np.uint32)
    return (tokens & ~GROUP_END).astype(np.int64), tokens >= GROUP_END


def _links(batch: pa.RecordBatch) -> np.ndarray:
    """The pairs of linked ids, each as one number: the tokens that end each group."""
    (ids_a, last_a), (ids_b, last_b) = _side(batch.column("tokens_a")), _side(batch.column("tokens_b"))
    return ids_a[last_a] << 32 | ids_b[last_b]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches, 512):
        pairs, n = np.unique(_links(batch), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: ``id_a``, ``id_b``, ``n``, and whether that is ``best`` for its ``id_b``."""
    pairs = aligned.select("tokens_a", "tokens_b").mapInArrow(_counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = materialise(pairs.select(
        F.shiftright("pair", 32).cast("int").alias("id_a"), F.col("pair").bitwiseAND((1 << 32) - 1).cast("int").alias("id_b"), "n"
    ), "links")
    best = pairs.groupBy("id_b").agg(F.max("n").alias("most"))
    return pairs.join(best, "id_b").select("id_a", "id_b", "n", (F.col("n") == F.col("most")).alias("best"))


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sums of runs of ``counts`` values."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[np.append(0, np.cumsum(counts))])


def with_link_statistics(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` (links that are the best of their id_b) and ``count_sum`` (of all links)."""
    found = counts.select((F.shiftleft(F.col("id_a").cast("long"), 32) + F.col("id_b")).alias("pair"), "n", "best")
    found = found.toArrow().sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(found.column(c).to_numpy() for c in ("pair", "n", "best")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in few_rows(batches, 256):
            at = np.searchsorted(pairs, _links(batch))
            # Each group has one link.
            groups = _sums(_side(batch.column("tokens_a"))[1], list_lengths(batch.column("tokens_a")).to_numpy())
            new = [pa.array(groups), pa.array(_sums(best[at], groups)), pa.array(_sums(n[at], groups))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "n_links", "n_best", "count_sum"])

    return aligned.mapInArrow(run, f"{_ALIGNED}, n_links long, n_best long, count_sum long")


def groups_as_text(batch: pa.RecordBatch) -> Iterator[bytes]:
    """Each document's groups in digits: ids of a side parted by commas, sides by a bar, groups by semicolons."""
    (ids_a, last_a), (ids_b, last_b) = _side(batch.column("tokens_a")), _side(batch.column("tokens_b"))
    # A token comes after the groups before its own and, on the second side, after the first side of its own.
    ends_a, ends_b = (np.append(0, np.flatnonzero(last) + 1) for last in (last_a, last_b))
    place_a = np.arange(len(ids_a)) + ends_b[np.cumsum(last_a) - last_a]
    place_b = np.arange(len(ids_b)) + ends_a[np.cumsum(last_b) - last_b + 1]
    written = np.empty(len(ids_a) + len(ids_b), np.int64)
    written[place_a], written[place_b] = ids_a * 3 + last_a, ids_b * 3 + last_b * 2
    distinct, codes = np.unique(written, return_inverse=True)
    digits = [b"%d%s" % (code // 3, (b",", b"|", b";")[code % 3]) for code in distinct.tolist()]
    codes = codes.tolist()
    at = 0
    for n in pc.add(list_lengths(batch.column("tokens_a")), list_lengths(batch.column("tokens_b"))).to_pylist():
        yield b"".join(map(digits.__getitem__, codes[at : at + n]))[:-1]
        at += n
