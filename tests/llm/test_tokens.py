"""Encoding, token files and packing against the tokenizers library on whole texts."""

import hashlib
import os
import zlib
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from conftest_rows import ROWS, rows_of
from keyflow.llm import jobs
from keyflow.llm.chunked_encoding import ChunkEncoder, encoding_digests
from keyflow.llm.encoder import Encoder, tokenizer_path
from keyflow.llm.packing import best_two_fit, listed_ids, packed_documents, packed_ids
from keyflow.llm.token_files import pack, read_token_files, unpack, write_token_files
from keyflow.llm.words import text_bytes

ODD = ["", " ", "a\n\nb  c\t\t d ", "  x   y", "<|endoftext|> hi", "é é ́x", "ΑΣ Σ", "it's 's", "\x1c! a", "\x85\x85a", "İ ŉa ǅ", "a\x00b c"]


def whole(name, texts):
    encodings = Tokenizer.from_file(tokenizer_path(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array(e.ids, np.uint32) for e in encodings]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    texts = [*ODD, *(t for _, t in ROWS)]
    assert Encoder(tokenizer_path(name)).encode(texts) == [i.tobytes() for i in whole(name, texts)]


ALPHABET = [
    *"aZ09é×÷İıßŉǅΣσ.,'!-_<|>", " ", "  ", "\n", "\t", "\r\n", "\x85", "\xa0", "\u2003", "\u3000", "\u200b", "\u0301", "\u0345", "日本", "🙂",
    "'s", "word", " word", " The", "...", " ,", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "12", "\x00", "\x1c", "—", "ffi",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_random_odd_texts(name, monkeypatch):
    # A small memory is turned over many times.
    monkeypatch.setattr("keyflow.llm.encoder.REMEMBERED", 2000)
    rng = np.random.default_rng(12)
    texts = ["".join(rng.choice(ALPHABET, rng.integers(1, 12))) for _ in range(40_000)]
    pieces = Encoder(tokenizer_path(name))
    want = [i.tobytes() for i in whole(name, texts)]
    got = [ids for at in range(0, len(texts), 500) for ids in pieces.encode(texts[at : at + 500])]
    assert [t for t, a, b in zip(texts, got, want, strict=True) if a != b] == []
    if name.startswith("byte"):
        chunks = ChunkEncoder(pieces)
        import pyarrow as pa
        assert chunks.encode(*text_bytes(pa.array(texts[:9000]))) == want[:9000]


def test_special_tokens_as_plain_text():
    texts = ["a <|endoftext|>", "<|endoftext|>b", "x |> <|"]
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = [np.array(e.ids, np.uint32).tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert Encoder(tokenizer_path("byte_bpe_50k.json"), plain=True).encode(texts) == want


def test_chunks_are_joined_without_a_trace(spark, sf0001):
    import pyarrow as pa

    texts = [*ODD, *(r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("text").collect())]
    chunks = ChunkEncoder(Encoder(tokenizer_path("byte_bpe_50k.json")))
    assert chunks.encode(*text_bytes(pa.array(texts))) == [i.tobytes() for i in whole("byte_bpe_50k.json", texts)]


def test_encoding_digests(docs, no_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    want = [
        (i, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest())
        for (i, t), ids in zip(ROWS, whole("byte_bpe_50k.json", [t for _, t in ROWS]), strict=True)
    ]
    assert rows_of(encoding_digests(docs, path)) == sorted(want, key=repr)
    assert encoding_digests(no_docs, path).isEmpty()


def test_words_hold_ids_of_any_width():
    rng = np.random.default_rng(4)
    for bits in (1, 4, 16, 31, 60, 64):
        ids = rng.integers(0, 1 << bits, 500, dtype=np.uint64) >> rng.integers(0, bits, 500).astype(np.uint64)
        assert (unpack(pack(ids), len(ids)) == ids).all()
    assert len(pack(np.zeros(0, np.uint64))) == 0
    assert len(pack(np.zeros(600, np.uint64))) == 10


def test_token_files(spark, docs, no_docs, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    write_token_files(docs, str(tmp_path / "files"), path)
    got = read_token_files(spark.read.parquet(str(tmp_path / "files"))).collect()
    rows = sorted(ROWS, key=lambda r: (-1 if r[0] is None else r[0], r[1] or ""))
    want, start = [], 0
    for (doc_id, _), ids in zip(rows, whole("word_bpe_49k.json", [t for _, t in rows]), strict=True):
        ids = np.append(ids, np.uint32(2)).astype(np.uint32)
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    write_token_files(no_docs, str(tmp_path / "none"), path)
    assert read_token_files(spark.read.parquet(str(tmp_path / "none"))).isEmpty()


def test_packing(docs, no_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    rows = packed_documents(docs, path, room=64).collect()
    coded = whole("byte_bpe_50k.json", [t for _, t in ROWS])
    sizes = [len(ids) + 1 for ids in coded]
    assert sum(r.length for r in rows) == sum(sizes)
    assert len(rows) == sum(-(-n // 64) for n in sizes)
    for _, own in groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        at = 0
        for r in own:
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert all(len(r.ids) == r.length for r in rows)
    long = [n for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == 11 for n in r.ids]
    assert long == [*coded[[i for i, _ in ROWS].index(11)].tolist(), 2]
    assert packed_documents(no_docs, path).isEmpty()


def test_ids_of_pieces_take_two_bytes_or_four():
    lengths = np.array([3, 1, 2])
    for width, top in ((2, 65_535), (4, 70_000)):
        packed = packed_ids(np.array([5, top, 7, 2, 9, 2], np.uint32), lengths, width)
        assert [len(x) for x in packed.to_pylist()] == (lengths * width).tolist()
        assert listed_ids(packed, lengths).to_pylist() == [[5, top, 7], [2], [9, 2]]
        assert listed_ids(packed[1:], lengths[1:]).to_pylist() == [[2], [9, 2]]
    assert listed_ids(packed[:0], lengths[:0]).to_pylist() == []


def test_digests_of_packed_ids(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    rows = [r for r in jobs.pack_documents(spark, sf0001).collect() if r.doc_id in list(texts)[:20]]
    coded = dict(zip(texts, whole("byte_bpe_50k.json", list(texts.values())), strict=True))
    for r in rows:
        ids = np.append(coded[r.doc_id], 2).astype(np.uint32)[r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(ids.tobytes())


def test_two_pieces_replace_the_smallest():
    # Greedy filling gives 6 + 3; 2 + 2 closes the gap that the 3 leaves.
    patterns = best_two_fit({6: 1, 3: 1, 2: 2}, 10)
    assert sorted(patterns[0][1]) == [2, 2, 6]
    rng = np.random.default_rng(6)
    counts = {int(n): int(c) for n, c in zip(rng.permutation(1024)[:300] + 1, rng.integers(1, 50, 300), strict=True)}
    patterns = best_two_fit(counts, 1024)
    used = {n: sum(t * lengths.count(n) for t, lengths in patterns) for n in counts}
    assert used == counts and all(sum(lengths) <= 1024 for _, lengths in patterns)
    assert sum(t for t, _ in patterns) <= 1.02 * sum(n * c for n, c in counts.items()) / 1024 + 1
