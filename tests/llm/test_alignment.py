"""Token alignment against a plain loop over whole texts encoded by the libraries."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from conftest_rows import ROWS, rows_of
from keyflow.llm import jobs
from keyflow.llm.alignment import SentenceEncoder
from keyflow.llm.chunked_encoding import token_bytes
from keyflow.llm.encoder import tokenizer_path
from keyflow.llm.words import text_bytes

BYTE_LEVEL, SENTENCE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Texts made up for the test: special tokens as text, the model's own space sign, white space and bytes of all kinds.
ODD = ["<|endoftext|> and <s>", "a▁b", "▁", "  x   y ", "a\n\nb\t<0x0A>", "é ﬁ ① 🙂", " ", "\x00", "don't stop, ever...", "日本語　テスト", "\r\n"]


def expected(rows):
    a = Tokenizer.from_file(tokenizer_path(BYTE_LEVEL))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_path(SENTENCE))
    spelled = token_bytes(tokenizer_path(BYTE_LEVEL))

    def piece(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    docs = []
    for doc_id, text in rows:
        text = text or ""
        left = [(i, spelled[i]) for i in a.encode(" " + text, add_special_tokens=False).ids]
        right = [(i, piece(i)) for i in b.encode(text)]
        if not text or b"".join(t for _, t in left) != (" " + text).encode() or b"".join(t for _, t in right) != (" " + text).encode():
            left = right = []
        sides = [[(i, int(e)) for (i, _), e in zip(side, np.cumsum([len(t) for _, t in side]), strict=True)] for side in (left, right)]
        common = sorted({e for _, e in sides[0]} & {e for _, e in sides[1]})
        groups = [["|".join(",".join(str(i) for i, e in side if low < e <= high) for side in sides)]
                  for low, high in zip([0, *common], common)] if len(common) < 200 else None
        ends = dict((e, i) for i, e in sides[1])
        docs.append((doc_id, len(left), len(right), groups, [(i, ends[e]) for i, e in sides[0] if e in ends]))
    counts = Counter(link for *_, links in docs for link in links)
    best = {}
    for (_, right), n in counts.items():
        best[right] = max(best.get(right, 0), n)
    for doc_id, n_a, n_b, groups, links in docs:
        text = None if groups is None else ";".join(g for g, in groups)
        yield (doc_id, n_a, n_b, len(links), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links),
               text and sha256(text.encode()).hexdigest())


def test_alignment_equals_a_plain_loop(spark, tmp_path):
    rows = [*ROWS, *((100 + i, t) for i, t in enumerate(ODD))]
    more = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, ids_a int, pair int")
    more.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got, want = rows_of(jobs.token_alignment(spark, str(tmp_path))), sorted(expected(rows), key=repr)
    # Groups of the longest texts are not written out here.
    assert [r[:-1] for r in got] == [r[:-1] for r in want]
    assert [g[-1] for g, w in zip(got, want, strict=True) if w[-1] is not None] == [w[-1] for w in want if w[-1] is not None]
    more.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert jobs.token_alignment(spark, str(tmp_path / "none")).isEmpty()


def test_sentences_are_encoded_as_a_whole(spark, sf0001):
    texts = [r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect() if r.text]
    rng = np.random.default_rng(3)
    texts += ["".join(rng.choice([" ", "  ", "a", "the", ".", "\n", "\t", "é", "日", "'s", "12", "x"], 12)) for _ in range(5000)]
    model = SentenceEncoder(tokenizer_path(SENTENCE))
    ids, counts = model.encode_bytes(*text_bytes(pa.array([" " + t for t in texts])))
    assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == model.model.encode(texts)
