"""Exact and near duplicates against direct comparison of all texts."""

import hashlib
import re

import numpy as np
import pytest

from conftest_rows import ROWS, rows_of
from keyflow.llm import near_duplicates as near
from keyflow.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def shingle_set(text, size):
    words = [w.lower() for w in WORD.findall((text or "").encode())]
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def expected_groups(rows, size, percent):
    sets = [shingle_set(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    out = []
    for (doc_id, _), own, g in zip(rows, sets, group, strict=True):
        ids = [i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None]
        first = min(ids, default=None)
        out.append((doc_id, len(own), first, doc_id == first))
    return sorted(out, key=repr)


def test_exact_duplicates(docs, no_docs):
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(text or "", []).append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert rows_of(exact_duplicates(docs)) == sorted(want, key=repr)
    assert exact_duplicates(no_docs).isEmpty()


def test_dropping_copies_keeps_one_row_of_each_text(docs):
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    texts = [r.text or "" for r in left.collect()]
    assert sorted(texts) == sorted({t or "" for _, t in ROWS})


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates(docs, size):
    assert rows_of(near.near_duplicate_groups(docs, size, 80)) == expected_groups(ROWS, size, 80)


def test_chains_of_near_duplicates_without_a_common_centre(spark, no_docs):
    rng = np.random.default_rng(1)
    words = [f"v{i}" for i in range(200)]
    rows = []
    for i in range(60):
        words[int(rng.integers(200))] = f"n{i}"
        if i % 3 == 0:
            words[int(rng.integers(200))] = f"m{i}"
        rows.append((i, " ".join(words)))
    got = near.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 80)
    assert rows_of(got) == expected_groups(rows, 4, 80)
    assert near.near_duplicate_groups(no_docs).isEmpty()


def test_bands_of_short_near_copies_agree():
    # Sets of 4 and 5 to 7 and 8 values, all but one in common.
    rng = np.random.default_rng(5)
    sets = [rng.integers(0, 1 << 64, 5 + k % 4, dtype=np.uint64) for k in range(8000)]
    left, right = (near.filled(near.registers([np.sort(x[:n]) for x in sets])) for n in (-1, None))
    same = (left == right)[:, : near.BANDS * near.BAND_ROWS].reshape(-1, near.BAND_ROWS, near.BANDS)
    assert np.mean(~same.all(axis=1).any(axis=1)) < 0.0005


def test_compressed_registers_estimate_similarity():
    rng = np.random.default_rng(2)
    for shared in (0, 2000, 4000):
        values = rng.integers(0, 1 << 64, 6000, dtype=np.uint64)
        left, right = np.sort(values[:5000]), np.sort(np.concatenate([values[5000 - shared : 5000], rng.integers(0, 1 << 64, 5000 - shared, dtype=np.uint64)]))
        a, b = near.registers([left, right])
        assert abs(near.similarity(a[None], b[None])[0] - shared / (10_000 - shared)) < 0.15


def test_near_copies_are_found_among_many_texts_with_the_same_boilerplate(spark):
    # Made up: 3000 texts share 60 % of their words, and 40 of them have a near copy.
    common = " ".join(f"common{i}" for i in range(120))
    own = [" ".join(f"own{k}x{i}" for i in range(80)) for k in range(3000)]
    rows = [(k, f"{common} {text}") for k, text in enumerate(own)]
    rows += [(10_000 + k, f"{common} {own[k]} changed {k}") for k in range(40)]
    found = near.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    linked = {r["doc_id"]: r["component_id"] for r in found.collect() if not r["kept"]}
    assert linked == {10_000 + k: k for k in range(40)}
