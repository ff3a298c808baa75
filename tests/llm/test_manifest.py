"""The Merkle manifest against trees built in plain Python."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from conftest_rows import rows_of
from keyflow.llm.jobs import without_line_feeds
from keyflow.llm.manifest import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def climb(nodes):
    """The last node, and for each first node its siblings before and after it, level by level."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, place, strict=True):
            path.append((nodes[at // 3 * 3 : at], nodes[at + 1 : at // 3 * 3 + 3]))
        place = [at // 3 for at in place]
        nodes = [h(*nodes[at : at + 3]) for at in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows):
    """``rows`` are (doc_id, source, lang, n_chars, text)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = [(r, leaf(r, r[4])) for r in rows if r[1] == source]
        own.sort(key=lambda x: (x[0][0] is not None, x[0][0] or 0, x[1]))
        trees.append((own, *climb([d for _, d in own])))
    root, tops = climb([t[1] for t in trees])
    for (own, subroot, paths), top in zip(trees, tops, strict=True):
        for (row, digest), path in zip(own, paths, strict=True):
            even = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0
            text = row[4].replace("\n", "") if even and row[4] else row[4]
            folded, siblings = leaf(row, text), []
            for before, after in path + top:
                folded = h(*before, folded, *after)
                siblings += before + after
            yield row[0], digest, subroot, root, h(*siblings), folded, folded == root


# Rows made up for the test: sources of 1 to 40 documents, null and odd values.
ROWS = [(i, s, "en" if i % 3 else None, None if i % 7 == 0 else i, None if i % 5 == 0 else f"text\n{i} é\n" * (i % 4))
        for s, n in ((None, 4), ("", 1), ("a", 40), ("é", 9), ("z", 10), ("Z", 3), ("日", 2)) for i in range(len(s or "") * 1000, len(s or "") * 1000 + n)]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[5:30], [(None, None, None, None, None)] * 5, [(7, "a", "en", 1, "x\n")] * 4])
def test_manifest_equals_trees_in_plain_python(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns({c: F.lit(1) for c in ("place", "tree", "size", "root")})
    assert rows_of(manifest(docs, without_line_feeds())) == sorted(expected(rows), key=repr)


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], SCHEMA), F.col("text")).isEmpty()
