"""WARC archives by round trip and exact search by comparing all vectors."""

import hashlib

import numpy as np
import pytest

from conftest_rows import rows_of
from keyflow.llm.vector_search import top_inner_products
from keyflow.llm.warc import read_archive, write_archive


def test_archive_round_trip(spark, tmp_path):
    page = "<p>" + "é" * 200 + "</p>"
    rows = [(5, page), (3, page), (9, page), (3, page), (None, page), (7, None), (8, ""), (1, "tiny"), (2, "tiny"), (4, "x" * 5000 + "\r\n\r\n"), (6, "y\r\n\r\n" * 999)]
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", h, 0, 1) for i, h in rows], "page_id long, url string, html string, digest int, first int")
    write_archive(pages, str(tmp_path / "archive"), chunk_bytes=700)
    archive = spark.read.parquet(str(tmp_path / "archive"))
    want = []
    for i, html in rows:
        data = (html or "").encode()
        again = html == page and i != 3
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", 3 if again else None))
    assert rows_of(read_archive(archive)) == sorted(want, key=repr)
    file = b"".join(bytes(r.data) for r in archive.orderBy("record", "chunk").collect())
    assert file.count(b"WARC/1.1\r\n") == len(rows)
    with pytest.raises(Exception, match="damaged"):
        read_archive(archive.selectExpr("record", "chunk", "chunks", "data", "repeat('0', 64) as digest")).collect()
    write_archive(pages.limit(0), str(tmp_path / "none"))
    assert read_archive(spark.read.parquet(str(tmp_path / "none"))).isEmpty()


def test_pages_with_very_long_urls(spark, tmp_path):
    url = "data:text/plain," + "x" * 100_000
    pages = spark.createDataFrame([(1, url, "a page"), (2, url * 5, "y" * 3000), (3, "http://example.com", None)], "page_id long, url string, html string")
    write_archive(pages, str(tmp_path / "archive"), chunk_bytes=700)
    found = read_archive(spark.read.parquet(str(tmp_path / "archive"))).collect()
    assert {(r.page_id, r.payload_bytes) for r in found} == {(1, 6), (2, 3000), (3, 0)}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=40).round(1).tolist()) for i in range(300)]
    rows += [(300, None), (400, [None] * 40), (500, [float("nan")] * 40), (600, [float("inf")] * 40), (301, rows[5][1]), (302, rows[5][1]), (303, [1e12] * 40), (700, [])]
    vectors = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = []
    for query, own in vectors.items():
        if query % 100 == 0:
            scored = sorted((-sum(a * b for a, b in zip(own, v, strict=False)), i) for i, v in vectors.items() if i != query)
            want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:10], 1)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int")
    assert rows_of(top_inner_products(table)) == sorted(want, key=repr)
    assert top_inner_products(table.where("vec_id < 0")).isEmpty()
    assert len(rows_of(top_inner_products(table.where("vec_id in (0, 1, 2)")))) == 2
