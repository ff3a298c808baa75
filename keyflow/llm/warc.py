"""WARC archives of web pages as a table of record chunks.

An archive is a table with one row for each chunk of a record. The ``data``
of its rows, in the order of ``record`` and ``chunk``, is a WARC 1.1 file
(ISO 28500). Long payloads are cut on the way out and digested chunk by
chunk on the way back, so no task ever builds a whole record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import materialise
from keyflow.llm.words import text_bytes

# Payload bytes in a chunk.
CHUNK = 1 << 20
# Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 100
_ARCHIVE = "record long, chunk int, chunks int, data binary, digest string"
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _heads(page_id: int | None, url: str | None, size: int, digest: str, first: int | None, date: str) -> bytes:
    """The WARC header and the HTTP header of a page's record; ``first`` is the page a revisit refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"Content-Length: {len(http) + (size if first is None else 0)}",
    ]
    if url:
        lines.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if first is not None:
        lines += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{first}>"]
    return "\r\n".join([*lines, "", http]).encode()


def _written(chunk_bytes: int, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record = TaskContext.get().partitionId() << 33
        rows, held = [], 0
        for batch in batches:
            data, offsets = text_bytes(batch.column("html"))
            columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "first"))
            for k, (page_id, url, digest, first) in enumerate(zip(*columns, strict=True)):
                payload = memoryview(data[offsets[k] : offsets[k + 1]])
                head = _heads(page_id, url, len(payload), digest, first, date)
                stored = payload if first is None else payload[:0]
                chunks = max(1, -(-len(stored) // chunk_bytes))
                so_far = hashlib.sha256()
                for chunk in range(chunks):
                    part = stored[chunk * chunk_bytes : (chunk + 1) * chunk_bytes]
                    so_far.update(part)
                    ends = b"\r\n\r\n" if chunk == chunks - 1 else b""
                    rows.append((record, chunk, chunks, b"".join((b"" if chunk else head, part, ends)), so_far.hexdigest()))
                    held += len(rows[-1][3])
                    if held > 4 * chunk_bytes or len(rows) >= 5000:
                        yield _batch(rows)
                        rows, held = [], 0
                record += 1
        if rows:
            yield _batch(rows)

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"record": pa.int64(), "chunk": pa.int32(), "chunks": pa.int32(), "data": pa.binary(), "digest": pa.string()}
    columns = zip(zip(*rows, strict=True), types.values(), strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=list(types))


def write_archive(pages: DataFrame, path: str, chunk_bytes: int = CHUNK, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (page_id, url, html; other columns are ignored).

    Of equal payloads of at least 100 bytes the page with the smallest id is
    stored as a response; pages with other ids are revisits that refer to
    it. Rows repeated with their id are all responses. A null html is an
    empty payload; a null page_id is never referred to while another id has
    the payload. ``date`` is the capture time to state. ``path`` is a new
    folder.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha2(html, 256).alias("digest"))
    large = keyed.where(F.octet_length("html") >= LEAST_SHARED).select("page_id", "digest")
    large = materialise(large, "payload-digests")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Written first, so that a payload that very many pages share can be split in the join.
    firsts = materialise(firsts.select("digest", "first"), "first-pages")
    revisits = large.join(firsts, "digest").where("first is not null and not page_id <=> first").distinct()
    revisits = materialise(revisits.toDF("_digest", "_page", "first"), "revisits")
    same = keyed.page_id.eqNullSafe(revisits["_page"]) & (keyed.digest == revisits["_digest"])
    marked = keyed.join(revisits, same, "left").select("page_id", "url", "html", "digest", "first")
    marked.mapInArrow(_written(chunk_bytes, date), _ARCHIVE).write.parquet(path)


def _field(head: bytes, name: bytes) -> bytes:
    """The value of a header line, empty if there is none."""
    return head.partition(b"\r\n" + name + b": ")[2].partition(b"\r\n")[0]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from their chunks, which arrive in order; only the current chunk is held."""
    so_far, head, http, rest = hashlib.sha256(), b"", b"", 0
    for batch in batches:
        rows = []
        chunks = (batch.column(c).to_pylist() for c in ("chunk", "chunks"))
        for k, (chunk, total) in enumerate(zip(*chunks, strict=True)):
            data = memoryview(batch.column("data")[k].as_buffer())
            if chunk == 0:
                # A header is as long as its url.
                size = 65536
                while (start := bytes(data[:size])).count(b"\r\n\r\n") < 2 and size < len(data):
                    size *= 4
                head, _, start = start.partition(b"\r\n\r\n")
                http = start.partition(b"\r\n\r\n")[0]
                data = data[len(head) + len(http) + 8 :]
                so_far = hashlib.sha256()
                rest = int(_field(head, b"Content-Length")) - len(http) - 4
            part = data[:rest]
            so_far.update(part)
            rest -= len(part)
            if so_far.hexdigest() != batch.column("digest")[k].as_py():
                raise ValueError(f"damaged chunk {chunk} of {_field(head, b'WARC-Record-ID').decode()}")
            if chunk == total - 1:
                kind = _field(head, b"WARC-Type").decode()
                stated = _field(head, b"WARC-Payload-Digest").decode().removeprefix("sha256:")
                if rest or kind == "response" and stated != so_far.hexdigest():
                    raise ValueError(f"incomplete record {_field(head, b'WARC-Record-ID').decode()}")
                page, first = (_field(head, f).decode()[10:-1] for f in (b"WARC-Record-ID", b"WARC-Refers-To"))
                size = int(_field(b"\r\n" + http, b"Content-Length"))
                rows.append((int(page) if page else None, size, stated, kind, int(first) if first else None))
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def read_archive(archive: DataFrame) -> DataFrame:
    """The records of an archive, checked against their digests.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256),
    ``record_type`` and ``refers_to``, the page that a revisit refers to. A
    damaged or incomplete record fails the job. An empty archive gives an
    empty result.
    """
    whole = archive.where("chunks = 1").mapInArrow(_read, _RECORDS)
    cut = archive.where("chunks > 1").repartition("record").sortWithinPartitions("record", "chunk")
    return whole.union(cut.mapInArrow(_read, _RECORDS))
