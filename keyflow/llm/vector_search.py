"""Exact top-k search by inner product with columnar branch and bound.

Vectors lie dimension by dimension. Scores accumulate over one block of
dimensions after another, and what the remaining ones can still add, by the
Cauchy-Schwarz inequality on their mass, decides which candidates go on to
the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import materialise

# Queries broadcast for one pass over the candidates; more queries take more passes.
QUERIES = 4096
# Dimensions accumulated before candidates are dropped.
DIMENSIONS = 16
# Queries and candidates scored together.
_TOGETHER = 64
_BLOCK = 4096
# Candidates scored beforehand, for a first lower bound of each query's k-th score.
_FIRST = 4096


def scaled(table: DataFrame, factor: int) -> DataFrame:
    """``vec_id``, ``x``: the vectors that take part, each component as floor(factor * component)."""
    valid = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * factor).cast("double"))
    return table.where(valid).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))


def matrix(vectors: pa.Array) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if not len(sizes):
        return np.zeros((0, 0))
    out = np.zeros((len(sizes), int(sizes.max())))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _same_width(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(left.shape[1], right.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))


def scores_above(queries: np.ndarray, candidates: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query positions, candidate positions and scores of at least ``least`` (one for each query)."""
    queries, candidates = _same_width(queries, candidates)
    rests = [np.sqrt((m[:, ::-1] ** 2).cumsum(axis=1)[:, ::-1]) for m in (queries, candidates)]
    top = rests[0].max(initial=0) * rests[1].max(initial=0) if queries.shape[1] else 0
    if top >= 2**53:
        # Too large for exact floating-point sums.
        whole = np.array(queries, object), np.array(candidates, object)
        whole = [np.vectorize(int, otypes=[object])(m) for m in whole]
        score = (whole[0] @ whole[1].T).clip(-(2**63), 2**63 - 1)
        q, c = np.nonzero(score >= least[:, None])
        return q, c, score[q, c].astype(np.int64)
    columns = np.ascontiguousarray(candidates.T)
    alive = np.arange(len(candidates))
    score = np.zeros((len(queries), len(candidates)))
    for at in range(0, queries.shape[1], DIMENSIONS):
        to = at + DIMENSIONS
        score += queries[:, at:to] @ columns[at:to, alive]
        if to < queries.shape[1]:
            most = score + rests[0][:, to, None] * rests[1][alive, to] * (1 + 1e-9) + 1
            go_on = (most >= least[:, None]).any(axis=0)
            if not go_on.all():
                alive, score = alive[go_on], score[:, go_on]
    q, c = np.nonzero(score >= least[:, None])
    return q, alive[c], score[q, c].astype(np.int64)


class _Best:
    """The k best candidates of each query so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.least = np.full(len(ids), -np.inf) if least is None else least.copy()
        self.found = {}

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        for at in range(0, len(self.ids), _TOGETHER):
            own = slice(at, at + _TOGETHER)
            q, c, score = scores_above(self.vectors[own], vectors, self.least[own])
            q += at
            other = self.ids[q] != ids[c]
            q, c, score = q[other], c[other], score[other]
            order = np.lexsort((ids[c], -score, q))
            for part in np.split(order, np.flatnonzero(np.diff(q[order])) + 1):
                if len(part):
                    self._merge(int(q[part[0]]), score[part[: self.k]], ids[c[part[: self.k]]])

    def _merge(self, query: int, score: np.ndarray, ids: np.ndarray) -> None:
        if query in self.found:
            score, ids = (np.concatenate(x) for x in zip(self.found[query], (score, ids), strict=True))
        order = np.lexsort((ids, -score))[: self.k]
        self.found[query] = score[order], ids[order]
        if len(order) == self.k:
            self.least[query] = max(self.least[query], score[order[-1]])


def top_inner_products(table: DataFrame, every: int = 100, k: int = 10, factor: int = 1024) -> DataFrame:
    """The ``k`` best other vectors for each vector of ``table`` (vec_id, embedding) with vec_id divisible by ``every``.

    Components become floor(factor * component); the score is the integer
    inner product and ties go to the smaller id. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; fewer than ``k`` rows if
    there are fewer candidates. Vectors that are null or hold a null or a
    non-finite component, and rows with a null id, take no part. Shorter
    vectors count as filled up with zeros. Rows with the query's id are not
    candidates; a query row that is repeated is answered once. An empty
    table gives an empty result.
    """
    spark = table.sparkSession
    vectors = materialise(scaled(table, factor).where("vec_id is not null"), "vectors")
    queries = vectors.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
    passes = -(-queries.count() // QUERIES)
    first = vectors.limit(_FIRST).toArrow()
    schema = "query_id long, vec_id long, score long"
    found = spark.createDataFrame([], schema)
    for n in range(passes):
        chosen = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == n).toArrow()
        if not chosen.num_rows:
            continue
        ids, own = chosen["vec_id"].to_numpy(), matrix(chosen["x"])
        start = _Best(ids, own, k)
        start.add(first["vec_id"].to_numpy(), matrix(first["x"]))
        shared = spark.sparkContext.broadcast((ids, own, start.least))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, own, least = shared.value
            best = _Best(ids, own, k, least)
            for batch in batches:
                for at in range(0, batch.num_rows, _BLOCK):
                    part = batch.slice(at, _BLOCK)
                    best.add(part.column("vec_id").to_numpy(), matrix(part.column("x")))
            columns = [np.repeat(ids[list(best.found)], [len(s) for s, _ in best.found.values()])]
            for x in (1, 0):
                columns.append(np.concatenate([np.empty(0, np.int64), *(f[x] for f in best.found.values())]))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

        found = found.union(materialise(vectors.mapInArrow(search, schema), "nearest"))
    order = "row_number() over (partition by query_id order by score desc, vec_id)"
    ranked = found.withColumn("rank", F.expr(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
