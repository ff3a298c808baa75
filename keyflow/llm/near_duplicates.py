"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

Every document's distinct word shingles are hashed into ``REGISTERS``
buckets. A bucket keeps only the number of leading zeros and the next
``MANTISSA`` bits of its smallest hash (Yu and Weber, "HyperMinHash", 2017),
two bytes instead of eight. Bands of registers that agree propose links, the
agreement of two whole sketches, corrected for chance collisions of the
compressed registers, drops the weak ones, and what remains is compared on
the full sets.

Copies never expand into pairs: equal sets are one node from the start, a
band's nodes are linked to its smallest node only, and inside a candidate
cluster each node is searched for once, among those not yet reached. Texts with
much boilerplate in common share bands without being alike; nodes that are
unlike their band's smallest node are therefore compared among themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.components import connected_components
from keyflow.llm.tables import materialise
from keyflow.llm.words import mix, shingles, slices, text_bytes, word_hashes

REGISTERS = 128
MANTISSA = 10
# 25 bands of 5 registers: two sets of similarity 0.8 share none with probability 0.00005.
BAND_ROWS = 5
BANDS = REGISTERS // BAND_ROWS
# A proposed link survives when its estimated similarity is at least this.
LEAST_ESTIMATE = 0.5
# A node this similar to its band's smallest node finds all its partners through it: a partner
# at 0.8 of it is, by the triangle inequality, at 0.6 or more of the smallest node.
SETTLED = 0.8
# Nodes of a cluster that are compared in one task; a larger cluster is compared block by block.
BLOCK = 2048
# Up to so many cluster rows (16 bytes each) are broadcast to find their texts again.
BROADCAST_ROWS = 1_000_000

# Each register's own order of all registers in which it looks for a value to borrow.
_PROBES = np.random.default_rng(7).permuted(np.tile(np.arange(REGISTERS), (REGISTERS, 1)), axis=1).T


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of compressed registers for each sorted set; 0 marks an empty bucket."""
    out = np.zeros((len(sets), REGISTERS), np.uint16)
    shift = np.uint64(64 - (REGISTERS - 1).bit_length())
    for row, own in enumerate(sets):
        if not len(own):
            continue
        bucket = (own >> shift).astype(np.int64)
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        rest = (own[first] << (np.uint64(64) - shift)) | np.uint64(1)
        fraction, exponent = np.frexp(rest.astype(np.float64))
        zeros = 64 - exponent.clip(1, 64)
        tail = ((fraction * 2 - 1) * (1 << MANTISSA)).astype(np.int64)
        out[row, bucket[first]] = 1 + (zeros << MANTISSA) + tail
    return out


def filled(sketches: np.ndarray) -> np.ndarray:
    """The sketches with empty buckets borrowing from others, in the same order for all.

    Each register borrows independently of the others, so that also the bands
    of sets with few shingles agree independently.
    """
    out = sketches.copy()
    rows = np.flatnonzero(sketches.any(axis=1))
    for probe in _PROBES:
        rows = rows[(out[rows] == 0).any(axis=1)]
        if not len(rows):
            break
        out[rows] = np.where(out[rows] == 0, sketches[rows][:, probe], out[rows])
    return out


def similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sketches, row by row.

    Different minima share a compressed register with a probability of about
    2 ** -MANTISSA / 3 whatever the sets' sizes; that share of the buckets
    in use is taken off the matches before dividing.
    """
    used = (left != 0) | (right != 0)
    equal = ((left == right) & used).sum(axis=1)
    used = used.sum(axis=1)
    chance = 2.0**-MANTISSA / 3
    return np.clip((equal - chance * used) / np.maximum((1 - chance) * used, 1e-9), 0, 1)


_SKETCH = "doc_id long, n_shingles long, node long, text_key long, sketch binary, bands array<long>"


def _sketched(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets):
                words, rows = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                sets = shingles(words, rows, size)
                sketches = registers(sets)
                full = filled(sketches).astype(np.uint64)
                keys = np.zeros((b - a, BANDS), np.uint64)
                for k in range(BAND_ROWS):
                    keys = mix(keys + full[:, k * BANDS : (k + 1) * BANDS] + np.uint64(k + 1))
                keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
                nodes = [int(mix(np.bitwise_xor.reduce(x * np.uint64(3) + (x >> np.uint64(32))) + x.sum()[None])[0]) if len(x) else 0 for x in sets]
                counts = np.array([len(x) for x in sets], np.int64)
                flat = pa.array(keys.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[a:b],
                        pa.array(counts),
                        pa.array(np.array(nodes, np.uint64).view(np.int64)),
                        batch.column("text_key")[a:b],
                        pa.array([x.tobytes() for x in sketches], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(0, flat.__len__() + 1, BANDS, dtype=np.int32)), flat),
                    ],
                    names=["doc_id", "n_shingles", "node", "text_key", "sketch", "bands"],
                )

    return run


def _estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The proposed links with the estimated similarity of their sketches."""
    for batch in batches:
        left, right = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
            for c in ("left", "right")
        )
        estimates = pa.array(similarity(left, right), pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column("src"), batch.column("dst"), estimates], names=["src", "dst", "estimate"])


def links_of_sketches(sketches: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the sketches of an estimate of at least LEAST_ESTIMATE, by position."""
    rest, table = np.arange(len(sketches)), np.stack(sketches)
    links: list[tuple[int, int]] = []
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            x = queue.pop()
            near = similarity(table[x], table[rest]) >= LEAST_ESTIMATE
            links += [(x, y) for y in rest[near].tolist()]
            queue += rest[near].tolist()
            rest = rest[~near]
    return links


def links_of_block(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect sets of ``100 * intersection >= percent * union``, by position.

    They span the same components as all such links would. Each set looks for
    partners once, among the sets no search has reached so far.
    """
    sizes = np.array([len(x) for x in sets], np.int64)
    if len(sets) == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return [(0, 1)] if 100 * both >= percent * (sizes.sum() - both) else []
    values, items = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    starts = np.append(0, np.cumsum(sizes))
    wanted = np.zeros(len(values), bool)
    waiting = np.ones(len(sets), bool)
    rest, rest_owner = items, owner
    links: list[tuple[int, int]] = []
    for seed in range(len(sets)):
        queue = [seed] if waiting[seed] else []
        waiting[seed] = False
        while queue:
            x = queue.pop()
            own = items[starts[x] : starts[x + 1]]
            wanted[own] = True
            both = np.bincount(rest_owner[wanted[rest]], minlength=len(sets))
            wanted[own] = False
            found = np.flatnonzero(waiting & (100 * both >= percent * (sizes + sizes[x] - both)))
            if len(found):
                waiting[found] = False
                links += [(x, y) for y in found.tolist()]
                queue += found.tolist()
                keep = waiting[rest_owner]
                rest, rest_owner = rest[keep], rest_owner[keep]
    return links


def _linked(search: Callable[[list[np.ndarray]], list[tuple[int, int]]], column: str, kind: type):
    """The links that ``search`` finds inside each run of rows with equal ``cluster`` and ``part``."""

    def flush(nodes: dict[int, np.ndarray]):
        if len(nodes) < 2:
            return []
        ids = list(nodes)
        return [(ids[a], ids[b]) for a, b in search(list(nodes.values()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        now = None
        for batch in batches:
            links = []
            keys = zip(*(batch.column(c).to_pylist() for c in ("cluster", "part", "node", column)), strict=True)
            for cluster, part, node, own in keys:
                if (cluster, part) != now:
                    links += flush(held)
                    held, now = {}, (cluster, part)
                held[node] = np.frombuffer(own, kind)
            yield _edges(links)
        yield _edges(flush(held))

    return run


def _edges(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["src", "dst"])


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets):
                words, rows = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                own = pa.array([x.tobytes() for x in shingles(words, rows, size)], pa.binary())
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [part.column("cluster"), part.column("node"), own], names=["cluster", "node", "shingles"]
                )

    return run


def _in_blocks(rows: DataFrame, sizes: DataFrame, column: str) -> DataFrame:
    """Bring the nodes of each ``cluster`` together, sorted by cluster and part.

    A cluster of more than BLOCK nodes (``sizes`` has the blocks of each) is
    dealt into blocks, and each pair of blocks makes a part.
    """
    block = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1))
    parts = (
        rows.join(sizes.where("blocks > 1"), "cluster", "left")
        .select("cluster", "node", column, block.alias("block"), other.alias("other"))
        .select("cluster", "node", column, F.concat_ws("-", F.least("block", "other"), F.greatest("block", "other")).alias("part"))
    )
    return parts.repartition("cluster", "part").sortWithinPartitions("cluster", "part")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, with_key: bool = False) -> DataFrame:
    """Group ``docs`` (doc_id, text; other columns are ignored) by near-duplicate texts.

    Two documents are linked when ``100 * intersection >= percent * union``
    of their distinct shingles of ``shingle_words`` words. Returns one row
    per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links, itself included) and ``kept`` (whether
    that is its own). A text with fewer words has one shingle, its whole
    word sequence. Null, empty and blank texts have none and are linked with
    nothing: each is its own component. Repeated rows are equal texts and
    come back as often as they went in; a null doc_id never names a
    component that has another id. An empty table gives an empty result.
    ``with_key`` adds ``text_key``, the xxhash64 of the text, which
    tells rows with the same doc_id apart.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    sketched = materialise(keyed.mapInArrow(_sketched(shingle_words), _SKETCH), "sketches")

    # One node for each distinct set, with one of its documents to stand for it.
    chosen = sketched.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first")
    )
    nodes = materialise(chosen.select("node", "first.doc_id", "first.text_key"), "nodes")
    own = sketched.join(
        nodes, [sketched.node == nodes.node, sketched.doc_id.eqNullSafe(nodes.doc_id), sketched.text_key == nodes.text_key], "left_semi"
    ).dropDuplicates(["node"])
    own = materialise(own.select("node", "sketch", "bands"), "sets")

    banded = own.select("node", F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("node").alias("dst"), F.max("node").alias("top")).where("dst < top")
    stars = banded.join(centres, "band").where("node != dst").select("band", F.col("node").alias("src"), "dst")
    sketches = own.select("node", "sketch")
    estimated = (
        stars.select("src", "dst").distinct().join(sketches.toDF("src", "left"), "src")
        .join(sketches.toDF("dst", "right"), "dst")
        .select("src", "dst", "left", "right")
        .mapInArrow(_estimated, "src long, dst long, estimate double")
    )
    estimated = materialise(estimated, "estimates")
    unlike = stars.join(estimated.where(F.col("estimate") < SETTLED), ["src", "dst"])
    unlike = materialise(unlike.select(F.col("band").alias("cluster"), F.col("src").alias("node")), "unlike")
    bands = unlike.groupBy("cluster").agg(F.count("*").alias("n")).where("n > 1")
    bands = materialise(bands.select("cluster", F.ceil(F.col("n") / BLOCK).alias("blocks")), "bands")
    again = unlike.join(bands.select("cluster"), "cluster").join(sketches, "node")
    among = _in_blocks(again, bands, "sketch").mapInArrow(
        _linked(links_of_sketches, "sketch", np.uint16), "src long, dst long"
    )
    proposed = estimated.where(F.col("estimate") >= LEAST_ESTIMATE).select("src", "dst").union(among).distinct()
    clusters = materialise(connected_components(proposed), "clusters")

    # The full sets of clustered nodes only, each made once from its document's text.
    members = clusters.select("node", F.col("component").alias("cluster")).join(nodes, "node")
    members = materialise(members, "members")
    found = F.broadcast(members) if members.count() <= BROADCAST_ROWS else members
    again = keyed.join(found, ["text_key"]).where(keyed.doc_id.eqNullSafe(members.doc_id))
    sets = again.select("cluster", "node", "text").mapInArrow(
        _sets(shingle_words), "cluster long, node long, shingles binary"
    )
    sizes = clusters.groupBy(F.col("component").alias("cluster")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    links = _in_blocks(sets, sizes, "shingles").mapInArrow(
        _linked(partial(links_of_block, percent=percent), "shingles", np.uint64), "src long, dst long"
    )
    linked = connected_components(links)

    labelled = nodes.join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), "doc_id"
    )
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = labelled.join(smallest, "component").select("node", "component_id")
    key = ["text_key"] if with_key else []
    alone = sketched.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), *key)
    rest = sketched.where("n_shingles > 0").join(labels, "node").select("doc_id", "n_shingles", "component_id", *key)
    return rest.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
