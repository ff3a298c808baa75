"""A Merkle manifest of a document table, and a proof for each of its rows.

Every row is a leaf. Per source, runs of three neighbouring nodes become one
node of the level above until one is left; the sources' own roots are joined
in the same way into the root of the table. Built levels are kept as one row for
each run, with its nodes' digests and a link to the run that its parent is in. A
recursive query climbs these links from every leaf at once, two levels a step: it
folds the leaf's digest with its siblings' into the root that a reader would
compute, and gathers the siblings, which are the leaf's proof.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import broadcast_if_few, materialise

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
# A node is named by its level and the place of its first leaf in the table's order.
_LEVEL = 1 << 56
# Levels above the sources' own roots are counted from here.
_TOP = 64

# Digests are kept as 32 bytes; hashed are their 64 hexadecimal digits.
_FOLD = "unhex(sha2(lower(hex(overlay({run} PLACING {own} FROM 32 * {k} + 1))), 256))"
_SIBLINGS = "concat(substring({run}, 1, 32 * {k}), substring({run}, 32 * {k} + 33))"
_ONCE = _FOLD.format(run="l.digests", own="c.folded", k="c.k")
_CLIMB = f"""
WITH RECURSIVE climb(place, run, k, folded, siblings, step) AS (
  SELECT place, run, k, given, CAST('' AS BINARY), 0 FROM {{leaves}}
  UNION ALL
  SELECT c.place, l.next, l.next_k,
         IF(l.above IS NULL, {_ONCE}, {_FOLD.format(run="l.above", own=_ONCE, k="l.above_k")}),
         concat({_SIBLINGS.format(run="l.digests", k="c.k")},
                IF(l.above IS NULL, CAST('' AS BINARY), {_SIBLINGS.format(run="l.above", k="l.above_k")})),
         c.step + 1
  FROM climb c JOIN {{links}} l ON c.run = l.run)
SELECT place, max(IF(run IS NULL, folded, NULL)) AS folded, array_sort(collect_list(struct(step, siblings))).siblings AS siblings
FROM climb GROUP BY place"""


def leaf_digest(row: dict[str, Column]) -> Column:
    """The SHA-256 of a row's fields, each with its length in bytes, as 32 bytes."""
    texts = [row[name].cast("string") for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def digest_of(digests: Column) -> Column:
    """The SHA-256 of an array of digests, as 32 bytes."""
    return F.unhex(F.sha2(F.lower(F.array_join(F.transform(digests, F.hex), "")).cast("binary"), 256))


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` written with their ``place`` (from 0) in the order of some columns, nulls first.

    Rows are sorted in ranges; only the number of rows of each range meets in one task.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = materialise(ordered.withColumn("_row", F.monotonically_increasing_id()), "ordered")
    part, row = F.shiftrightunsigned("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = sizes.select("_part", F.expr("sum(_n) over (order by _part) - _n").alias("_before"))
    return ordered.join(F.broadcast(before), part == before["_part"]).withColumn("place", F.col("_before") + row).drop(
        "_row", "_part", "_before")


def build(nodes: DataFrame, most: int, level: int) -> tuple[list[DataFrame], DataFrame]:
    """Join runs of nodes level by level; return the runs of each level and each tree's last node.

    ``nodes`` has node, tree (the place of its first leaf), n (its number in
    the tree), size (nodes of the tree) and digest; no tree has more than
    ``most`` nodes.
    """
    levels, last = [], [nodes.where("size = 1")]
    while most > 1:
        level += 1
        runs = nodes.where("size > 1").groupBy("tree", F.floor(F.col("n") / RUN).alias("up")).agg(
            F.max("size").alias("size"), F.array_sort(F.collect_list(F.struct("n", "node", "digest"))).alias("run"))
        # The first node's name says where the parent's leaves start.
        parent = F.lit(level * _LEVEL) + F.col("run")[0]["node"] % _LEVEL
        runs = materialise(runs.withColumn("parent", parent), "runs")
        digests = F.col("run.digest")
        joined = F.aggregate(digests, F.lit(b""), lambda a, b: F.concat(a, b))
        levels.append(runs.select(F.col("parent").alias("run"), F.col("run.node").alias("nodes"), joined.alias("digests")))
        nodes = runs.select(F.col("parent").alias("node"), "tree", F.col("up").alias("n"),
                            F.ceil(F.col("size") / RUN).alias("size"), digest_of(digests).alias("digest"))
        last.append(nodes.where("size = 1"))
        most = -(-most // RUN)
    return levels, reduce(DataFrame.unionByName, last)


def linked(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where each node is, as ``node``, ``run`` and ``k`` (from 0), and the links that a climb follows.

    ``runs`` has run (the name of the parent), nodes and digests. A link has
    the digests of a run and, where there is one, of the run ``above``, in
    which its parent is number ``above_k``; the climb goes on in the run
    ``next`` to that, at ``next_k``. Leaves are in runs of level 1, so only
    every second level of a source's tree is ever asked for.
    """
    places = runs.select("run", F.posexplode("nodes").alias("k", "node"))
    parents = places.where(F.col("node") >= _LEVEL)
    up = materialise(runs.select("run", "digests").join(
        parents.select(F.col("node").alias("run"), F.col("run").alias("up"), F.col("k").alias("up_k")), "run", "left"), "up")
    level = F.shiftright("run", 56)
    above = up.select(F.col("run").alias("up"), F.col("digests").alias("above"), F.col("up").alias("next"), F.col("up_k").alias("next_k"))
    links = up.where((level % 2 == 1) | (level > _TOP)).join(above, "up", "left")
    return places, links.select("run", "digests", "above", F.col("up_k").alias("above_k"), "next", "next_k")


@contextmanager
def unlimited_recursion(spark: SparkSession) -> Iterator[None]:
    """Let recursive queries return any number of rows: here each step has as many as the table."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def manifest(docs: DataFrame, tampered: Column) -> DataFrame:
    """Leaf, roots and proof of each row of ``docs`` (doc_id, source, lang, n_chars, text; others are ignored).

    ``tampered`` is the text as a reader received it, an expression over the
    columns of ``docs``. Returns ``doc_id``, ``leaf``, ``subroot`` (of its
    source), ``root``, ``proof_sha256`` (over the siblings from the leaf
    up, left to right), ``folded_root`` (what the received text leads to)
    and ``verified`` (whether that is the root), digests as lower-case
    hexadecimal digits. Leaves are in the order of their doc_id, null first,
    and where that is equal in the order of their digests; null is a source
    of its own. A table of one row is its own root, with a proof of nothing.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    fields = {name: F.col(name) for name in FIELDS}
    hashed = docs.select(F.col("source").alias("source"), F.col("doc_id").cast("long").alias("doc_id"),
                         leaf_digest(fields).alias("digest"), leaf_digest({**fields, "text": tampered}).alias("given"))
    leaves = placed(materialise(hashed, "leaves"), "source", "doc_id", "digest")
    trees = leaves.groupBy("source").agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    trees = materialise(trees, "trees")
    near = broadcast_if_few(trees)
    leaves = leaves.join(near, leaves["source"].eqNullSafe(near["source"])).select(
        "doc_id", "digest", "given", "place", "tree", "size")
    leaves = materialise(leaves, "leaves")
    most = trees.agg(F.max("size")).first()[0] or 0
    nodes = leaves.select(F.col("place").alias("node"), "tree", (F.col("place") - F.col("tree")).alias("n"), "size", "digest")
    levels, subroots = build(nodes, most, 0)
    subroots = materialise(subroots.select("node", "tree", "digest"), "subroots")
    count = subroots.count()
    above = placed(subroots, "tree").select(
        "node", F.lit(0).cast("long").alias("tree"), F.col("place").alias("n"), F.lit(count).alias("size"), "digest")
    more, root = build(above, count, _TOP)
    levels = [*levels, *more] or [spark.createDataFrame([], "run long, nodes array<long>, digests binary")]
    places, links = linked(materialise(reduce(DataFrame.unionByName, levels), "levels"))
    links = materialise(links, "links")
    starts = leaves.select("place", "given").join(places.withColumnRenamed("node", "place"), "place", "left")
    starts = materialise(starts.select("place", "run", "k", "given"), "starts")
    top = root.first()
    with unlimited_recursion(spark):
        climbed = spark.sql(_CLIMB, leaves=starts, links=links)
        climbed = materialise(climbed.select("place", "folded", digest_of(F.col("siblings")).alias("proof")), "climbed")
    found = leaves.join(climbed, "place").join(
        broadcast_if_few(subroots.select("tree", F.col("digest").alias("subroot"))), "tree").withColumn(
        "root", F.lit(bytes(top["digest"]) if top else None).cast("binary"))

    def digits(name: str) -> Column:
        return F.lower(F.hex(name))

    return found.select("doc_id", digits("digest").alias("leaf"), digits("subroot").alias("subroot"),
                        digits("root").alias("root"), digits("proof").alias("proof_sha256"),
                        digits("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
