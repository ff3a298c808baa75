"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``edges`` (src, dst: long).

    The component is the smallest node reachable. Alternates large-star and
    small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) until nothing changes: a logarithmic number of rounds in
    practice. No step gathers a node's neighbours; they only meet their
    minimum in a join, which adaptive execution can split. An empty edge
    table gives an empty result.
    """
    edges = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    edges = materialise(edges.where("u > v").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Every larger neighbour of a node moves to the smallest of the node and its neighbours.
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        large = large.distinct()
        # A node and its smaller neighbours move to the smallest of them.
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.where("u > v").union(low.select("u", F.col("m").alias("v")))
        edges = materialise(small.distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
