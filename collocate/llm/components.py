"""Connected components of an undirected graph, for graphs larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """For each node ``a``: its smallest neighbour ``b`` or itself, as the edge's new end."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(smallest, "a").withColumn("low", F.least("a", "low"))


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node with a link.

    ``edges`` has two id columns ``a`` and ``b``; loops and repeated edges do no harm, and an
    edge with a null end is ignored. The result is empty for a table without links.

    Each round links the larger neighbours of every node to its smallest neighbour, then the
    smaller ones too, until nothing changes. The edges never grow in number, their rounds grow
    with the logarithm of the longest path, and no task gathers the neighbours of a node. Each
    round is written to the checkpoint folder.
    """
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    for _ in range(max_rounds):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _linked_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _linked_to_smallest(large)
        edges = (small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").where("a > b").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
