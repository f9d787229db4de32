"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from candlewick.session import cut_lineage


def connected(links: DataFrame, rounds: int = 50) -> DataFrame:
    """The smallest node (``root``) that each linked ``node`` can reach, itself included.

    ``links`` has two columns of numbers, in either order and with repeats.  Each round hangs the
    neighbours of every node on the smallest of them, first those above it and then those below,
    until all links lead to roots.  That takes about as many rounds as the logarithm of the longest
    chain.  Each round is written to the shared checkpoint folder.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    state = None
    for _ in range(rounds):
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        hung = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = hung.groupBy("node").agg(F.min("root").alias("low"))
        below = hung.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = cut_lineage(below.union(lowest).distinct())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
    raise RuntimeError(f"links are not resolved after {rounds} rounds")
