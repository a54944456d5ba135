"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyframe.llm.storage import cut_lineage


def _star(links: DataFrame) -> DataFrame:
    """Point every neighbour of a node, and the node, at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Each round first hangs the larger neighbours of every node on its smallest
    neighbour, then does the same among the smaller neighbours.  The table never grows
    beyond the links it began with, and the number of rounds follows the logarithm of a
    component's width.  Links of a node with itself keep that node in the result.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).filter("b >= a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _star(large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", F.col("least").alias("b")))
        links = cut_lineage(small.distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        seen = now
