"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.shared import join_heavy, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``edges`` (``a``, ``b``); a component is named by its smallest node.

    Each round hangs the larger neighbours of every node onto its smallest
    neighbour, then does the same with the smaller ones.  The number of edges
    never grows, and a few rounds turn any graph into stars.  Every round is
    written to the shared folder.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stored(pairs.distinct(), "components")
    before = None
    while (state := pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("top"), F.count("*").alias("n"))
        large = join_heavy(both, least, "a", 2 * before[0]).where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b"))
        large = stored(large.distinct(), "components")
        least = large.groupBy("a").agg(F.min("b").alias("top"), F.count("*").alias("n"))
        small = join_heavy(large, least, "a", before[0]).where("b != top").select(F.col("b").alias("a"), F.col("top").alias("b"))
        pairs = stored(small.unionByName(least.select("a", F.col("top").alias("b"))).distinct(), "components")
    centers = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centers)
