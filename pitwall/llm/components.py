"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import stored


def _order(node: str) -> Column:
    """A random but repeatable order of nodes, so that long chains contract quickly."""
    return F.struct(F.xxhash64(node).alias("order"), F.col(node).alias("node"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the stored edges (a, b); a component is named by its smallest node.

    Each round merges every node into its first neighbour and keeps only the
    edges between merged nodes, until none is left. Neighbours are reduced to
    one before any shuffle, so a node with very many edges does no harm.
    """
    left, merges = edges.select("a", "b"), []
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        first = both.groupBy("a").agg(F.min(_order("b")).alias("first"))
        into = F.least(_order("a"), F.col("first"))["node"]
        merges.append(stored(first.select(F.col("a").alias("node"), into.alias("into")), "merges"))
        from_a, from_b = (merges[-1].select(F.col("node").alias(c), F.col("into").alias(f"{c}2")) for c in "ab")
        merged = left.join(from_a, "a").join(from_b, "b").where("a2 <> b2")
        left = stored(merged.select(F.col("a2").alias("a"), F.col("b2").alias("b")), "edges")
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    found = merges[0].select("node", F.col("into").alias("root"))
    for merge in merges[1:]:
        later = merge.select(F.col("node").alias("root"), F.col("into").alias("next"))
        found = found.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    found = stored(found, "roots")
    return found.join(found.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")
