"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.llm.scratch import Scratch


def _to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Links from each node's neighbours on one side to the least of its neighbourhood.

    With ``larger`` the neighbours above a node are linked anew, otherwise those below it
    and the node itself.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    moved = edges.join(least, "u")
    if larger:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = moved.select("v", "least").union(least.select(F.col("u").alias("v"), "least")).select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.where("u <> v").distinct()


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node of ``links`` (``a``, ``b``).

    Rounds alternate between linking each node's larger and smaller neighbours to the least
    node around it, which ends in stars after a number of rounds that grows with the
    logarithm of the longest path.  A well-connected node costs one row per neighbour, never
    pairs of them.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = scratch.keep(edges, f"{name}-0"), None
    for step in range(1, 200):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        starred = _to_least(_to_least(both, larger=True), larger=False)
        edges = scratch.keep(starred, f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
