"""Connected components of a link table, by alternating star contractions.

Links stay distributed; each round is a pair of grouped aggregations and the number of rounds grows
with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node that links reach from it) for every linked node but the
    smallest of each component.

    Self-links and repeated links are harmless; links with a null end are ignored. An empty link
    table gives an empty result.
    """
    links = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("low")))
        .distinct()
    )
    links = materialize(links, "links")
    seen = None
    while True:
        links = materialize(_small_star(_large_star(links)), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select("node", F.col("low").alias("component"))
        seen = state


def _lowest(edges: DataFrame, other: str) -> DataFrame:
    """Each node's smallest neighbour; dealt anew, so that a join can split a node with many links."""
    return edges.groupBy("node").agg(F.min(other).alias("least")).hint("rebalance")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = links.select("node", F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("node").alias("other")))
    least = _lowest(both, "other").select("node", F.least("node", "least").alias("least"))
    return (
        both.where(F.col("other") > F.col("node")).join(least, "node")
        .select(F.col("other").alias("node"), F.col("least").alias("low")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node's smaller neighbours, and the node, to the smallest of them."""
    least = _lowest(links, "low")
    moved = links.join(least, "node").where(F.col("low") != F.col("least")).select(
        F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionByName(least.select("node", F.col("least").alias("low"))).distinct()
