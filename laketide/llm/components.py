"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketide.llm.common import stored


def _towards_least(edges: DataFrame) -> DataFrame:
    """Link every greater neighbour of a node to the least node around it."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("least"))
    least = least.select("u", F.least("u", "least").alias("least"))
    return (
        both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("least").alias("b")).distinct()
    )


def _smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours (all of ``b``) to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node of ``edges`` (a, b).

    Each round is written to the shared folder; the number of rounds grows
    with the logarithm of the number of nodes. No step gathers a node's
    neighbours, so a node with very many links is no problem. Loops from a
    node to itself are ignored.
    """
    now = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    mark = None
    while True:
        new = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if new == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        mark = new
        now = stored(_smaller_neighbours(_towards_least(now)), "links")
