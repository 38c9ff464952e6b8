"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import settled


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to the least node around it."""
    both = edges.select("a", "b")
    if larger:
        both = both.union(edges.select(F.col("b"), F.col("a"))).toDF("a", "b")
    least = settled(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")))
    moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"), F.col("a").alias("hub"))
    if larger:
        moved = moved.where("a > hub").select("a", "b")
    else:
        moved = moved.select("a", "b").union(least.select("a", F.col("least")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its least reachable node) for each node that has a link.

    ``links`` has two comparable, non-null columns.  Self links and repeated
    links change nothing; nodes without a link to another node get no row.
    Each step contracts stars, so the number of steps grows with the
    logarithm of the longest chain, and a node with very many links is
    reduced by partial aggregation.
    """
    a, b = links.columns
    edges = settled(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        edges = settled(_star(_star(edges, larger=True), larger=False))
