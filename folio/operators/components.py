"""Connected components of a graph given as links.

Alternates two steps until nothing changes: every node points its larger neighbours
at its smallest neighbour, then its smaller neighbours likewise.  The links end as
stars around the smallest node of each component, after a number of passes that
grows with the logarithm of the longest chain.  Each pass is a grouped minimum and a
join, so a node with very many neighbours is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.sources.scratch import written


def _pointed(edges: DataFrame) -> DataFrame:
    """Edges ``(u, v)`` with ``v < u`` where each ``v`` moves to the smallest ``v`` of its ``u``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def _spread(edges: DataFrame) -> DataFrame:
    """Edges where each node's larger neighbours move to its smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node with a link; the component is its smallest node.

    ``links`` may hold repeats, both directions and links of a node to itself; links
    with a null end are left out.
    """
    edges = written(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "component-links")
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark, edges = now, written(_pointed(_spread(edges)), "component-links")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
