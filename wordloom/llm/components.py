"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import materialize


def _least_neighbour(arcs: DataFrame) -> DataFrame:
    """Attach to every arc (u, v) the least neighbour of u, or u itself if that is less."""
    least = arcs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return arcs.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of `links` (columns `u`, `v`) with the least node it reaches.

    Alternates the large-star and small-star steps: each hangs neighbours on the least
    node around them until only stars are left, in a number of rounds that grows with the
    logarithm of the longest chain.  Neighbours are never gathered, so a node with very
    many links is as good as any other.  Returns `node` and `root`; nodes without a link
    are absent.
    """
    edges = materialize(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v")).distinct()
        before = state
        both = edges.union(edges.select("v", "u"))
        large = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _least_neighbour(large)
        small = small.select("u", F.col("m").alias("v")).union(small.where("v != m").select("v", "m")).distinct()
        edges = materialize(small, "stars")
