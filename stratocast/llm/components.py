"""Connected components of a graph given as edges between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component``: for every node with an edge the smallest node it is connected to.

    ``edges`` has numeric columns ``a`` and ``b``.  Alternating star
    contraction: first every larger neighbour of a node, then every smaller
    one, is linked to the smallest neighbour instead, until nothing changes.
    The number of edges never grows and the rounds grow with the logarithm
    of the graph, whatever its paths look like.  Each round is checkpointed,
    so a lost executor costs no more than a round.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = links.checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (
            both.join(least, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
            .distinct()
        )
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.inline(
                F.array(
                    F.struct(F.col("a").alias("a"), F.col("m").alias("b")),
                    F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                )
            )
        )
        links = small.where("a > b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
