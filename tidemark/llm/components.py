"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for each end of a link (``a``, ``b``): the smallest id reachable from it.

    Alternates two steps until nothing changes: every vertex first links its
    larger neighbours, then its smaller ones, to the smallest vertex it
    knows. What is left are stars around the smallest ids. The number of rounds
    grows with the logarithm of the number of vertices. Hubs are no
    problem, since minima are combined before the shuffle and joins split large keys.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while (now := signature(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = both.join(least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = edges.where("a <> b").distinct()
        joined = edges.join(least(edges), "a")
        edges = stored(
            joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct(),
            "links",
        )
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def least(edges: DataFrame) -> DataFrame:
    """The smallest of each vertex ``a`` and its neighbours."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def signature(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("a").cast("decimal(38,0)"))).first())
