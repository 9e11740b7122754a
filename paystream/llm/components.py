"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (columns ``a`` and ``b``) its ``component``, the smallest id that it is linked to.

    Alternates two steps until nothing changes, as many times as the logarithm of the longest
    chain: every node links its larger neighbours to its smallest one, then its smaller
    neighbours. Minima combine per task and only edges are joined, so a node with very many
    neighbours is no single task's work. Each round is written, and a lost executor costs one round.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("m"))

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") > F.col("b")).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        # A node's own larger neighbours now point to its smallest; then the smaller ones do.
        large = large.where(F.col("a") > F.col("b")).distinct()
        joined = large.join(smallest(large), "a")
        small = joined.select("a", F.col("m").alias("b")).unionByName(
            joined.where(F.col("b") > F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = stored(small.distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
