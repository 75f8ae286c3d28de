"""Connected components of a graph of ids, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import written


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang_on_least(half_edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link neighbours ``b`` of each ``a`` to the least id around ``a``."""
    least = half_edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    joined = half_edges.join(least, "a")
    if only_larger:
        joined = joined.where(F.col("b") > F.col("a"))
        return joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return moved.unionByName(own)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every id of ``edges`` (a, b: long) to the least id it can reach.

    Each pass links ids to the least neighbour on both sides (large star, then
    small star) until the graph is a set of stars; the number of passes grows
    with the logarithm of the longest path. Loops and repeated edges are
    harmless; no edges give no rows. Returns (id, component_id).
    """
    proper = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    current, before = written(proper.distinct()), None
    while True:
        large = _hang_on_least(_both_ways(current), only_larger=True).where("a != b").distinct()
        small = _hang_on_least(large, only_larger=False).where("a != b").distinct()
        current = written(small)
        after = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    stars = current.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return stars.unionByName(stars.select(F.col("component_id").alias("id"), "component_id").distinct())
