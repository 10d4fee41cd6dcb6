"""Connected components of a graph given as links, for any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.session import materialize


def _toward_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """One contraction step: neighbours of a node point to the least node among them and itself.

    With ``larger_only`` the node's larger neighbours move, otherwise the smaller ones and the node.
    """
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    met = both.join(least, "a")
    if larger_only:
        return met.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    moved = met.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame, most_steps: int = 60) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of node ids), where the component
    is its least node. Self-links and repeated links do no harm; nulls must not occur.

    Alternates two star contractions until nothing changes, which takes a logarithmic number of
    steps. Each step is a few shuffles of the remaining links, and lineage is cut after it.
    """
    a, b = links.columns
    current = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    current, before = materialize(current), None
    for _ in range(most_steps):
        current = materialize(_toward_least(_toward_least(current, larger_only=True), larger_only=False))
        now = tuple(current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.unionAll(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
    raise RuntimeError(f"components did not settle in {most_steps} steps")
