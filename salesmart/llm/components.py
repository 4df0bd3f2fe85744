"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Point every node's neighbours, and itself, at the smallest of them."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return links.join(least, "a")


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b).

    The component is its smallest node. Each pass is a pre-aggregated minimum
    and a join, so a node with very many links is never gathered in one task.
    """
    links = scratch.save(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), f"{name}-0")
    state, turn = None, 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        large = (_toward_smallest(both).where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(down, "a")
        turn += 1
        links = scratch.save(
            small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(down.select("a", "least")).distinct(), f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b")).distinct())
