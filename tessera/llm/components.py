"""Connected components of a link table, with the smallest member as the label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import written


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    Each round points the larger neighbours of a node at its smallest one, then
    every node and its smaller neighbours at the smallest of those, which turns
    each component into a star in a number of rounds that grows with the
    logarithm of its size.  Only two-column link rows move, minima are combined
    before the shuffle, and every round is written to shared storage.
    """
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    links = written(links, "links")
    state = _summary(links)
    while state[0]:
        links = written(_hook_smaller(_hook_larger(links)), "links")
        previous, state = state, _summary(links)
        if state == previous:
            break
    stars = links.select("node", F.col("low").alias("component"))
    centres = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.unionByName(centres)


def _summary(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
    return tuple(row)


def _hook_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.least("node", F.min("low")).alias("to"))
    return (both.join(smallest, "node").where(F.col("low") > F.col("node"))
            .select(F.col("low").alias("node"), F.col("to").alias("low")).distinct())


def _hook_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("low").alias("to"))
    moved = (links.join(smallest, "node").where(F.col("low") != F.col("to"))
             .select(F.col("low").alias("node"), F.col("to").alias("low")))
    return moved.unionByName(smallest.select("node", F.col("to").alias("low"))).distinct()
