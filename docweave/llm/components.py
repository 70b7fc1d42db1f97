"""Connected components of an edge table, by alternating star contractions.

Each round hangs the larger neighbours of every node on its smallest
neighbour, then does the same with the smaller ones, until the edges form stars
around the smallest node of each component. The number of rounds grows with
the logarithm of the component size, also for long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import materialized


def _hung(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (node, low) after hanging neighbours of each node on its smallest one."""
    ways = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
                   F.struct(F.col("b").alias("node"), F.col("a").alias("near")))
    near = edges.select(F.explode(ways).alias("way")).select("way.*") if larger else edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")
    )
    lowest = near.groupBy(F.col("node").alias("centre")).agg(F.min("near").alias("lowest"))
    # Written first, so that Spark can split the join below at a node with many neighbours.
    lowest = materialized(lowest.select("centre", F.least("centre", "lowest").alias("lowest")))
    hung = near.join(lowest, near["node"] == lowest["centre"])
    if larger:
        moved = hung.where("near > node").select(F.col("near").alias("a"), F.col("lowest").alias("b"))
    else:
        moved = hung.select(F.col("near").alias("a"), F.col("lowest").alias("b")).unionByName(
            lowest.select(F.col("centre").alias("a"), F.col("lowest").alias("b"))
        )
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for every node of `edges(a, b)`."""
    edges = materialized(edges.select("a", "b").where("a != b"))
    before = None
    while True:
        edges = materialized(_hung(_hung(edges, True), False))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
