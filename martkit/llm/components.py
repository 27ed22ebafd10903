"""Connected components of a graph given as edges, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.plans.stages import materialize


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the component's smallest node.

    Alternates two steps until nothing moves: every node hands its larger neighbours to its smallest
    one, then its smaller neighbours. Each round is written below `folder`, which cuts the lineage.
    The number of rounds grows with the logarithm of the number of nodes.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before = materialize(edges, f"{folder}/round-0"), None
    for turn in range(1, 1000):
        both = state.union(state.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        node = F.explode(F.array("a", "b")).alias("node")
        small = large.join(lowest, "a").select(node, "low").where("node <> low").distinct().toDF("a", "b")
        state = materialize(small, f"{folder}/round-{turn}")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = state.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(state.select("b", "b").distinct())
