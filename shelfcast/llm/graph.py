"""Connected components of an edge table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest node
    that it knows, until all edges are stars. Rounds grow with the logarithm of the longest
    chain. A hot node costs one partial minimum per task, and each round's edges are written to
    the checkpoint folder, so a lost executor costs no more than one round.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    pairs = checkpointed(pairs.distinct())
    state = None
    while state != (state := pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()):
        both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("least"))
        smallest = smallest.select("high", F.least("high", "least").alias("least"))
        large = both.join(smallest, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        large = large.distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smallest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        pairs = checkpointed(small.unionByName(smallest.withColumnRenamed("least", "low")).distinct())
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
