"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (long columns a and b) with its component's smallest node.

    Returns columns node and component, one row per node that has an edge to another node.
    Two steps alternate until nothing changes: every node's larger neighbours, then its
    smaller ones, are linked to the smallest node it knows. The number of rounds grows with
    the logarithm of a component's size. Minima are combined before they are shuffled, and a
    node with very many edges is an ordinary skewed join.
    """
    links = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least")).withColumn(
            "least", F.least("least", "node"))
        large = (both.join(least, "node").where("low > node")
                 .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = (large.join(least, "node").where("low > least")
                 .select(F.col("low").alias("node"), F.col("least").alias("low")))
        links = materialize(small.unionByName(
            least.select("node", F.col("least").alias("low"))).where("node <> low").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select("node", F.col("low").alias("component"))
        state = now
