"""Connected components of large graphs by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.session import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``, both long).

    In turn, every node's larger neighbours and then its smaller ones move to the
    smallest neighbour, until each component is one star. Rounds grow with the
    logarithm of the longest path. Edges from a node to itself keep it in the result.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    stars = stored(edges.where("a <> b").distinct(), "stars")
    while True:
        around = stars.union(stars.select("b", "a"))
        least = F.least("a", F.min("b").over(Window.partitionBy("a")))
        larger = around.withColumn("least", least).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        below = F.min("b").over(Window.partitionBy("a"))
        # here every edge leads from the larger node to the smaller one
        smaller = larger.withColumn("least", below).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        stars = stored(smaller.where("a <> b").distinct(), "stars")
        if stars.join(stars.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty() and stars.groupBy("a").count().where("count > 1").isEmpty():
            break
    return nodes.join(stars.withColumnsRenamed({"a": "node", "b": "component"}), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
