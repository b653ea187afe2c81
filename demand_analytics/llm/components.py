"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demand_analytics.llm.texts import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` holds pairs ``(node, parent)`` with ``parent < node``; repeats are welcome.
    A node with several parents keeps the least and hands the others over to it, until
    every node has one parent; then parents are followed, doubling the step each time.
    Each round is a stored table. Returns ``(node, root)`` for nodes that are not roots.
    """
    pairs = stored(links.select("node", "parent").distinct(), "links")
    several = True
    while several:
        least = F.min("parent").over(Window.partitionBy("node"))
        starred = pairs.select("node", "parent", least.alias("least"), (F.col("parent") != least).alias("handed"))
        pairs = stored(starred.groupBy(F.when(F.col("handed"), F.col("parent")).otherwise(F.col("node")).alias("node"),
                                       F.col("least").alias("parent")).agg(F.bool_or("handed").alias("handed")), "links")
        several = not pairs.where("handed").isEmpty()
    moved = True
    while moved:
        above = pairs.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        pairs = stored(pairs.join(above, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")), "links")
        moved = not pairs.where("moved").isEmpty()
    return pairs.select("node", F.col("parent").alias("root"))
