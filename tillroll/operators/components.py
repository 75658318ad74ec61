"""Connected components of records that share a value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage


def shared_value_components(links: DataFrame, node: str, value: str) -> DataFrame:
    """``node`` and ``component``, the least node that it is connected with.

    Nodes are connected if they share a ``value``; a NULL value connects nothing.
    Each round passes the least component known through the values, then lets every
    node take over that of its own component, so long chains close in few rounds.
    A value shared by very many nodes is one row of the small side of a join, and
    its minimum is combined before the shuffle.
    """
    nodes = links.select(F.col(node).alias("node")).distinct()
    links = cut_lineage(links.where(F.col(value).isNotNull()).select(
        F.col(node).alias("node"), F.col(value).alias("value")).distinct(), "links")
    known = cut_lineage(nodes.withColumn("component", F.col("node")), "components")
    while True:
        least = links.join(known, "node").groupBy("value").agg(F.min("component").alias("component"))
        near = links.join(least, "value").groupBy("node").agg(F.min("component").alias("near"))
        reached = known.join(near, "node", "left").select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        over = known.select(F.col("node").alias("component"), F.col("component").alias("over"))
        new = cut_lineage(reached.join(over, "component").select(
            "node", F.least("component", "over").alias("component"), "before"), "components")
        if new.where("component <> before").isEmpty():
            return new.select(F.col("node").alias(node), "component")
        known = new.drop("before")
