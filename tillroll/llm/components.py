"""Connected components of an edge table, without moving it to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

# Edges per file of a step: 16 MB.
FILE_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b).

    The component is its least node.  Alternates large-star and small-star
    steps (Kiveris et al., 2014), which hang every node on its least neighbour
    until the graph is a set of stars.  Each step is written to the shared
    folder, in as many files as its edges fill: every file has a cost, on local
    disks even a process that Hadoop starts for it.  Self-loops and repeated edges
    change nothing; an empty table gives an empty result.
    """
    edges = cut_lineage(_downward(edges.select("a", "b")), "edges")
    seen = _fingerprint(edges)
    while True:
        files = -(-seen[0] // FILE_EDGES) or 1
        edges = cut_lineage(_small_star(_large_star(edges)).coalesce(files), "edges")
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its greater to its lesser node."""
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a > b").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    edges = edges.distinct()
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
