"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfare.llm.lineage import durable


def _nearest_smallest(edges: DataFrame) -> DataFrame:
    """For each node ``u`` the smallest node of its neighbours and itself."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    joined = both.join(_nearest_smallest(both), "u").where("v > u")
    return joined.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = _nearest_smallest(down)
    moved = down.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one smaller node only, which itself hangs on none."""
    down = edges.select(F.col("u").alias("node"), F.col("v").alias("hangs_on"))
    roots = edges.select(F.col("v").alias("node"), F.lit(None).cast("long").alias("hangs_on"))
    ends = down.union(roots).groupBy("node").agg(
        F.min("hangs_on").alias("low"), F.max("hangs_on").alias("high"), F.max(F.col("hangs_on").isNull()).alias("root")
    )
    return ends.where("low <> high or (low is not null and root)").isEmpty()


def component_ids(links: DataFrame, left: str, right: str) -> DataFrame:
    """Rows ``(node, component)``: the smallest node reachable from each linked node.

    ``links`` holds pairs of integer ids; nulls and self-links are ignored, and
    nodes without a link don't appear.  Every pass keeps at most as many pairs
    as before and writes them to the checkpoint folder; grouping combines
    inside each task first, so one node with very many links is no hot spot.
    The number of passes grows with the logarithm of the longest chain.
    """
    edges = durable(
        links.select(F.greatest(left, right).cast("long").alias("u"), F.least(left, right).cast("long").alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct()
    )
    while not _settled(edges):
        edges = durable(_small_star(_large_star(edges)))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select(F.col("v"), F.col("v")).distinct())
