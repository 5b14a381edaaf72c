"""Connected components of a graph too large for one machine, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope import runtime


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over edges from ``node`` to a smaller ``root``.

    Large-star hangs every larger neighbour of a node below the smallest node around it;
    small-star does so with the smaller neighbours and the node itself.
    """
    turned = edges.select(F.col("root").alias("node"), F.col("node").alias("root"))
    around = edges.unionByName(turned) if large else edges
    least = around.groupBy("node").agg(F.min("root").alias("least"))
    if large:
        least = least.select("node", F.least("node", "least").alias("least"))
        # A node's smaller neighbours keep their own edges, so only larger ones move.
        moved = turned.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        joined = edges.join(least, "node")
        moved = joined.select(F.col("root").alias("node"), F.col("least").alias("root")).unionByName(
            least.select("node", F.col("least").alias("root"))
        )
    return moved.where("node != root").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, both long); the
    component is the smallest node that can be reached. Direction, repeats and loops of
    edges don't matter; no edges give no rows. Stops when a round changes nothing."""
    edges = runtime.store(
        edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "components",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("root").alias("component"))
        before = state
        edges = runtime.store(_star(_star(edges, large=True), large=False), "components")
