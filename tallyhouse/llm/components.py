"""Connected components of a graph that is only ever held in distributed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shared import stored


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """One step of contraction. Every node's neighbours are tied to the smallest node
    among them: in the large step those above the node, in the small step those below."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    tied = both.where("b > a") if large else both
    out = tied.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its
    smallest node. Edges may repeat, point either way or join a node to itself.

    The rounds grow with the logarithm of a component's size; each is written to the
    shared folder, so a lost executor costs one round at most.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(edges.distinct(), "links"), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 30))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
        edges = stored(_stars(_stars(edges, large=True), large=False), "links")
