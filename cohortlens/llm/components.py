"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """set_id, component: the smallest node reachable over ``links`` (a, b), for every linked node.

    Each round hangs all neighbours of a node on the smallest of them, first those
    that are larger than the node and then the others. Paths shorten fast, and the
    links settle as stars around the smallest node of each component. Every round is
    written, so none is repeated when an executor is lost.
    """

    def hang(edges: DataFrame, larger_only: bool) -> DataFrame:
        """Links from neighbours to the smallest of each node and its neighbours."""
        near = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = near.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        both = near.join(smallest, "a")
        side = F.col("b") > F.col("a") if larger_only else F.col("b") <= F.col("a")
        hung = both.where(side).select(F.col("b").alias("a"), F.col("root").alias("b"))
        if not larger_only:
            hung = hung.union(smallest.select("a", F.col("root").alias("b")))
        return hung.where("a != b").distinct()

    def mark(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    edges = store(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-links",
    )
    before, now = None, mark(edges)
    while now != before:
        edges = store(hang(hang(edges, True), False), "component-links")
        before, now = now, mark(edges)
    return edges.select(F.col("a").alias("set_id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("set_id"), F.col("b").alias("component")).distinct()
    )
