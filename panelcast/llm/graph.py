"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import stored


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of every node to the smallest of them instead of to the node.

    ``edges`` has columns a and b with b < a. Either the neighbours larger than
    the node move, or the smaller ones together with the node itself.
    """
    around = edges.select("a", "b")
    if larger_only:
        around = around.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("near")).select(
        F.col("a").alias("node"), F.least("a", "near").alias("root"))
    moved = around.join(least, F.col("a") == F.col("node"))
    if larger_only:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return moved.filter("b < a").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and component (the smallest node reachable) for every node of an edge but the smallest ones.

    ``edges`` has two long columns, a and b, in any order. Alternating the two
    moves above turns every component into a star around its smallest node in a
    number of rounds that grows with the logarithm of its size. No list of
    neighbours is ever gathered, so a node may have any number of them.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        edges = stored(_towards_smallest(_towards_smallest(edges, True), False), "components")
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
