"""Connected components of large graphs by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.llm.tables import written


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    The large star moves larger neighbours, the small star the node and its
    smaller neighbours.  Edges run from the larger node ``a`` to the smaller ``b``.
    """
    around = edges.union(edges.select("b", "a")) if large else edges
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = around.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Each pass is written to the checkpoint folder.  The number of passes grows
    with the logarithm of the longest chain; passes end when nothing moves.
    """
    a, b = edges.columns
    edges = written(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
        edges = written(_stars(_stars(edges, large=True), large=False), "links")
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
