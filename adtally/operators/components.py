"""Connected components of a graph, in a number of rounds logarithmic in its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.session import stored


def _star(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """Link each node's neighbours to the least node around it: the larger ones, or the smaller."""
    if keep_smaller:
        around = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    else:
        around = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select("low", "high")
        )
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    linked = around.join(least, "node")
    if keep_smaller:
        moved = linked.select(F.col("other").alias("high"), F.col("least").alias("low"))
        moved = moved.union(least.select("node", "least"))
    else:
        moved = linked.where(F.col("other") > F.col("node")).select(
            F.col("other").alias("high"), F.col("least").alias("low")
        )
    return moved.where(F.col("high") != F.col("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component for every node that has an edge; the component is its least node.

    ``edges`` has two columns of one orderable type. Large-star and small-star steps alternate until
    every node hangs directly below the least node of its component. No step holds the neighbours
    of a node together: only their minimum is taken, before the shuffle where possible. The edges
    are written to the shared folder after each round, which keeps plans short.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = stored(edges.where(F.col("high") != F.col("low")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = stored(_star(_star(edges, keep_smaller=False), keep_smaller=True), "edges")
    roots = edges.select("low").distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        roots.select("low", "low")
    )
