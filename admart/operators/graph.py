"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.sources.tables import ensure_checkpoint_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``: the smallest node it is connected with.

    ``a`` and ``b`` name the two end columns, of one orderable type. Edges
    with a NULL end are left out; an edge from a node to itself only lists
    that node. An empty table gives an empty result.

    Each edge points from its larger to its smaller end. A round first moves
    every edge's smaller end to the smallest node known to that end, then ties
    all smaller neighbours of a node to the smallest among them. The number of
    edges never grows, chains of any order shrink in a logarithmic number of
    rounds, and at the end every node points straight at its component's
    smallest node. Adaptive execution splits the joins of nodes that hold a
    large part of all edges. Rounds are checkpointed in the shared folder, so a lost
    executor repeats one round at most.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ends = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("to")
    )
    ends = ends.distinct().checkpoint()
    links = ends.where("node > to")
    while True:
        lowest = links.groupBy("node").agg(F.min("to").alias("low"))
        moved = (
            links.join(lowest.select(F.col("node").alias("to"), "low"), "to", "left")
            .select("node", F.coalesce("low", "to").alias("to"))
            .distinct()
            .checkpoint()
        )
        lowest = moved.groupBy("node").agg(F.min("to").alias("low"), F.count(F.lit(1)).alias("n")).checkpoint()
        several = lowest.where("n > 1").select("node", "low")
        tied = moved.join(several, "node").where("to > low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        links = tied.union(lowest.select("node", F.col("low").alias("to"))).distinct().checkpoint()
        inner = links.select("to").distinct().join(links.select(F.col("node").alias("to")), "to", "left_semi")
        if lowest.where("n > 1").isEmpty() and inner.isEmpty():
            break
    found = links.select("node", F.col("to").alias("component"))
    alone = ends.select(F.explode(F.array("node", "to")).alias("node")).distinct().join(links, "node", "left_anti")
    return found.union(alone.select("node", F.col("node").alias("component")))
