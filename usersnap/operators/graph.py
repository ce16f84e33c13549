"""Connected components of large graphs with DataFrame operations.

Randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020): every node moves to the neighbour (or itself)
that comes first in a random order, the edges follow, and edges within one node
vanish. Each step takes away a constant share of the nodes whatever the graph
looks like, so long chains need few steps; stars vanish in one or two.

The moves are written to the shared folder before they are joined: lost tasks
start from the last step, and Spark can split the partitions of a node with
very many edges, which it does only if neither side of a join is an aggregate
of the same stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usersnap.workspace import stored


def _moves(edges: DataFrame, step: int) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    rank = F.xxhash64("v", F.lit(step))
    first = both.groupBy("u").agg(F.min_by("v", rank).alias("v"), F.min(rank).alias("rank"))
    return first.select("u", F.when(F.xxhash64("u", F.lit(step)) < F.col("rank"), F.col("u")).otherwise(F.col("v")).alias("m"))


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node of the component of every node that has an edge.

    `edges` has columns ``u`` and ``v`` of the same type; self-loops, repeats
    and NULL ends are left out. Returns ``node`` and ``component``; smallest
    nodes are included.
    """
    left = stored(edges.where("u != v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), "components")
    places = None
    step = 0
    while places is None or not left.isEmpty():
        moves = stored(_moves(left, step), "components")
        ends = left.join(moves.withColumnRenamed("m", "a"), "u").join(moves.select(F.col("u").alias("v"), F.col("m").alias("b")), "v")
        left = stored(ends.where("a != b").select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct(), "components")
        if places is None:
            places = moves.select(F.col("u").alias("node"), F.col("m").alias("place"))
        else:
            moved = places.join(moves.withColumnRenamed("u", "place"), "place", "left")
            places = moved.select("node", F.coalesce("m", "place").alias("place"))
        step += 1
    places = stored(places, "components")
    smallest = stored(places.groupBy("place").agg(F.min("node").alias("component")), "components")
    return places.join(smallest, "place").select("node", "component")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component.

    `nodes` has a column ``node``; `edges` has columns ``u`` and ``v`` of the
    same type (self-loops and repeats are allowed). Returns ``node`` and
    ``component``; a node without edges is its own component.
    """
    roots = component_roots(edges)
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
